"""The audit trail has one row per change the batch workflows applied."""

from collections import Counter

import pytest

from fieldledger.plans import workflow_jobs
from tests import sequential as S
from tests.conftest import oracle_dirs


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_audit_rows_match_applied_changes(spark, base):
    rows = workflow_jobs.audit_trail(spark, base).collect()
    by_entity = Counter(r["entity"] for r in rows)
    by_action = Counter(r["action"] for r in rows)
    assert by_action["invoice.payment"] == sum(n for *_, n in S.apply_payments(base))
    assert by_action["user.toggle"] == sum(n for _, n, _ in S.toggle_users(base))
    drops = {d["id"]: d for d in S.load(base, "sample_drops")}
    acts = ("drop.drop", "drop.reschedule", "drop.no_show", "drop.pickup", "drop.cancel")
    applied_drops = [e for e in S.feed(base, *acts) if e["entity_id"] in drops
                     and S.not_rep_or_owner(e, drops[e["entity_id"]]["rep_id"])
                     and not (e["action"] == "drop.reschedule" and e["event_date"] is None)]
    assert sum(by_action[a] for a in acts) == len(applied_drops)
    claims = {c["id"] for c in S.load(base, "expense_claims")}
    decisions = [e for e in S.feed(base, "expense.approve", "expense.reject", "expense.pay")
                 if e["entity_id"] in claims and e["actor_role"] in ("admin", "accountant")]
    assert sum(by_action[a] for a in ("expense.approve", "expense.reject", "expense.pay")) == len(
        decisions)
    assert by_entity["invoice"] >= by_action["invoice.payment"]
    # Between two logged events of a row its state turns, so archive and restore alternate.
    turns = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["details"] in ("archive", "restore"):
            assert turns.get((r["entity"], r["entity_id"])) != r["details"]
            turns[r["entity"], r["entity_id"]] = r["details"]
    fields = {(r["entity"], r["id"]): r["deleted_at"] for r in workflow_jobs.archive_restore(spark, base).collect()}
    assert turns and all((fields[key] is None) == (last == "restore") for key, last in turns.items())
    assert len({(r["entity"], r["seq"]) for r in rows}) == len(rows)
