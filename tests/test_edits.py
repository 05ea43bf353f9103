"""Tier edits against a version that applies them one by one, and on small rows.

All labels, amounts and ids built here are made up for the tests.
"""

from decimal import Decimal as D

import pytest

from fieldledger.operators.edits import edited_tiers
from fieldledger.plans.edit_jobs import tier_maintenance
from fieldledger.sources.catalog import Tables
from fieldledger.sources.schemas import TABLE_DDL
from tests.conftest import oracle_dirs


def one_by_one(tiers, edits):
    live = {t["id"]: (t["label"], t["min_amount"], t["max_amount"], t["bonus_pct"]) for t in tiers}
    top = max(live, default=0)
    for e in sorted({e["seq"]: e for e in edits}.values(), key=lambda e: e["seq"]):
        if e["entity"] != "tier" or e["actor_role"] != "admin":
            continue
        if e["op"] == "delete":
            live.pop(e["entity_id"], None)
        elif e["op"] == "save" and e["tier"] is not None:
            t = e["tier"]
            values = ((t["label"] or "").strip(" \t\n\r\x0b\x0c"), t["min_amount"] or D(0), t["max_amount"], t["bonus_pct"] or D(0))
            if e["entity_id"] is None:
                top += 1
                live[top] = values
            elif e["entity_id"] in live:
                live[e["entity_id"]] = values
    return {(i, *v) for i, v in live.items()}


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_tiers_match_edits_applied_one_by_one(spark, base):
    t = Tables(spark, base)
    want = one_by_one(t.commission_tiers.collect(), t.record_edits.where("entity = 'tier'").collect())
    assert {tuple(r) for r in tier_maintenance(spark, base).collect()} == want


@pytest.mark.parametrize("stored", [[], [(3, "Base", D(0), None, D(1))]])
def test_added_deleted_and_early_edits(spark, stored):
    tiers = spark.createDataFrame([(*r, None) for r in stored], TABLE_DDL["commission_tiers"])
    first = len(stored) and 4 or 1

    def edit(seq, entity_id, op="save", tier=(" New\t", None, None, None), role="admin"):
        return (seq, None, 1, role, "tier", entity_id, op, None, None, None, None, tier)

    edits = spark.createDataFrame([
        edit(1, first), edit(2, first, "delete", None),  # before that tier exists
        edit(3, None), edit(3, None), edit(4, None, tier=None), edit(5, first, "delete", None),
        edit(6, None), edit(7, first + 1, tier=("Last", D(5), D(9), D(2))), edit(8, first),
        edit(9, None, role="rep")], TABLE_DDL["record_edits"])
    got = {tuple(r) for r in edited_tiers(tiers, edits).collect()}
    assert got == one_by_one(tiers.collect(), edits.collect())
    assert {r[0] for r in got} == {r[0] for r in stored} | {first + 1}
