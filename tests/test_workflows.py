"""Each batch workflow equals applying its events one by one in seq order."""

from collections import Counter

import pytest

from fieldledger.plans import commission_jobs, listing_jobs
from fieldledger.plans import workflow_jobs as J
from tests import sequential as S
from tests.conftest import oracle_dirs
from tests.oracle import norm

CASES = [
    (J.kyc_review, S.kyc_review),
    (J.toggle_users, S.toggle_users),
    (J.expense_workflow, S.expense_workflow),
    (J.feedback_workflow, S.feedback_workflow),
    (J.drop_lifecycle, S.drop_lifecycle),
    (J.archive_restore, S.archive_restore),
    (J.apply_payments, S.apply_payments),
    (J.restock, S.restock),
    (J.sample_returns, S.sample_returns),
    (J.last_login, S.last_login),
    (listing_jobs.stock_ledger, S.stock_ledger),
    (commission_jobs.set_commission_status, S.set_commission_status),
]


def rows(items):
    return Counter(tuple(norm(v) for v in r) for r in items)


@pytest.mark.parametrize("base", oracle_dirs(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("job,model", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_sequential_model(spark, base, job, model):
    got = rows(job(spark, base).collect())
    want = rows(model(base))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("job", [J.apply_payments, J.restock], ids=lambda j: j.__name__)
def test_rerun_applies_nothing_twice(spark, job):
    base = oracle_dirs()[0]
    first = rows(job(spark, base).collect())
    again = rows(job(spark, base).collect())
    assert first == again
