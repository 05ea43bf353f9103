"""Results do not depend on the session time zone (all timestamps are zoneless)."""

import pytest

from fieldledger.plans import admin_jobs, commission_jobs, report_jobs, stream_jobs
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (commission_jobs.snapshot_commissions, commission_jobs.SNAPSHOT_COMMISSIONS_SQL),
    (admin_jobs.ingest_attachments, admin_jobs.INGEST_ATTACHMENTS_SQL),
    (report_jobs.feedback_by_status, report_jobs.FEEDBACK_BY_STATUS_SQL),
    (report_jobs.feedback_resolution, report_jobs.FEEDBACK_RESOLUTION_SQL),
]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_another_zone(new_york, job, sql):
    base = data_dir("sf0.01")
    assert_same(job(new_york, base), base, sql)


def test_lock_times_stay_zoneless(new_york):
    locks = stream_jobs.stream_lockouts(new_york, data_dir("sf0.001"))
    assert dict(locks.dtypes)["locked_until"] == "timestamp_ntz"
