import pytest

from tidemark.plans import cdc_jobs
from tests.oracle import assert_same

JOBS = ["route_tables", "envelope_decode", "classify_ops", "cdc_apply", "cdc_upsert", "cdc_delete", "cdc_dead_letters",
        "cdc_snapshot", "bootstrap_replica", "cdc_diff", "replica_drift_summary", "infer_replica_schema",
        "envelope_encode"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(cdc_jobs, name)(spark, sf001), sf001, getattr(cdc_jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["cdc_apply", "cdc_dead_letters", "classify_ops", "envelope_decode"])
def test_job_matches_sql_on_irregular_rows(spark, odd, name):
    assert_same(getattr(cdc_jobs, name)(spark, odd), odd, getattr(cdc_jobs, name.upper() + "_SQL"))
