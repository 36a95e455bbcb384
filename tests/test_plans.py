"""Plan shape: no Python UDFs, one JSON parse per message, pruned scans."""

import pytest

from tidemark.operators import cdc
from tidemark.plans import cdc_jobs, reconcile_jobs, star_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_envelope_parsed_once(spark, sf0001):
    plan = plan_of(cdc_jobs.cdc_upsert(spark, sf0001))
    assert plan.count("from_json(") == 2  # the message key and the value


def test_envelope_checked_once(spark, sf0001):
    assert plan_of(cdc_jobs.cdc_upsert(spark, sf0001)).count("jsonObjectKeys") == 1


def test_schema_inferred_in_one_pass_with_copies_left_in(spark, sf0001):
    messages = cdc_jobs.messages(spark, sf0001)
    inferred, again = (cdc.infer_schema(cdc.decode(cdc.route(m))) for m in (messages, messages.unionByName(messages)))
    assert plan_of(inferred).count("FileScan") == 1
    assert inferred.schema == again.schema and sorted(inferred.collect()) == sorted(again.collect()) != []


def test_lookback_batches_reach_the_scan(spark, sf0001):
    plan = plan_of(reconcile_jobs.latest_version(spark, sf0001))
    assert "StringStartsWith(path," in plan


def test_reports_prune_columns_and_push_filters(spark, sf0001):
    plan = plan_of(star_jobs.revenue_by_sector(spark, sf0001))
    assert "IsNotNull(close_date)" in plan
    assert "ReadSchema: struct<account:string,close_date:int,close_value:decimal(20,2)>" in \
        star_jobs.revenue_by_sector(spark, sf0001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_newest_batch_reads_paths_only(spark, sf0001):
    plan = reconcile_jobs.newest_batch_per_key(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan
