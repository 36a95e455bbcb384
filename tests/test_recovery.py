"""Bringing replicas back, against plain computations over the data folder."""

import json

from pyspark.sql import functions as F
from tidemark.operators import drift
from tidemark.schemas import DEALS


def test_only_ranges_that_differ_are_read(spark, sf0001, tmp_path):
    deals = spark.read.parquet(f"{sf0001}/deals.parquet")
    edited = deals.withColumn("account", F.when(F.col("id") == 1, F.lit(None)).otherwise(F.col("account")))
    for name, table in (("a", deals), ("b", deals), ("c", edited)):
        drift.write_ranges(table, str(tmp_path / name), DEALS, 32)
    assert drift.changed_ranges(spark, str(tmp_path / "a"), str(tmp_path / "b")) == []
    assert drift.drift_events(spark, str(tmp_path / "a"), str(tmp_path / "b"), DEALS, 1).isEmpty()
    assert len(drift.changed_ranges(spark, str(tmp_path / "a"), str(tmp_path / "c"))) == 1
    events = drift.drift_events(spark, str(tmp_path / "a"), str(tmp_path / "c"), DEALS, 1)
    assert [(r.id, r.op) for r in events.collect()] == [(1, "u")]
    assert "PartitionFilters: [isnotnull(part" in events._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
