"""Finding where two copies of a table differ, without comparing them row by row.

Each copy is stored in ranges of keys, beside a digest per range. Copies that have
drifted little differ in few digests, and only those ranges are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import diff_events
from tidemark.schemas import TableSpec

RANGES = 256


def _row_digest(spec: TableSpec) -> Column:
    """A hash of a whole row; NULLs count, wherever they stand."""
    return F.xxhash64(*[F.col(n).cast("string") for n in spec.names], F.concat(*[F.col(n).isNull().cast("string") for n in spec.names]))


def write_ranges(table: DataFrame, folder: str, spec: TableSpec, ranges: int = RANGES) -> None:
    """Write ``table`` to the new folder ``folder`` in ``ranges`` parts by key, with their digests.
    Keys are dealt by their hash, so the parts grow evenly."""
    part = F.pmod(F.xxhash64(spec.key), F.lit(ranges)).cast("int")
    table.select(*spec.names, part.alias("part")).repartition("part").write.partitionBy("part").parquet(f"{folder}/rows")
    stored = table.sparkSession.read.parquet(f"{folder}/rows")
    (stored.groupBy("part").agg(F.count("*").alias("n"), F.sum(_row_digest(spec).cast("decimal(38,0)")).alias("digest"))
     .coalesce(1).write.parquet(f"{folder}/digests"))


def changed_ranges(spark: SparkSession, old: str, new: str) -> list[int]:
    """The parts whose digests differ: at most as many as there are ranges."""
    a, b = (spark.read.parquet(f"{folder}/digests").select("part", F.struct("n", "digest").alias(name))
            for folder, name in ((old, "a"), (new, "b")))
    return sorted(r["part"] for r in a.join(b, "part", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("part").collect())


def drift_events(spark: SparkSession, old: str, new: str, spec: TableSpec, ts_ms: int) -> DataFrame:
    """The events that turn the rows in ``old`` into those in ``new`` (both written by
    ``write_ranges``), as ``cdc.diff_events`` gives them. Equal ranges are not read."""
    parts = changed_ranges(spark, old, new)
    rows = lambda folder: spark.read.parquet(f"{folder}/rows").where(F.col("part").isin(parts)).select(*spec.names)
    return diff_events(rows(old), rows(new), spec, ts_ms)
