"""A replica that gains columns as its writers' schemas do.

Producers may write an older schema than others. An upsert sets the columns that its
own schema has and leaves the rest as they are, so an old producer never wipes a
newer column. Each micro-batch appends, per key, the last value of every column with its
position; the same reduction over all of them gives the rows, in whatever order
the micro-batches came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import DELETE_OP, UPSERT_OPS, typed_value
from tidemark.operators import cdc, framed
from tidemark.schemas import STRING_WIDTH, TableSpec
from tidemark.sources import storage


def reject_reason(env: Column) -> Column:
    """Why a message cannot be stored: malformed, no_image, too_long; else NULL."""
    upsert = env["op"].isin(*UPSERT_OPS)
    wide = F.exists(F.map_values(env["after"]), lambda v: F.coalesce(F.length(v) > STRING_WIDTH, F.lit(False)))
    return (F.when(env["malformed"], "malformed").when(upsert & env["after"].isNull(), "no_image")
            .when(upsert & wide, "too_long"))


class EvolvingReplicaWriter:
    """``foreachBatch`` function for registry-framed messages of one table.
    ``schemas`` gives the registry's schemas by id and is asked anew for every micro-batch."""

    def __init__(self, root: str, spec: TableSpec, schemas):
        self.root, self.spec, self.schemas = root.rstrip("/"), spec, schemas

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        messages = cdc.distinct_messages(cdc.for_table(batch, self.spec.name)).where("value is not null")
        env = F.col("env")
        judged = framed.decode(messages, self.schemas()).withColumn("reason", reject_reason(env)).persist()
        try:
            storage.write_once(judged.where("reason is not null").select(
                "partition", "offset", "reason", F.col("value_text").alias("value")), f"{self.root}/_dead_letters/epoch={epoch_id:012d}")
            events = judged.where(F.col("reason").isNull() & env["op"].isin(*UPSERT_OPS, DELETE_OP) & F.col("key_id").isNotNull())
            # a row per column name, not per message
            columns = sorted(r[0] for r in events.select(F.explode(F.map_keys("env.after"))).distinct().collect())
            storage.write_once(self._outcomes(events, columns), f"{self.root}/epoch={epoch_id:012d}")
        finally:
            judged.unpersist()

    def _outcomes(self, events: DataFrame, columns: list[str]) -> DataFrame:
        upsert = F.col("env.op") != DELETE_OP
        last = lambda name: F.max(F.when(upsert & F.map_contains_key("env.after", name), F.struct(
            "offset", F.col("env.after")[name].alias("value")))).alias(f"of_{name}")
        return events.groupBy("key_id").agg(
            F.max(F.when(~upsert, F.col("offset"))).alias("deleted"),
            F.max(F.when(upsert, F.struct("offset", "env.ts_ms"))).alias("upserted"),
            *[last(name) for name in columns if name != self.spec.key])


def read_evolving_replica(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The replica's rows: the declared columns, those that messages brought since (as
    text), stream_ts and batch_ts (NULL)."""
    folders = storage.committed_folders(spark, root, "epoch=")
    if not folders:
        return spark.createDataFrame([], spec.replica_schema)
    outcomes = spark.read.option("mergeSchema", "true").parquet(*folders)
    values = [c for c in outcomes.columns if c.startswith("of_")]
    rows = outcomes.groupBy("key_id").agg(*[F.max(c).alias(c) for c in ["deleted", "upserted", *values]])
    since = lambda c: F.col("deleted").isNull() | (F.col(c)["offset"] > F.col("deleted"))
    types = dict(spec.columns)
    declared = [n for n in spec.names if n != spec.key]
    gained = [c[3:] for c in values if c[3:] not in types]

    def column(name: str) -> Column:
        if f"of_{name}" not in values:
            return F.lit(None).cast(types[name]).alias(name)
        text = F.when(since(f"of_{name}"), F.col(f"of_{name}")["value"])
        return (typed_value(text, types[name]) if name in types else text).alias(name)

    return rows.where(F.col("upserted").isNotNull() & since("upserted")).select(
        F.col("key_id").alias(spec.key), *map(column, declared + gained), F.col("upserted.ts_ms").alias("stream_ts"),
        F.lit(None).cast("bigint").alias("batch_ts"))
