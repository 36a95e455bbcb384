"""Which messages only one of two independent consumers has stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming import consumers
from tidemark.streaming.consumers import EpochWriter

MESSAGE = ("topic", "partition", "offset")


def receipts_seen(first: DataFrame, second: DataFrame, keep: str | None = None) -> DataFrame:
    """Per message, whether either stream of receipts (topic, partition, offset, timestamp)
    has named it so far. Run it in update mode: a message comes again when that changes.

    Receipts may come in any order, at any distance and repeatedly. All messages are
    remembered unless ``keep`` says for how long, such as "7 days" of message time. That
    bounds the state; a consumer further behind then counts as one without receipts."""
    both = first.select(*MESSAGE, "timestamp", F.lit(True).alias("in_first")).unionByName(
        second.select(*MESSAGE, "timestamp", F.lit(False).alias("in_first")))
    keys = MESSAGE
    if keep:
        both, keys = both.withWatermark("timestamp", keep), (*MESSAGE, "timestamp")
    return both.groupBy(*keys).agg(F.max("in_first").alias("first"), F.max(~F.col("in_first")).alias("second"))


def stored_by_one(spark: SparkSession, first: DataFrame, second: DataFrame, names: tuple[str, str], root: str,
                  keep: str | None = None) -> DataFrame:
    """Compare both streams up to their present ends, from where the last run on ``root``
    stopped: a row per message with receipts from one consumer only, and that one's name."""
    consumers.run(receipts_seen(first, second, keep), EpochWriter(root), f"{root}/_checkpoint", output_mode="update").awaitTermination()
    seen = consumers.read_epochs(spark, root)
    if seen is None:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, stored_by string")
    # a receipt is never taken back, so the order of the updates does not matter
    return (seen.groupBy(*MESSAGE).agg(F.max("first").alias("first"), F.max("second").alias("second"))
            .where("first <> second")
            .select(*MESSAGE, F.when(F.col("first"), names[0]).otherwise(names[1]).alias("stored_by")))
