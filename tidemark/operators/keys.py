"""Consecutive surrogate keys in load order, without a global window.

A window ordered over the whole table would run in one task. Instead the
rows are range-partitioned and sorted by the order column, each partition is
counted, and each row's id is the count of all earlier partitions plus its
position in its own partition, plus the current largest id. Only one number
per partition reaches the driver. The partitioned rows are checkpointed to
the shared folder first, so counting and numbering see the same partitions
even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root


def assign_ids(df: DataFrame, order_by: str, start_after: int = 0, id_column: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Add ``id_column`` = ``start_after`` + 1, 2, 3 ... in ``order_by`` order."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, order_by).sortWithinPartitions(order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint())
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mono").alias("first"))
    offsets, total = [], start_after + 1
    for row in counts.orderBy("_pid").collect():
        offsets.append((row["_pid"], total - row["first"]))
        total += row["n"]
    # one row per partition, so small at any size of the table
    shifts = F.broadcast(spark.createDataFrame(offsets, "_pid int, _shift bigint"))
    return ordered.join(shifts, "_pid").select(*df.columns, (F.col("_mono") + F.col("_shift")).alias(id_column))
