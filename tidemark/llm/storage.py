"""Intermediate results in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_work_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: it is computed once,
    its lineage ends there, and a lost executor takes nothing of it along. Spark
    deletes the shuffle files of the write as soon as it ends."""
    spark = df.sparkSession
    folder = new_work_dir(spark, purpose)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(folder)
