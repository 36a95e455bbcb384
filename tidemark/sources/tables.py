"""Reading the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def registry_schemas(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """The registry's schemas by id: one row for each version of a topic's schema."""
    return dict(read_table(spark, data_dir, "message_schemas").select("schema_id", "schema_text").collect())
