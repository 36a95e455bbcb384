"""Revenue per customer sector, kept current by the change stream.

One consumer keeps the deal and account replicas. After each micro-batch the report is
computed anew from the replicas as they are then, and written: an updated deal counts
with its new value only, and a changed account moves its deals' revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.star import StarSchema
from tidemark.schemas import ACCOUNTS, DEALS
from tidemark.sources import storage
from tidemark.streaming import consumers


def report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per sector as of now. An account name that occurs twice fails the job."""
    accounts, deals = (consumers.read_replica(spark, root, name) for name in ("accounts", "deals"))
    none = lambda columns: spark.createDataFrame([], columns)
    StarSchema(none("account string"), accounts, none("product string"), none("sales_agent string")).check_keys()
    # one row per account before the join, however many deals it has
    sums = deals.where("close_date is not null and account is not null").groupBy("account").agg(F.sum("close_value").alias("amount"))
    return (sums.join(accounts.select("account", "sector"), "account").groupBy("sector")
            .agg(F.sum("amount").cast("decimal(30,2)").alias("total_revenue")))


def run(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep the replicas under ``root``, and write the report after every micro-batch."""
    def refresh(session: SparkSession, _: str, batch: int) -> None:
        storage.write_once(report(session, root), f"{root}/_reports/epoch={batch:012d}")

    replicas = consumers.ReplicaWriter(root, {"accounts": ACCOUNTS, "deals": DEALS}, after_batch=refresh)
    return [consumers.run(stream, replicas, f"{root}/_checkpoint", available_now)]
