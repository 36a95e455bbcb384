"""Corporate groups: customers that belong together through their parent companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import components


def corporate_groups(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per group of companies: group_name (its smallest name by code point),
    companies and total_revenue (closed deals of its accounts; NULL if there is none to add).

    ``accounts`` links ``account`` with ``subsidiary_of``, in any direction and over any number
    of others; circular ownership is one group, and a parent need not be an account. Names
    are compared exactly; rows without names add nothing."""
    names = accounts.select(F.explode(F.array("account", "subsidiary_of")).alias("id")).where("id is not null").distinct()
    links = accounts.where("account is not null and subsidiary_of is not null").select(
        F.col("account").alias("a"), F.col("subsidiary_of").alias("b"))
    # summed per account before the joins, so an account with many deals is one row
    revenue = (deals.where("close_date is not null and account is not null").groupBy(F.col("account").alias("id"))
               .agg(F.sum("close_value").alias("revenue")))
    revenue = revenue.join(accounts.select(F.col("account").alias("id")), "id", "left_semi")
    return (names.join(components(links), "id", "left").join(revenue, "id", "left")
            .groupBy(F.coalesce("component", "id").alias("group_name"))
            .agg(F.count("*").alias("companies"), F.sum("revenue").cast("decimal(30,2)").alias("total_revenue")))
