"""The sales star schema over the replicas: six dimensions and one fact.

Dimensions and the fact are lazy DataFrames over the four replica tables;
none exposes ``id``, ``stream_ts`` or ``batch_ts``. Name lookups compare
strings exactly. A name that occurs twice in its dimension would make a
plain join count a deal twice, so ``StarSchema.check_keys`` fails the job
instead (one small aggregation over the three dimensions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import calendar_parts, day_to_date


class DuplicateDimensionKeyError(ValueError):
    """A dimension name occurs on more than one row."""


# Which dimension table and column each fact name is looked up in.
LOOKUPS = (("account", "accounts"), ("product", "products"), ("sales_agent", "sales_teams"))

FACT_COLUMNS = ("opportunity_id", "account", "product", "sales_agent", "deal_stage",
                "engage_date", "close_date", "close_value")


def duplicate_names(dim: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with counts."""
    return (dim.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def names_of(dim: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL names of a dimension, for semi and lookup joins."""
    return dim.select(column).where(F.col(column).isNotNull()).distinct()


@dataclass
class StarSchema:
    """The four replicas a star is built from.

    ``collation`` (for example ``"UNICODE_CI_AI"``) makes name lookups ignore
    case and accents the way a collated database column would; by default
    names compare exactly.
    """

    deals: DataFrame
    accounts: DataFrame
    products: DataFrame
    sales_teams: DataFrame
    collation: str | None = None

    def key(self, df: DataFrame, column: str):
        c = df[column]
        return F.collate(c, self.collation) if self.collation else c

    def dimension(self, table: str) -> DataFrame:
        return {"accounts": self.accounts, "products": self.products,
                "sales_teams": self.sales_teams}[table]

    def check_keys(self) -> "StarSchema":
        """Fail if any account, product or agent name occurs twice.

        One aggregation over the three name columns together (one shuffle),
        stopping at the first duplicate found.
        """
        names = None
        for column, table in LOOKUPS:
            n = self.dimension(table).select(F.lit(table).alias("table_name"), F.col(column).alias("name"))
            names = n if names is None else names.unionByName(n)
        found = (names.where(F.col("name").isNotNull()).groupBy("table_name", "name")
                 .agg(F.count(F.lit(1)).alias("occurrences"))
                 .where(F.col("occurrences") > 1).limit(1).collect())
        if found:
            raise DuplicateDimensionKeyError(
                f"{found[0]['table_name']}: name {found[0]['name']!r} occurs more than once")
        return self

    # Dimensions -----------------------------------------------------------
    def dim_account(self) -> DataFrame:
        return self.accounts.select("account", "sector", "year_established", "revenue",
                                    "employees", "office_location", "subsidiary_of")

    def dim_product(self) -> DataFrame:
        return self.products.select("product", "series", "sales_price")

    def dim_sales_team(self) -> DataFrame:
        return self.sales_teams.select("sales_agent", "manager", "regional_office")

    def dim_deal_stage(self) -> DataFrame:
        return self.deals.select(F.col("deal_stage").alias("deal_stage_name")).distinct()

    def date_dimension(self, column: str) -> DataFrame:
        """Distinct non-NULL day numbers of ``column`` with calendar parts.

        Day numbers are de-duplicated first, so the date functions run once
        per distinct date rather than once per deal.
        """
        days = self.deals.select(F.col(column).alias("_day")).where(F.col("_day").isNotNull()).distinct()
        dated = days.select(day_to_date("_day").alias(column))
        return dated.select(column, *calendar_parts(column))

    def dim_engage_date(self) -> DataFrame:
        return self.date_dimension("engage_date")

    def dim_close_date(self) -> DataFrame:
        return self.date_dimension("close_date")

    # Fact -------------------------------------------------------------------
    def fact_deals(self) -> DataFrame:
        """One row per deal; unmatched or NULL names become NULL, the row stays."""
        fact = self.deals
        for column, table in LOOKUPS:
            found = names_of(self.dimension(table), column).withColumnRenamed(column, f"_{column}")
            fact = fact.join(found, self.key(fact, column) == self.key(found, f"_{column}"), "left")
        return fact.select(
            "opportunity_id",
            F.col("_account").alias("account"),
            F.col("_product").alias("product"),
            F.col("_sales_agent").alias("sales_agent"),
            "deal_stage",
            day_to_date("engage_date").alias("engage_date"),
            day_to_date("close_date").alias("close_date"),
            "close_value",
        )
