"""The twelve revenue reports over the star schema.

Each report equals "the fact, inner-joined to the named dimensions, where
``close_date`` is not NULL, grouped, summing ``close_value``". The plans
here reach the same rows more cheaply at scale:

* deals are aggregated on the name they join on *before* the join, so a join
  sees one row per name instead of one per deal, and the partial (map-side)
  aggregation absorbs hot names;
* a fact lookup followed by an inner join to the same dimension is one join
  (a semi join when the report only needs the name itself);
* time reports group day numbers directly and turn them into dates last.

A group whose values are all NULL sums to NULL. Sums are ``decimal(30,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import day_to_date
from tidemark.operators.star import StarSchema, names_of

REVENUE = "total_revenue"
_PART = "_revenue"


def _total(c: str | Column = _PART) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("decimal(30,2)").alias(REVENUE)


def _closed(star: StarSchema) -> DataFrame:
    return star.deals.where(F.col("close_date").isNotNull())


def _partial(star: StarSchema, *keys: str) -> DataFrame:
    """Closed deals summed per combination of non-NULL ``keys``."""
    rows = _closed(star)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.sum("close_value").alias(_PART))


def _matched(star: StarSchema, df: DataFrame, column: str, table: str) -> DataFrame:
    return df.join(names_of(star.dimension(table), column), column, "left_semi")


def _attributes(star: StarSchema, table: str, key: str, *attrs: str) -> DataFrame:
    return star.dimension(table).where(F.col(key).isNotNull()).select(key, *attrs)


def revenue_by_account(star: StarSchema) -> DataFrame:
    part = _matched(star, _partial(star, "account"), "account", "accounts")
    return part.select("account", F.col(_PART).cast("decimal(30,2)").alias(REVENUE))


def revenue_by_sector(star: StarSchema) -> DataFrame:
    part = _partial(star, "account").join(_attributes(star, "accounts", "account", "sector"), "account")
    return part.groupBy("sector").agg(_total())


def revenue_by_product(star: StarSchema) -> DataFrame:
    part = _matched(star, _partial(star, "product"), "product", "products")
    return part.select("product", F.col(_PART).cast("decimal(30,2)").alias(REVENUE))


def revenue_by_product_series(star: StarSchema) -> DataFrame:
    part = _partial(star, "product").join(_attributes(star, "products", "product", "series"), "product")
    return part.groupBy(F.col("series").alias("product_series")).agg(_total())


def revenue_by_product_and_sector(star: StarSchema) -> DataFrame:
    part = _matched(star, _partial(star, "product", "account"), "product", "products")
    part = part.join(_attributes(star, "accounts", "account", "sector"), "account")
    return part.groupBy("product", "sector").agg(_total())


def revenue_by_sales_agent(star: StarSchema) -> DataFrame:
    part = _matched(star, _partial(star, "sales_agent"), "sales_agent", "sales_teams")
    return part.select("sales_agent", F.col(_PART).cast("decimal(30,2)").alias(REVENUE))


def revenue_by_manager(star: StarSchema) -> DataFrame:
    part = _partial(star, "sales_agent").join(
        _attributes(star, "sales_teams", "sales_agent", "manager"), "sales_agent")
    return part.groupBy("manager").agg(_total())


def revenue_by_day(star: StarSchema) -> DataFrame:
    part = _partial(star, "engage_date")
    return part.select(day_to_date("engage_date").alias("engage_date"),
                       F.col(_PART).cast("decimal(30,2)").alias(REVENUE))


def _by_calendar(star: StarSchema, part_name: str, part: Column) -> DataFrame:
    d = day_to_date("engage_date")
    rows = _closed(star).where(F.col("engage_date").isNotNull())
    return rows.groupBy(F.year(d).alias("year"), part.alias(part_name)).agg(_total("close_value"))


def revenue_by_month(star: StarSchema) -> DataFrame:
    return _by_calendar(star, "month", F.month(day_to_date("engage_date")))


def revenue_by_quarter(star: StarSchema) -> DataFrame:
    return _by_calendar(star, "quarter", F.quarter(day_to_date("engage_date")))


def revenue_by_sales_agent_and_time(star: StarSchema) -> DataFrame:
    part = _matched(star, _partial(star, "sales_agent", "engage_date"), "sales_agent", "sales_teams")
    return part.select("sales_agent", day_to_date("engage_date").alias("engage_date"),
                       F.col(_PART).cast("decimal(30,2)").alias(REVENUE))


def revenue_by_time(star: StarSchema) -> DataFrame:
    """The grand total over every deal: no join, no closed filter."""
    return star.deals.agg(_total("close_value"))


# For collated stars: (dimension joined on its name, attribute columns kept,
# group columns, drop rows with a NULL in these fact columns).
_FACT_FORM = {
    "revenue_by_account": (None, (), ("account",), ("account",)),
    "revenue_by_sector": ("accounts", ("sector",), ("sector",), ("account",)),
    "revenue_by_product": (None, (), ("product",), ("product",)),
    "revenue_by_product_series": ("products", ("series",), ("product_series",), ("product",)),
    "revenue_by_product_and_sector": ("accounts", ("sector",), ("product", "sector"), ("product", "account")),
    "revenue_by_sales_agent": (None, (), ("sales_agent",), ("sales_agent",)),
    "revenue_by_manager": ("sales_teams", ("manager",), ("manager",), ("sales_agent",)),
    "revenue_by_day": (None, (), ("engage_date",), ("engage_date",)),
    "revenue_by_month": (None, (), ("year", "month"), ("engage_date",)),
    "revenue_by_quarter": (None, (), ("year", "quarter"), ("engage_date",)),
    "revenue_by_sales_agent_and_time": (None, (), ("sales_agent", "engage_date"), ("sales_agent", "engage_date")),
}
_DIM_KEY = {"accounts": "account", "products": "product", "sales_teams": "sales_agent"}


def fact_report(star: StarSchema, name: str) -> DataFrame:
    """A report grouped over the fact itself (used for collated stars, where
    names that differ in case or accents must fall into one group)."""
    fact = star.fact_deals()
    if name == "revenue_by_time":
        return fact.agg(_total("close_value"))
    dim, attrs, groups, required = _FACT_FORM[name]
    rows = fact.where(F.col("close_date").isNotNull())
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    if dim is not None:
        key = _DIM_KEY[dim]
        rows = rows.join(_attributes(star, dim, key, *attrs), key)
    rows = (rows.withColumn("product_series", F.col("series")) if "series" in attrs else rows)
    rows = rows.withColumn("year", F.year("engage_date")).withColumn("month", F.month("engage_date")) \
               .withColumn("quarter", F.quarter("engage_date"))
    return rows.groupBy(*groups).agg(_total("close_value"))


def _collation_aware(name, build):
    def report(star: StarSchema) -> DataFrame:
        return fact_report(star, name) if star.collation else build(star)
    report.__name__ = name
    report.__doc__ = build.__doc__
    return report


REPORTS = {
    "revenue_by_account": revenue_by_account,
    "revenue_by_sector": revenue_by_sector,
    "revenue_by_product": revenue_by_product,
    "revenue_by_product_series": revenue_by_product_series,
    "revenue_by_product_and_sector": revenue_by_product_and_sector,
    "revenue_by_sales_agent": revenue_by_sales_agent,
    "revenue_by_manager": revenue_by_manager,
    "revenue_by_day": revenue_by_day,
    "revenue_by_month": revenue_by_month,
    "revenue_by_quarter": revenue_by_quarter,
    "revenue_by_sales_agent_and_time": revenue_by_sales_agent_and_time,
    "revenue_by_time": revenue_by_time,
}
REPORTS = {name: _collation_aware(name, build) for name, build in REPORTS.items()}
