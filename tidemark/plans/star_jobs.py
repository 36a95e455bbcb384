"""Star-schema jobs: dimensions, fact, reports, view publishing, data tests.

Each job takes a session and a data folder holding the replica tables
(``accounts``, ``products``, ``sales_teams``, ``deals``) and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables of those names; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reports
from tidemark.operators.star import StarSchema
from tidemark.sources.tables import read_table


def load_star(spark: SparkSession, data_dir: str, check_keys: bool = True) -> StarSchema:
    """The star's four replicas from a data folder, optionally after the duplicate-name guard."""
    star = StarSchema(*(read_table(spark, data_dir, t)
                        for t in ("deals", "accounts", "products", "sales_teams")))
    return star.check_keys() if check_keys else star


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account dimension: every account row's customer attributes."""
    return load_star(spark, data_dir, check_keys=False).dim_account()


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: every product row."""
    return load_star(spark, data_dir, check_keys=False).dim_product()


def dim_sales_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-team dimension: every agent row with manager and office."""
    return load_star(spark, data_dir, check_keys=False).dim_sales_team()


def dim_deal_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct deal stages that occur (NULL included)."""
    return load_star(spark, data_dir, check_keys=False).dim_deal_stage()


def dim_engage_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct engage dates with year, month, day, quarter and weekday."""
    return load_star(spark, data_dir, check_keys=False).dim_engage_date()


def dim_close_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct close dates with year, month, day, quarter and weekday."""
    return load_star(spark, data_dir, check_keys=False).dim_close_date()


def fact_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deal with exact-match dimension names and real dates."""
    return load_star(spark, data_dir).fact_deals()


def _report(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return reports.REPORTS[name](load_star(spark, data_dir))
    job.__name__ = name
    job.__doc__ = reports.REPORTS[name].__doc__
    return job


revenue_by_account = _report("revenue_by_account")
revenue_by_sector = _report("revenue_by_sector")
revenue_by_product = _report("revenue_by_product")
revenue_by_product_series = _report("revenue_by_product_series")
revenue_by_product_and_sector = _report("revenue_by_product_and_sector")
revenue_by_sales_agent = _report("revenue_by_sales_agent")
revenue_by_manager = _report("revenue_by_manager")
revenue_by_day = _report("revenue_by_day")
revenue_by_month = _report("revenue_by_month")
revenue_by_quarter = _report("revenue_by_quarter")
revenue_by_sales_agent_and_time = _report("revenue_by_sales_agent_and_time")
revenue_by_time = _report("revenue_by_time")

MODEL_NAMES = ("dim_account", "dim_product", "dim_sales_team", "dim_deal_stage",
               "dim_engage_date", "dim_close_date", "fact_deals", *reports.REPORTS)


def publish(spark: SparkSession, star: StarSchema) -> list[str]:
    """Register the nineteen models as temporary views, dimensions and fact first."""
    star.check_keys()
    models = {
        "dim_account": star.dim_account(), "dim_product": star.dim_product(),
        "dim_sales_team": star.dim_sales_team(), "dim_deal_stage": star.dim_deal_stage(),
        "dim_engage_date": star.dim_engage_date(), "dim_close_date": star.dim_close_date(),
        "fact_deals": star.fact_deals(),
    }
    models.update({name: build(star) for name, build in reports.REPORTS.items()})
    for name in MODEL_NAMES:
        models[name].createOrReplaceTempView(name)
    return list(MODEL_NAMES)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models, then count what a query of each name returns."""
    names = publish(spark, load_star(spark, data_dir, check_keys=False))
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("model"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def star_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """unique and not_null on dim_account.account and dim_close_date.close_date."""
    star = load_star(spark, data_dir, check_keys=False)

    def tests(model: str, df: DataFrame, column: str) -> list[DataFrame]:
        per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        unique = per_value.where(F.col(column).isNotNull() & (F.col("n") > 1)).agg(
            F.count(F.lit(1)).alias("failures"))
        not_null = df.where(F.col(column).isNull()).agg(F.count(F.lit(1)).alias("failures"))
        return [t.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                         F.lit(name).alias("test_name"), "failures")
                for name, t in (("unique", unique), ("not_null", not_null))]

    parts = (tests("dim_account", star.dim_account(), "account")
             + tests("dim_close_date", star.dim_close_date(), "close_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The same results in plain SQL (run in DuckDB by the tests) ------------------

FACT_DEALS_SQL = """
SELECT d.opportunity_id, a.account, p.product, t.sales_agent, d.deal_stage,
       DATE '1970-01-01' + d.engage_date AS engage_date,
       DATE '1970-01-01' + d.close_date AS close_date,
       d.close_value
FROM deals d
LEFT JOIN (SELECT DISTINCT account FROM accounts) a ON a.account = d.account
LEFT JOIN (SELECT DISTINCT product FROM products) p ON p.product = d.product
LEFT JOIN (SELECT DISTINCT sales_agent FROM sales_teams) t ON t.sales_agent = d.sales_agent
"""

_WITH_FACT = "WITH fact AS (" + FACT_DEALS_SQL + ")\n"
_TOTAL = "CAST(SUM(f.close_value) AS DECIMAL(30,2)) AS total_revenue"

DIM_ACCOUNT_SQL = """SELECT account, sector, year_established, revenue, employees,
       office_location, subsidiary_of FROM accounts"""
DIM_PRODUCT_SQL = "SELECT product, series, sales_price FROM products"
DIM_SALES_TEAM_SQL = "SELECT sales_agent, manager, regional_office FROM sales_teams"
DIM_DEAL_STAGE_SQL = "SELECT DISTINCT deal_stage AS deal_stage_name FROM deals"
_DATE_DIM = """SELECT d AS {c}, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       CAST(day(d) AS INT) AS day, CAST(quarter(d) AS INT) AS quarter, dayname(d) AS day_of_week
FROM (SELECT DISTINCT DATE '1970-01-01' + {c} AS d FROM deals WHERE {c} IS NOT NULL) x"""
DIM_ENGAGE_DATE_SQL = _DATE_DIM.format(c="engage_date")
DIM_CLOSE_DATE_SQL = _DATE_DIM.format(c="close_date")

REVENUE_BY_ACCOUNT_SQL = _WITH_FACT + f"""
SELECT a.account, {_TOTAL} FROM fact f JOIN accounts a ON a.account = f.account
WHERE f.close_date IS NOT NULL GROUP BY a.account"""
REVENUE_BY_SECTOR_SQL = _WITH_FACT + f"""
SELECT a.sector, {_TOTAL} FROM fact f JOIN accounts a ON a.account = f.account
WHERE f.close_date IS NOT NULL GROUP BY a.sector"""
REVENUE_BY_PRODUCT_SQL = _WITH_FACT + f"""
SELECT p.product, {_TOTAL} FROM fact f JOIN products p ON p.product = f.product
WHERE f.close_date IS NOT NULL GROUP BY p.product"""
REVENUE_BY_PRODUCT_SERIES_SQL = _WITH_FACT + f"""
SELECT p.series AS product_series, {_TOTAL} FROM fact f JOIN products p ON p.product = f.product
WHERE f.close_date IS NOT NULL GROUP BY p.series"""
REVENUE_BY_PRODUCT_AND_SECTOR_SQL = _WITH_FACT + f"""
SELECT p.product, a.sector, {_TOTAL} FROM fact f
JOIN products p ON p.product = f.product JOIN accounts a ON a.account = f.account
WHERE f.close_date IS NOT NULL GROUP BY p.product, a.sector"""
REVENUE_BY_SALES_AGENT_SQL = _WITH_FACT + f"""
SELECT t.sales_agent, {_TOTAL} FROM fact f JOIN sales_teams t ON t.sales_agent = f.sales_agent
WHERE f.close_date IS NOT NULL GROUP BY t.sales_agent"""
REVENUE_BY_MANAGER_SQL = _WITH_FACT + f"""
SELECT t.manager, {_TOTAL} FROM fact f JOIN sales_teams t ON t.sales_agent = f.sales_agent
WHERE f.close_date IS NOT NULL GROUP BY t.manager"""
REVENUE_BY_DAY_SQL = _WITH_FACT + f"""
SELECT f.engage_date, {_TOTAL} FROM fact f
WHERE f.close_date IS NOT NULL AND f.engage_date IS NOT NULL GROUP BY f.engage_date"""
REVENUE_BY_MONTH_SQL = _WITH_FACT + f"""
SELECT CAST(year(f.engage_date) AS INT) AS year, CAST(month(f.engage_date) AS INT) AS month, {_TOTAL}
FROM fact f WHERE f.close_date IS NOT NULL AND f.engage_date IS NOT NULL GROUP BY 1, 2"""
REVENUE_BY_QUARTER_SQL = _WITH_FACT + f"""
SELECT CAST(year(f.engage_date) AS INT) AS year, CAST(quarter(f.engage_date) AS INT) AS quarter, {_TOTAL}
FROM fact f WHERE f.close_date IS NOT NULL AND f.engage_date IS NOT NULL GROUP BY 1, 2"""
REVENUE_BY_SALES_AGENT_AND_TIME_SQL = _WITH_FACT + f"""
SELECT t.sales_agent, f.engage_date, {_TOTAL} FROM fact f
JOIN sales_teams t ON t.sales_agent = f.sales_agent
WHERE f.close_date IS NOT NULL AND f.engage_date IS NOT NULL GROUP BY t.sales_agent, f.engage_date"""
REVENUE_BY_TIME_SQL = _WITH_FACT + f"SELECT {_TOTAL} FROM fact f"

STAR_DATA_TESTS_SQL = """
SELECT 'dim_account' AS model, 'account' AS column_name, 'unique' AS test_name,
       (SELECT count(*) FROM (SELECT account FROM accounts WHERE account IS NOT NULL
                              GROUP BY account HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'dim_account', 'account', 'not_null', (SELECT count(*) FROM accounts WHERE account IS NULL)
UNION ALL SELECT 'dim_close_date', 'close_date', 'unique', 0
UNION ALL SELECT 'dim_close_date', 'close_date', 'not_null', 0
"""

PUBLISH_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS model, count(*) AS row_count FROM ({globals()[name.upper() + '_SQL']}) m"
    for name in MODEL_NAMES)
