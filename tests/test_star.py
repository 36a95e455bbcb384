from decimal import Decimal

import pytest

from tidemark.operators.star import DuplicateDimensionKeyError, StarSchema
from tidemark.plans import star_jobs
from tests.oracle import assert_same

MODELS = ["dim_account", "dim_product", "dim_sales_team", "dim_deal_stage", "dim_engage_date",
          "dim_close_date", "fact_deals", "revenue_by_account", "revenue_by_sector",
          "revenue_by_product", "revenue_by_product_series", "revenue_by_product_and_sector",
          "revenue_by_sales_agent", "revenue_by_manager", "revenue_by_day", "revenue_by_month",
          "revenue_by_quarter", "revenue_by_sales_agent_and_time", "revenue_by_time",
          "star_data_tests", "publish_views"]


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_sql(spark, sf001, name):
    job = getattr(star_jobs, name)
    assert_same(job(spark, sf001), sf001, getattr(star_jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["revenue_by_sector", "fact_deals", "dim_close_date"])
def test_model_matches_sql_on_irregular_rows(spark, odd, name):
    job = getattr(star_jobs, name)
    assert_same(job(spark, odd), odd, getattr(star_jobs, name.upper() + "_SQL"))


def test_publish_views_counts_every_model(spark, sf0001):
    counts = {r.model: r.row_count for r in star_jobs.publish_views(spark, sf0001).collect()}
    assert set(counts) == set(star_jobs.MODEL_NAMES)
    assert counts["revenue_by_time"] == 1
    assert spark.sql("SELECT count(*) FROM fact_deals").first()[0] == counts["fact_deals"]


def test_duplicate_dimension_name_fails(spark):
    # Made-up rows: one deal and an account name that occurs twice.
    deals = spark.createDataFrame(
        [(1, "O1", "A", "P", "Acme", "Won", 17226, 17240, Decimal("10.00"))],
        "id long, opportunity_id string, sales_agent string, product string, account string, "
        "deal_stage string, engage_date int, close_date int, close_value decimal(20,2)")
    accounts = spark.createDataFrame([("Acme", "x"), ("Acme", "y")], "account string, sector string")
    products = spark.createDataFrame([("P", "s")], "product string, series string")
    teams = spark.createDataFrame([("A", "M")], "sales_agent string, manager string")
    star = StarSchema(deals, accounts, products, teams)
    with pytest.raises(DuplicateDimensionKeyError):
        star.check_keys()


def test_dates_ignore_session_zone(spark):
    deals = spark.createDataFrame([(17226,), (-1,), (None,)], "close_date int")
    star = StarSchema(deals, None, None, None)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = {r.close_date.isoformat(): r for r in star.dim_close_date().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert set(rows) == {"2017-03-01", "1969-12-31"}
    assert rows["2017-03-01"].day_of_week == "Wednesday" and rows["2017-03-01"].quarter == 1
