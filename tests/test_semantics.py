"""Edge cases on small rows built here, and a property test of applying
changes against a row-by-row model. All names and values are made up."""

import json
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cdc
from tidemark.operators.quality import blank_free_mapping, replace_values
from tidemark.operators.reports import revenue_by_account, revenue_by_time
from tidemark.operators.star import StarSchema
from tidemark.schemas import DEALS, MESSAGE_SCHEMA, TableSpec
from tidemark.session import new_work_dir
from tidemark.sources.storage import TableMovedError, VersionedTable

SMALL = TableSpec("small", (("id", T.LongType()), ("v", T.StringType())))


def replica_rows(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, stream_ts long, batch_ts long")


def events_df(spark, events):
    """events: (key, seq, op, ts, v) with v the image's only value."""
    rows = [(k, s, op, ts, None if op == "d" else (k, v)) for k, s, op, ts, v in events]
    return spark.createDataFrame(rows, "key_id long, seq long, op string, ts_ms long, after struct<id:long,v:string>")


def as_dict(df):
    return {r.id: (r.v, r.stream_ts, r.batch_ts) for r in df.collect()}


# Applying changes -------------------------------------------------------------


def model(rows, batches):
    state = {r[0]: r for r in rows}
    for batch in batches:
        for k, _, op, ts, v in sorted(batch, key=lambda e: e[1]):
            if op == "d":
                state.pop(k, None)
            else:
                state[k] = (k, v, ts, state[k][3] if k in state else None)
    return {k: (r[1], r[2], r[3]) for k, r in state.items()}


event = st.tuples(st.integers(0, 5), st.sampled_from(["c", "u", "r", "d"]), st.integers(0, 50),
                  st.sampled_from(["p", "q", "r"]))


# Decoding messages ----------------------------------------------------------------

def message(key, value, offset, topic="crm.crm.deals", partition=0):
    body = None if value is None else (value if isinstance(value, str) else json.dumps(value)).encode()
    return (json.dumps({"id": key}).encode(), body, topic, partition, offset, None)


def deal(i, stage="Won", **extra):
    return {"id": i, "opportunity_id": f"O{i}", "sales_agent": "Agent", "product": "P", "account": "Acme",
            "deal_stage": stage, "engage_date": 17226, "close_date": None, "close_value": "10.50", **extra}


def test_decoded_images_are_typed_and_wrappers_unwrapped(spark):
    msgs = spark.createDataFrame([
        message(7, {"schema": {}, "payload": {"before": None, "after": deal(7), "op": "r", "ts_ms": 9,
                                              "source": {"db": "crm", "table": "deals"}}}, 0)], MESSAGE_SCHEMA)
    r = cdc.decoded_events(cdc.decode(msgs), DEALS).first()
    assert (r.key_id, r.op, r.ts_ms, r.source_table, r.malformed) == (7, "r", 9, "deals", False)
    assert r.after.close_value == Decimal("10.50") and r.after.engage_date == 17226 and r.before is None


def test_encoded_envelope_parses_back(spark):
    rows = spark.createDataFrame([(5, "O5", None, "Prodüct", "Ácme", "Won", 17226, None, Decimal("0.00"))],
                                 DEALS.schema)
    env = json.loads(cdc.encode_events(cdc.snapshot_events(rows, DEALS, 99, "deals"), DEALS).first().envelope)
    assert env["before"] is None and env["op"] == "r" and env["ts_ms"] == 99
    assert env["source"] == {"table": "deals"}
    assert env["after"]["close_value"] == "0.00" and env["after"]["sales_agent"] is None
    assert env["after"]["account"] == "Ácme" and env["after"]["engage_date"] == 17226


# Change log and archive --------------------------------------------------------------

def log_rows(spark, rows):
    return spark.createDataFrame(rows, "seq long, source_table string, id long, ts_ms long, envelope string")


# Reconciliation ------------------------------------------------------------------

def entry_rows(spark, rows):
    """rows: (batch_id, id, ts_ms, op, after_v)."""
    out = []
    for b, i, ts, op, v in rows:
        env = json.dumps({"before": None, "after": None if op == "d" else {"id": i, "v": v}, "op": op,
                          "ts_ms": ts})
        out.append((b, "small", i, ts, op, env))
    return spark.createDataFrame(out, "batch_id string, source_table string, id long, ts_ms long, op string, "
                                      "envelope string")


B = ["2026_01_0%d_07_00_00" % d for d in range(1, 6)]


def test_commit_fails_when_table_moved(spark):
    table = VersionedTable(spark, new_work_dir(spark, "moved"), SMALL.schema)
    df = spark.createDataFrame([(1, "a")], SMALL.schema)
    table.commit(df, 0)
    with pytest.raises(TableMovedError):
        table.commit(df, 0)
    assert table.current_version() == 1


# Star and loads ---------------------------------------------------------------------

def test_orphan_deal_counts_only_in_grand_total(spark):
    deals = spark.createDataFrame([(1, "O1", None, None, "Acme", "Won", 1, 2, Decimal("5.00")),
                                   (2, "O2", None, None, "acme", "Won", 1, 2, Decimal("7.00")),
                                   (3, "O3", None, None, None, "Engaging", 1, None, Decimal("1.00"))],
                                  DEALS.schema)
    accounts = spark.createDataFrame([("Acme", "x")], "account string, sector string")
    star = StarSchema(deals, accounts, spark.createDataFrame([], "product string, series string"),
                      spark.createDataFrame([], "sales_agent string, manager string"))
    assert [(r.account, r.total_revenue) for r in revenue_by_account(star).collect()] == [("Acme", Decimal("5.00"))]
    assert revenue_by_time(star).first()[0] == Decimal("13.00")
    assert sorted((r.opportunity_id, r.account) for r in star.fact_deals().collect()) == [
        ("O1", "Acme"), ("O2", None), ("O3", None)]


def test_whole_value_repair_only(spark):
    lines = spark.createDataFrame([(1, "GTXPro"), (2, "GTXPro X"), (3, "gtxpro"), (4, None)],
                                  "line_no long, product string")
    products = spark.createDataFrame([("GTX Pro",), ("Solo",)], "product string")
    fixed = replace_values(lines, "product", blank_free_mapping(products, "product"))
    assert sorted((r.line_no, r.product) for r in fixed.collect()) == [
        (1, "GTX Pro"), (2, "GTXPro X"), (3, "gtxpro"), (4, None)]
    twice = replace_values(fixed, "product", blank_free_mapping(products, "product"))
    assert sorted(twice.collect()) == sorted(fixed.collect())


def test_collated_lookup_matches_other_case(spark):
    deals = spark.createDataFrame([(1, "O1", None, None, "acme", "Won", 1, 2, Decimal("5.00"))], DEALS.schema)
    dims = [spark.createDataFrame([("Acme",)], "account string"),
            spark.createDataFrame([], "product string"), spark.createDataFrame([], "sales_agent string")]
    assert StarSchema(deals, *dims).fact_deals().first().account is None
    assert StarSchema(deals, *dims, collation="UNICODE_CI_AI").fact_deals().first().account == "Acme"


def test_collated_reports_group_names_of_one_account(spark):
    deals = spark.createDataFrame([(1, "O1", None, None, "acme", "Won", 1, 2, Decimal("5.00")),
                                   (2, "O2", None, None, "Acme", "Won", 1, 2, Decimal("7.00"))], DEALS.schema)
    dims = [spark.createDataFrame([("Acme", "x")], "account string, sector string"),
            spark.createDataFrame([], "product string, series string"),
            spark.createDataFrame([], "sales_agent string, manager string")]
    from tidemark.operators.reports import REPORTS
    exact = REPORTS["revenue_by_account"](StarSchema(deals, *dims)).collect()
    collated = REPORTS["revenue_by_account"](StarSchema(deals, *dims, collation="UNICODE_CI_AI")).collect()
    assert [tuple(r) for r in exact] == [("Acme", Decimal("7.00"))]
    assert [tuple(r) for r in collated] == [("Acme", Decimal("12.00"))]
    sector = REPORTS["revenue_by_sector"](StarSchema(deals, *dims, collation="UNICODE_CI_AI")).collect()
    assert [tuple(r) for r in sector] == [("x", Decimal("12.00"))]


def test_failed_write_releases_its_claim(spark):
    table = VersionedTable(spark, new_work_dir(spark, "failing"), SMALL.schema)
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("id"), "v")
    with pytest.raises(Exception):
        table.commit(bad, 0)
    assert table.current_version() == 0
    table.commit(spark.createDataFrame([(1, "a")], SMALL.schema), 0)
    assert table.current_version() == 1


def test_same_tag_takes_over_an_unfinished_claim(spark):
    from tidemark.sources import storage
    table = VersionedTable(spark, new_work_dir(spark, "replayed"), SMALL.schema)
    storage.create_marker(spark, f"{table.path}/v=00000001.claim", "epoch-7")
    with pytest.raises(TableMovedError):
        table.commit(spark.createDataFrame([(1, "a")], SMALL.schema), 0, tag="epoch-8")
    table.commit(spark.createDataFrame([(1, "a")], SMALL.schema), 0, tag="epoch-7")
    assert table.current_version() == 2 and table.tag_version("epoch-7") == 2
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


def test_second_nightly_run_waits_for_the_first(spark, sf0001):
    from tidemark.plans import reconcile_jobs
    from tidemark.sources import storage
    root = new_work_dir(spark, "nightly-test")
    assert storage.create_marker(spark, f"{root}/_running/2027_01_01_07_00_00.other")
    with pytest.raises(RuntimeError):
        reconcile_jobs.nightly_batch(spark, sf0001, root=root)
