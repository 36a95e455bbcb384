"""Jobs without a SQL statement, checked against plain-Python versions."""

import json
import os
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

from tidemark.plans import cdc_jobs

DEAL_TYPES = {"id": int, "engage_date": int, "close_date": int, "close_value": "decimal"}
DEAL_COLUMNS = ["id", "opportunity_id", "sales_agent", "product", "account", "deal_stage",
                "engage_date", "close_date", "close_value"]


def messages(data_dir):
    return pq.read_table(os.path.join(data_dir, "change_messages.parquet")).to_pylist()


def parse(value):
    try:
        env = json.loads(value)
    except ValueError:
        return None
    if not isinstance(env, dict):
        return None
    return env["payload"] if env.get("payload") is not None else env


def typed(image):
    if image is None:
        return None
    out = []
    for c in DEAL_COLUMNS:
        v = image.get(c)
        kind = DEAL_TYPES.get(c)
        if v is None or kind is None:
            out.append(v if v is None or isinstance(v, str) else json.dumps(v))
        elif kind == "decimal":
            try:
                out.append(Decimal(str(v)).quantize(Decimal("0.01")))
            except InvalidOperation:
                out.append(None)
        else:
            out.append(int(v) if isinstance(v, int) or (isinstance(v, str) and v.lstrip("-").isdigit()) else None)
    return tuple(out)


def test_envelope_decode_matches_python(spark, sf001):
    want = {}
    for m in messages(sf001):
        if m["topic"] != "crm.crm.deals" or m["value"] is None:
            continue
        env = parse(m["value"].decode())
        key = json.loads(m["key"].decode())["id"]
        if env is None:
            want[(m["partition"], m["offset"])] = (key, None, None, None, None, None, True)
        else:
            want[(m["partition"], m["offset"])] = (
                key, env.get("op"), env.get("ts_ms"), (env.get("source") or {}).get("table"),
                typed(env.get("before")), typed(env.get("after")), False)
    got = {}
    for r in cdc_jobs.envelope_decode(spark, sf001).collect():
        got[(r.partition, r.offset)] = (
            r.key_id, r.op, r.ts_ms, r.source_table,
            None if r.before is None else tuple(r.before), None if r.after is None else tuple(r.after),
            r.malformed)
    assert got == want


def test_envelope_encode_round_trips(spark, sf001):
    src = {r["id"]: r for r in pq.read_table(os.path.join(sf001, "source_deals.parquet")).to_pylist()}
    rows = cdc_jobs.envelope_encode(spark, sf001).collect()
    assert len(rows) == len(src)
    for r in rows:
        env = json.loads(r.envelope)
        assert env["before"] is None and env["op"] == "r" and env["source"] == {"table": "deals"}
        after, row = env["after"], src[r.id]
        assert list(after) == DEAL_COLUMNS
        for c in DEAL_COLUMNS:
            if c == "close_value" and row[c] is not None:
                assert after[c] == f"{row[c]:.2f}"
            else:
                assert after[c] == row[c]


def test_infer_replica_schema_matches_python(spark, sf001):
    seen = set()
    images = {}
    for m in messages(sf001):
        parts = m["topic"].split(".")
        if parts[1] != "crm" or parts[2] not in ("accounts", "products", "sales_teams", "deals"):
            continue
        if (m["topic"], m["partition"], m["offset"]) in seen or m["value"] is None:
            continue
        seen.add((m["topic"], m["partition"], m["offset"]))
        env = parse(m["value"].decode())
        if env is not None and isinstance(env.get("after"), dict):
            images.setdefault(parts[2], []).append(env["after"])
    want = set()
    for table, imgs in images.items():
        common = [k for k in imgs[0] if all(k in i for i in imgs)]
        for pos, col in enumerate(common, 1):
            values = [i[col] for i in imgs if i[col] is not None]
            if values and all(isinstance(v, int) and not isinstance(v, bool) for v in values):
                kind = "BIGINT"
            elif values and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
                kind = "DECIMAL(10,2)"
            else:
                kind = "STRING"
            want.add((table, pos, col, kind, pos == 1))
        want.add((table, len(common) + 1, "stream_ts", "BIGINT", False))
        want.add((table, len(common) + 2, "batch_ts", "BIGINT", False))
    got = {tuple(r) for r in cdc_jobs.infer_replica_schema(spark, sf001).collect()}
    assert got == want
