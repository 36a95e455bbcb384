"""Change-stream jobs over a data folder: decode, classify, apply, snapshot, diff.

Inputs are ``change_messages`` (raw broker messages), the ``deals`` replica
and the ``source_deals`` table. Jobs that change a replica commit a new
version of it under the session's shared folder and return that version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cdc, replica
from tidemark.plans.stream_jobs import STREAM_EVENTS_CTE as _STREAM_EVENTS_CTE
from tidemark.schemas import DEALS, REPLICAS, TableSpec
from tidemark.session import new_work_dir
from tidemark.sources import storage
from tidemark.sources.storage import VersionedTable
from tidemark.sources.tables import read_table

# Time stamped on events made from a table snapshot: 2027-01-01 00:00:00 UTC.
SNAPSHOT_TS_MS = 1798761600000


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's raw change messages."""
    return read_table(spark, data_dir, "change_messages")


def table_messages(spark: SparkSession, data_dir: str, table: str, distinct: bool = True) -> DataFrame:
    """Decoded messages of one table; ``distinct`` drops redelivered copies."""
    msgs = cdc.for_table(messages(spark, data_dir), table)
    if distinct:
        msgs = cdc.distinct_messages(msgs)
    return cdc.decode(msgs)


def commit_replica(spark: SparkSession, current: DataFrame, events: DataFrame, spec: TableSpec,
                   purpose: str) -> DataFrame:
    """Apply ``events`` to ``current``, commit the result as the first version
    of a new replica table and read it back."""
    table = VersionedTable(spark, new_work_dir(spark, purpose), spec.replica_schema)
    replica.commit_changes(table, current, events, spec, table.current_version())
    return table.read()


def route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the included database and subscribed tables, each once, labelled with its table."""
    routed = cdc.route(cdc.distinct_messages(messages(spark, data_dir)))
    return routed.select("topic", "partition", "offset", "table_name")


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal messages decoded into key, op, time, source and typed images; malformed values flagged."""
    decoded = table_messages(spark, data_dir, "deals").where(F.col("value").isNotNull())
    return cdc.decoded_events(decoded, DEALS)


def classify_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsable deal event with the action its op implies: upsert, delete or ignore."""
    return cdc.classify(table_messages(spark, data_dir, "deals"))


def cdc_dead_letters(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the deal messages that cannot be stored to a dead-letter table.

    ``target`` is the table's folder (a new one when omitted). Messages that it
    already has are not appended again, so a repeated run adds nothing."""
    letters = cdc.dead_letters(table_messages(spark, data_dir, "deals"), DEALS)
    path = target or new_work_dir(spark, "dead-letters-deals")
    if target and storage.committed(spark, target):
        letters = letters.join(spark.read.parquet(target).select("partition", "offset"), ["partition", "offset"],
                               "left_anti")
    letters.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _deal_events(spark: SparkSession, data_dir: str, rejected: tuple[str, ...] = ("unknown_column", "too_long")) -> DataFrame:
    # Copies of one message carry the same seq, so the per-key aggregation
    # gives the same result with or without them: no de-duplicating shuffle.
    return cdc.applicable_events(table_messages(spark, data_dir, "deals", distinct=False), DEALS, rejected)


def cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal replica after its upsert events (last arrival wins, no delete applied)."""
    return replica.upsert(read_table(spark, data_dir, "deals"), _deal_events(spark, data_dir), DEALS)


def cdc_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal replica without the rows that delete events name."""
    decoded = table_messages(spark, data_dir, "deals", distinct=False)
    e = F.col("env")
    deletes = decoded.where(e.isNotNull() & ~e["malformed"]).select("key_id", e["op"].alias("op"))
    return replica.delete(read_table(spark, data_dir, "deals"), deletes, DEALS)


def cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deal change stream to the deal replica and commit the result.

    An upsert that cannot be stored as it is, a value of the wrong type included, changes
    nothing: the row keeps what the event before left."""
    return commit_replica(spark, read_table(spark, data_dir, "deals"), _deal_events(spark, data_dir, cdc.UNSTORABLE), DEALS,
                          "replica-deals")


def cdc_snapshot(spark: SparkSession, data_dir: str, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """Every source deal as a snapshot-read event, for bootstrapping a replica."""
    return cdc.snapshot_events(read_table(spark, data_dir, "source_deals"), DEALS, ts_ms, "deals")


def bootstrap_replica(spark: SparkSession, data_dir: str, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """A fresh deal replica: the source snapshot applied to an empty replica."""
    events = cdc.snapshot_events(read_table(spark, data_dir, "source_deals"), DEALS, ts_ms, "deals")
    events = events.select(F.col("id").alias("key_id"), F.lit(0).cast("bigint").alias("seq"),
                           "op", "ts_ms", "after")
    return commit_replica(spark, replica.empty_replica(spark, DEALS), events, DEALS, "replica-deals")


def cdc_diff(spark: SparkSession, data_dir: str, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """The create, update and delete events that turn the deal replica into the source table."""
    old = read_table(spark, data_dir, "deals").select(*DEALS.names)
    new = read_table(spark, data_dir, "source_deals").select(*DEALS.names)
    return cdc.diff_events(old, new, DEALS, ts_ms)


def envelope_encode(spark: SparkSession, data_dir: str, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """Snapshot events of the source deals serialized as JSON envelopes."""
    return cdc.encode_events(cdc_snapshot(spark, data_dir, ts_ms), DEALS)


def replica_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals missing from, extra in, or differing in the replica vs the source."""
    diff = cdc_diff(spark, data_dir)
    kind = F.when(F.col("op") == "c", "missing").when(F.col("op") == "d", "extra").otherwise("differs")
    return diff.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("ids"))


def infer_replica_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each replica's schema from the events and create absent tables."""
    inferred = cdc.infer_schema(cdc.decode(cdc.route(messages(spark, data_dir))))
    rows = inferred.collect()  # one row per table and column
    root = new_work_dir(spark, "replicas")
    for table in sorted({r.table_name for r in rows}):
        cols = sorted((r for r in rows if r.table_name == table), key=lambda r: r.position)
        schema = T.StructType([T.StructField(r.column_name, _INFERRED_TYPES[r.data_type]) for r in cols])
        ensure_table(spark, f"{root}/{table}", schema)
    return spark.createDataFrame(rows, inferred.schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> VersionedTable:
    """Create an empty versioned table with ``schema`` unless one exists."""
    table = VersionedTable(spark, path, schema)
    if table.current_version() == 0:
        table.commit(spark.createDataFrame([], schema), 0)
    return table


_INFERRED_TYPES = {"BIGINT": T.LongType(), "DECIMAL(10,2)": T.DecimalType(10, 2), "STRING": T.StringType()}


# The same results in plain SQL (run in DuckDB by the tests) ------------------


_DEAL_FIELDS = ("id", "opportunity_id", "sales_agent", "product", "account", "deal_stage",
                "engage_date", "close_date", "close_value")
_KNOWN_LIST = "[" + ", ".join(f"'{c}'" for c in _DEAL_FIELDS) + "]"
_WIDTH = "greatest(" + ", ".join(f"coalesce(length(env->>'$.after.{c}'), 0)" for c in _DEAL_FIELDS) + ")"

# Deal messages once each, with the envelope (payload if wrapped) as JSON;
# env is NULL for tombstones and for values that are not JSON objects.
_DEAL_MESSAGES_CTE = f"""
WITH msg AS (
  SELECT DISTINCT partition, "offset", key, value FROM change_messages WHERE topic = 'crm.crm.deals'
), txt AS (
  SELECT partition, "offset", CAST(json_extract(decode(key), '$.id') AS BIGINT) AS key_id,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v FROM msg
), parsed AS (
  SELECT partition, "offset", key_id, v,
         CASE WHEN v IS NOT NULL THEN (CASE WHEN json_valid(v) THEN
           (CASE WHEN json_type(v) = 'OBJECT' THEN
              (CASE WHEN json_exists(v, '$.payload') THEN json_extract(v, '$.payload') ELSE CAST(v AS JSON) END)
            END) END) END AS env,
         CASE WHEN v IS NOT NULL THEN NOT coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) END
           AS malformed
  FROM txt
), flagged AS (
  SELECT *, env->>'op' AS op,
         CASE WHEN env->>'op' IN ('c', 'u', 'r') THEN
           CASE WHEN len(list_filter(json_keys(env->'after'), lambda k: NOT list_contains({_KNOWN_LIST}, k))) > 0
                THEN 'unknown_column'
                WHEN {_WIDTH} > 255 THEN 'too_long' END END AS reject
  FROM parsed
)
"""


def _typed_after(prefix: str) -> str:
    types = {"id": "BIGINT", "engage_date": "INTEGER", "close_date": "INTEGER", "close_value": "DECIMAL(20,2)"}
    parts = []
    for c in _DEAL_FIELDS:
        expr = f"{prefix}->>'$.{c}'"
        parts.append(f"TRY_CAST({expr} AS {types[c]}) AS {c}" if c in types else f"{expr} AS {c}")
    return ", ".join(parts)


CLASSIFY_OPS_SQL = _DEAL_MESSAGES_CTE + """
SELECT partition, "offset", op,
       CASE WHEN op IN ('c', 'u', 'r') THEN 'upsert' WHEN op = 'd' THEN 'delete' ELSE 'ignore' END AS action
FROM flagged WHERE env IS NOT NULL
"""

ROUTE_TABLES_SQL = """
SELECT DISTINCT topic, partition, "offset", string_split(topic, '.')[-1] AS table_name
FROM change_messages
WHERE string_split(topic, '.')[-2] = 'crm'
  AND string_split(topic, '.')[-1] IN ('accounts', 'products', 'sales_teams', 'deals')
"""

_LATEST_CTE = _DEAL_MESSAGES_CTE + f""", ev AS (
  SELECT key_id, "offset" AS seq, op, CAST(env->>'ts_ms' AS BIGINT) AS ts_ms, env->'after' AS a
  FROM flagged WHERE env IS NOT NULL AND op IN ('c', 'u', 'r', 'd') AND reject IS NULL
), latest AS (
  SELECT key_id, arg_max(op, seq) AS op, arg_max(ts_ms, seq) AS ts_ms, arg_max(a, seq) AS a,
         bool_or(op = 'd') AS had_delete
  FROM ev {{where}} GROUP BY key_id
), typed AS (
  SELECT key_id, op, ts_ms, had_delete, {_typed_after('a')} FROM latest
)
"""

_MERGE = """
SELECT CASE WHEN t.key_id IS NOT NULL THEN t.key_id ELSE r.id END AS id,
""" + ",\n".join(
    f"       CASE WHEN t.key_id IS NOT NULL THEN t.{c} ELSE r.{c} END AS {c}" for c in _DEAL_FIELDS[1:]
) + """,
       CASE WHEN t.key_id IS NOT NULL THEN t.ts_ms ELSE r.stream_ts END AS stream_ts,
       CASE WHEN t.key_id IS NULL THEN r.batch_ts
            WHEN r.id IS NULL OR {reset} THEN NULL ELSE r.batch_ts END AS batch_ts
FROM deals r FULL OUTER JOIN typed t ON r.id = t.key_id
WHERE t.key_id IS NULL OR t.op <> 'd'
"""

_STORABLE = "WHERE op = 'd' OR NOT (" + " OR ".join(
    f"(a->>'$.{c}' IS NOT NULL AND TRY_CAST(a->>'$.{c}' AS {t}) IS NULL)" for c, t in (
        ("id", "BIGINT"), ("engage_date", "INTEGER"), ("close_date", "INTEGER"), ("close_value", "DECIMAL(20,2)"))) + ")"
CDC_APPLY_SQL = _LATEST_CTE.format(where=_STORABLE) + _MERGE.format(reset="t.had_delete")
CDC_UPSERT_SQL = _LATEST_CTE.format(where="WHERE op IN ('c', 'u', 'r')") + _MERGE.format(reset="false")
CDC_DELETE_SQL = _DEAL_MESSAGES_CTE + """
SELECT * FROM deals WHERE id NOT IN (
  SELECT key_id FROM flagged WHERE env IS NOT NULL AND op = 'd' AND key_id IS NOT NULL)
"""

CDC_DEAD_LETTERS_SQL = _DEAL_MESSAGES_CTE + f"""
SELECT partition, "offset",
       CASE WHEN malformed THEN 'malformed' WHEN reject IS NOT NULL THEN reject ELSE 'bad_value' END AS reason,
       v AS value
FROM flagged
WHERE v IS NOT NULL AND (malformed OR reject IS NOT NULL OR (op IN ('c', 'u', 'r') AND (
  (env->>'$.after.id' IS NOT NULL AND TRY_CAST(env->>'$.after.id' AS BIGINT) IS NULL) OR
  (env->>'$.after.engage_date' IS NOT NULL AND TRY_CAST(env->>'$.after.engage_date' AS INTEGER) IS NULL) OR
  (env->>'$.after.close_date' IS NOT NULL AND TRY_CAST(env->>'$.after.close_date' AS INTEGER) IS NULL) OR
  (env->>'$.after.close_value' IS NOT NULL AND TRY_CAST(env->>'$.after.close_value' AS DECIMAL(20,2)) IS NULL))))
"""

CDC_SNAPSHOT_SQL = f"""
SELECT id, 'r' AS op, CAST({SNAPSHOT_TS_MS} AS BIGINT) AS ts_ms, 'deals' AS source_table,
       CAST(NULL AS STRUCT(id BIGINT, opportunity_id VARCHAR, sales_agent VARCHAR, product VARCHAR,
                           account VARCHAR, deal_stage VARCHAR, engage_date INTEGER, close_date INTEGER,
                           close_value DECIMAL(20,2))) AS before,
       struct_pack({', '.join(f'{c} := {c}' for c in _DEAL_FIELDS)}) AS after
FROM source_deals
"""

BOOTSTRAP_REPLICA_SQL = f"""
SELECT {', '.join(_DEAL_FIELDS)}, CAST({SNAPSHOT_TS_MS} AS BIGINT) AS stream_ts, CAST(NULL AS BIGINT) AS batch_ts
FROM source_deals
"""

_SAME = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _DEAL_FIELDS)
_OLD = "struct_pack(" + ", ".join(f"{c} := o.{c}" for c in _DEAL_FIELDS) + ")"
_NEW = "struct_pack(" + ", ".join(f"{c} := n.{c}" for c in _DEAL_FIELDS) + ")"
CDC_DIFF_SQL = f"""
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CAST({SNAPSHOT_TS_MS} AS BIGINT) AS ts_ms,
       CASE WHEN o.id IS NOT NULL THEN {_OLD} END AS before,
       CASE WHEN n.id IS NOT NULL THEN {_NEW} END AS after
FROM deals o FULL OUTER JOIN source_deals n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR NOT ({_SAME})
"""

REPLICA_DRIFT_SUMMARY_SQL = f"""
SELECT CASE WHEN o.id IS NULL THEN 'missing' WHEN n.id IS NULL THEN 'extra' ELSE 'differs' END AS kind,
       count(*) AS ids
FROM deals o FULL OUTER JOIN source_deals n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR NOT ({_SAME})
GROUP BY 1
"""


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the four subscribed tables that cannot be stored, counted
    per table and reason: the first thing to watch when a replica drifts."""
    decoded = cdc.decode(cdc.distinct_messages(cdc.route(messages(spark, data_dir))))
    return cdc.dead_letters_by_table(decoded, REPLICAS).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("messages"))

_BAD_VALUE_TYPES = {
    "accounts": [("id", "BIGINT"), ("year_established", "INTEGER"), ("revenue", "DECIMAL(20,2)"),
                 ("employees", "INTEGER")],
    "products": [("id", "BIGINT"), ("sales_price", "DECIMAL(10,2)")],
    "sales_teams": [("id", "BIGINT")],
    "deals": [("id", "BIGINT"), ("engage_date", "INTEGER"), ("close_date", "INTEGER"),
              ("close_value", "DECIMAL(20,2)")],
}
_BAD_VALUE = "(" + " OR ".join(
    f"(table_name = '{t}' AND (" + " OR ".join(
        f"(env->>'$.after.{c}' IS NOT NULL AND TRY_CAST(env->>'$.after.{c}' AS {d}) IS NULL)" for c, d in cols)
    + "))" for t, cols in _BAD_VALUE_TYPES.items()) + ")"

# Every message of the four subscribed tables that cannot be stored, with
# the first reason that applies.
DEAD_LETTERS_CTE = _STREAM_EVENTS_CTE.replace("FROM parsed WHERE env IS NOT NULL", "FROM parsed") + f""",
letters AS (
  SELECT table_name, partition, "offset", v AS value,
         CASE WHEN env IS NULL THEN 'malformed' WHEN reject IS NOT NULL THEN reject ELSE 'bad_value' END AS reason
  FROM events
  WHERE v IS NOT NULL AND (env IS NULL OR reject IS NOT NULL OR (op IN ('c', 'u', 'r') AND {_BAD_VALUE}))
)
"""

DEAD_LETTER_SUMMARY_SQL = DEAD_LETTERS_CTE + """
SELECT table_name, reason, count(*) AS messages FROM letters GROUP BY 1, 2"""


def _typed_image_sql(field: str) -> str:
    return (f"CASE WHEN json_type(env, '$.{field}') = 'OBJECT' THEN struct_pack("
            + ", ".join(f"{c} := {_typed_field(field, c)}" for c in _DEAL_FIELDS) + ") END")


def _typed_field(image: str, column: str) -> str:
    types = {"id": "BIGINT", "engage_date": "INTEGER", "close_date": "INTEGER", "close_value": "DECIMAL(20,2)"}
    expr = f"env->>'$.{image}.{column}'"
    return f"TRY_CAST({expr} AS {types[column]})" if column in types else expr


ENVELOPE_DECODE_SQL = _DEAL_MESSAGES_CTE + f"""
SELECT partition, "offset", key_id, op, CAST(env->>'ts_ms' AS BIGINT) AS ts_ms,
       env->>'$.source.table' AS source_table,
       {_typed_image_sql('before')} AS before,
       {_typed_image_sql('after')} AS after,
       malformed
FROM flagged WHERE v IS NOT NULL
"""

INFER_REPLICA_SCHEMA_SQL = _STREAM_EVENTS_CTE.replace("FROM parsed WHERE env IS NOT NULL", "FROM parsed") + """
, images AS (
  SELECT table_name, env->'after' AS a, row_number() OVER () AS img
  FROM events WHERE env IS NOT NULL AND json_type(env, '$.after') = 'OBJECT'
), per_table AS (
  SELECT table_name, count(*) AS n FROM images GROUP BY 1
), fields AS (
  SELECT table_name, img, a, unnest(json_keys(a)) AS k, unnest(range(len(json_keys(a)))) AS pos FROM images
), kinds AS (
  SELECT table_name, k, pos, json_type(a, '$."' || k || '"') AS t FROM fields
), stats AS (
  SELECT table_name, k, count(*) AS seen, min(pos) AS pos,
         count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS ints,
         count(*) FILTER (WHERE t = 'DOUBLE') AS fracs,
         count(*) FILTER (WHERE t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) AS others
  FROM kinds GROUP BY 1, 2
), cols AS (
  SELECT s.table_name, s.k AS column_name,
         CASE WHEN others = 0 AND fracs = 0 AND ints > 0 THEN 'BIGINT'
              WHEN others = 0 AND fracs > 0 THEN 'DECIMAL(10,2)' ELSE 'STRING' END AS data_type,
         CAST(row_number() OVER (PARTITION BY s.table_name ORDER BY s.pos, s.k) AS INTEGER) AS position
  FROM stats s JOIN per_table p ON p.table_name = s.table_name WHERE s.seen = p.n
)
SELECT table_name, position, column_name, data_type, position = 1 AS is_key FROM cols
UNION ALL
SELECT table_name, CAST(max(position) + 1 AS INTEGER), 'stream_ts', 'BIGINT', false FROM cols GROUP BY table_name
UNION ALL
SELECT table_name, CAST(max(position) + 2 AS INTEGER), 'batch_ts', 'BIGINT', false FROM cols GROUP BY table_name
"""

_ENCODED_AFTER = "struct_pack(" + ", ".join(
    f"{c} := CAST({c} AS VARCHAR)" if c == "close_value" else f"{c} := {c}" for c in _DEAL_FIELDS) + ")"
ENVELOPE_ENCODE_SQL = f"""
SELECT id, CAST(to_json(struct_pack(before := NULL, after := {_ENCODED_AFTER},
                                    source := struct_pack("table" := 'deals'), op := 'r',
                                    ts_ms := CAST({SNAPSHOT_TS_MS} AS BIGINT))) AS VARCHAR) AS envelope
FROM source_deals
"""

STREAM_DEAD_LETTERS_SQL = DEAD_LETTERS_CTE + """
SELECT table_name, partition, "offset", reason, value FROM letters"""
