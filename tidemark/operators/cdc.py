"""Change capture and decoding: from raw messages to typed change events.

Raw messages have the columns a message-broker source delivers (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``). Decoding
parses each value once; later steps read fields of that parsed struct.
Snapshots and diffs produce events from tables, for bootstrapping a replica
or for re-synchronising one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import (
    DELETE_OP, UPSERT_OPS, encode_envelope, envelope_fields, is_json_object, message_key_id, raw_envelope,
    rejected_upsert, typed_image, upsert_reject_reason,
)
from tidemark.schemas import TableSpec

SUBSCRIBED_TABLES = ("accounts", "products", "sales_teams", "deals")

# Every reason why an upsert cannot be stored.
UNSTORABLE = ("unknown_column", "too_long", "bad_value")


def topic_table(topic: str | Column = "topic") -> Column:
    """The table part of a ``prefix.database.table`` topic."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(t, ".", -1)


def topic_database(topic: str | Column = "topic") -> Column:
    """The database part of a ``prefix.database.table`` topic."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(F.substring_index(t, ".", -2), ".", 1)


def route(messages: DataFrame, databases: Iterable[str] = ("crm",),
          tables: Iterable[str] = SUBSCRIBED_TABLES) -> DataFrame:
    """Messages of the included databases and subscribed tables, labelled
    with ``table_name``. Tombstones are kept; comparison is exact."""
    tables = list(tables)
    return (messages
            .where(topic_database().isin(*list(databases)) & topic_table().isin(*tables))
            .withColumn("table_name", topic_table()))


def for_table(messages: DataFrame, table: str, database: str = "crm") -> DataFrame:
    """Messages of one table; the suffix test also reaches the Parquet scan."""
    return route(messages.where(F.col("topic").endswith("." + table)), [database], [table])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies count once."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def with_envelope(df: DataFrame, text: str, name: str = "env") -> DataFrame:
    """Add the parsed envelope of the text column ``text`` as ``name``.

    The text is parsed once per row, and the envelope struct is built once
    from that parse: each sits in a one-element ``explode``, which later
    filters on envelope fields cannot be pushed below, so the optimizer never
    copies the parse (or the struct's expressions) into them; downstream
    references are plain field reads. Whether the text is a JSON object is
    tested beside the parse, once, and not again for every field.
    """
    once = F.struct(raw_envelope(text).alias("fields"), (~is_json_object(text)).alias("malformed"))
    parsed = df.withColumn("_raw", F.explode(F.array(once)))
    built = parsed.withColumn(name, F.explode(F.array(envelope_fields("_raw.fields", text, "_raw.malformed"))))
    return built.drop("_raw")


def decode(messages: DataFrame) -> DataFrame:
    """Add ``key_id``, ``value_text`` and the parsed envelope ``env``.

    ``env`` is NULL for tombstones; ``env.malformed`` marks values that are
    not JSON objects.
    """
    text = F.col("value").cast("string")
    keyed = messages.withColumn("key_id", message_key_id("key")).withColumn("value_text", text)
    return with_envelope(keyed, "value_text")


def decoded_events(decoded: DataFrame, spec: TableSpec, *others: str) -> DataFrame:
    """Typed view of decoded messages of one table (tombstones excluded), with any
    ``others`` of their columns."""
    e = F.col("env")
    return decoded.where(e.isNotNull()).select(
        "partition", "offset", "key_id", *others,
        e["op"].alias("op"), e["ts_ms"].alias("ts_ms"), e["source_table"].alias("source_table"),
        typed_image(e["before"], spec).alias("before"),
        typed_image(e["after"], spec).alias("after"),
        e["malformed"].alias("malformed"),
    )


def action_of(op: str | Column = "op") -> Column:
    o = F.col(op) if isinstance(op, str) else op
    return (F.when(o.isin(*UPSERT_OPS), F.lit("upsert"))
            .when(o == DELETE_OP, F.lit("delete"))
            .otherwise(F.lit("ignore")))


def classify(decoded: DataFrame) -> DataFrame:
    """Each parsable event with its op and action: upsert, delete or ignore."""
    e = F.col("env")
    return (decoded.where(e.isNotNull() & ~e["malformed"])
            .select("partition", "offset", e["op"].alias("op"), action_of(e["op"]).alias("action")))


def with_reject_reason(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    return decoded.withColumn("reason", upsert_reject_reason("env", spec))


def dead_letters(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Messages that cannot be stored, with the first reason that applies."""
    return (with_reject_reason(decoded.where(F.col("env").isNotNull()), spec)
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", F.col("value_text").alias("value")))


def dead_letters_by_table(decoded: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """The dead letters of several tables in one pass, each judged by its table's rules."""
    reason = F.coalesce(*[F.when(F.col("table_name") == name, upsert_reject_reason("env", spec))
                          for name, spec in specs.items()])
    return (decoded.where(F.col("env").isNotNull()).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("table_name", "partition", "offset", "reason", F.col("value_text").alias("value")))


def applicable_events(decoded: DataFrame, spec: TableSpec,
                      rejected: Iterable[str] = ("unknown_column", "too_long")) -> DataFrame:
    """Events a replica applies: parsable, op c/u/r/d, upserts not rejected.

    Returns ``key_id``, ``seq`` (the offset), ``op``, ``ts_ms``, typed ``after``.
    """
    e = F.col("env")
    keep = (e.isNotNull() & ~e["malformed"] & e["op"].isin(*UPSERT_OPS, DELETE_OP)
            & ~rejected_upsert(e, spec, tuple(rejected)))
    return decoded.where(keep).select(
        "key_id", F.col("offset").alias("seq"), e["op"].alias("op"), e["ts_ms"].alias("ts_ms"),
        typed_image(e["after"], spec).alias("after"))


def snapshot_events(table: DataFrame, spec: TableSpec, ts_ms: int,
                    table_name: str | None = None) -> DataFrame:
    """Every row as an ``op='r'`` event with ``before`` NULL."""
    after = F.struct(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])
    return table.select(
        F.col(spec.key).alias(spec.key), F.lit("r").alias("op"), F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        F.lit(table_name or spec.name).alias("source_table"),
        F.lit(None).cast(after_type(spec)).alias("before"), after.alias("after"))


def after_type(spec: TableSpec) -> str:
    return spec.schema.simpleString()


def diff_events(old: DataFrame, new: DataFrame, spec: TableSpec, ts_ms: int) -> DataFrame:
    """The c, u and d events that turn ``old`` rows into ``new`` rows.

    Rows are compared column by column, NULL-safely; equal rows give nothing.
    One full outer join on the key.
    """
    key = spec.key
    o = old.select(F.col(key).alias("_key"), F.struct(*[F.col(n) for n in spec.names]).alias("before"))
    n = new.select(F.col(key).alias("_key"), F.struct(*[F.col(c) for c in spec.names]).alias("after"))
    j = o.join(n, "_key", "full_outer")
    same = F.lit(True)
    for c in spec.names:
        same = same & j["before"][c].eqNullSafe(j["after"][c])
    op = (F.when(j["before"].isNull(), F.lit("c"))
          .when(j["after"].isNull(), F.lit("d"))
          .when(~same, F.lit("u")))
    return (j.select(F.col("_key").alias(key), op.alias("op"), F.lit(ts_ms).cast("bigint").alias("ts_ms"),
                     "before", "after")
            .where(F.col("op").isNotNull()))


def encode_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """``(key, envelope)`` with the envelope as JSON text."""
    return events.select(spec.key, encode_envelope(
        F.col("before"), F.col("after"), F.col("source_table"), F.col("op"), F.col("ts_ms"), spec
    ).alias("envelope"))


def infer_schema(decoded: DataFrame) -> DataFrame:
    """Replica columns per table from the ``after`` images of the events.

    A column is a field present in every image of its table, placed where it
    appears in the images. Types come from the JSON values: all integers give
    BIGINT; all numbers with some fraction give DECIMAL(10,2); anything else,
    all-NULL included, gives STRING. ``stream_ts`` and ``batch_ts`` follow.
    Redelivered copies of an event change nothing, so they may be left in.
    """
    # Bare envelopes are the common case: their path is tried first, and the
    # wrapped path only when it finds nothing.
    after_json = F.coalesce(F.get_json_object("value_text", "$.after"),
                            F.get_json_object("value_text", "$.payload.after"))
    e = F.col("env")
    # Images of a table have few different shapes: fields are looked at once for each shape.
    shape = F.transform(F.map_entries(F.from_json(after_json, "map<string,variant>")), lambda f: F.struct(
        f["key"].alias("column_name"), F.schema_of_variant(f["value"]).alias("type")))
    shapes = (decoded.where(e.isNotNull() & ~e["malformed"] & e["after"].isNotNull())
              .select("table_name", F.explode(F.array(shape)).alias("shape")).where("shape is not null")
              .groupBy("table_name", "shape").agg(F.count(F.lit(1)).alias("images")))
    # everything below follows from this one pass over the messages
    shapes = shapes.withColumn("of", F.sum("images").over(Window.partitionBy("table_name")))
    kind = F.col("field.type")
    fields = shapes.select("table_name", "images", "of", F.posexplode("shape").alias("pos", "field")).select(
        "table_name", "images", "of", "pos", "field.column_name",
        F.when(kind == "BIGINT", "int").when(kind.startswith("DECIMAL") | (kind == "DOUBLE"), "frac")
        .when(kind == "VOID", "null").otherwise("other").alias("kind"))
    cols = fields.groupBy("table_name", "column_name", "of").agg(
        F.sum("images").alias("seen"), F.min("pos").alias("pos"),
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"{k}s") for k in ("int", "frac", "other")]).where("seen = of")
    data_type = (F.when((F.col("others") == 0) & (F.col("fracs") == 0) & (F.col("ints") > 0), "BIGINT")
                 .when((F.col("others") == 0) & (F.col("fracs") > 0), "DECIMAL(10,2)")
                 .otherwise("STRING"))
    in_order = F.sort_array(F.collect_list(F.struct("pos", "column_name", data_type.alias("data_type"))))
    times = [F.struct(F.lit(None).cast("int").alias("pos"), F.lit(c).alias("column_name"), F.lit("BIGINT").alias("data_type"))
             for c in ("stream_ts", "batch_ts")]
    out = cols.groupBy("table_name").agg(F.concat(in_order, F.array(*times)).alias("columns")).select(
        "table_name", F.posexplode("columns").alias("pos", "column"))
    return out.select("table_name", (F.col("pos") + 1).alias("position"), "column.column_name", "column.data_type",
                      (F.col("pos") == 0).alias("is_key"))
