"""Column expressions for change-event envelopes.

A change envelope is a JSON object with ``before`` and ``after`` row images,
``source`` (database, table, ...), ``op`` and ``ts_ms``. Some producers wrap
it as ``{"schema": ..., "payload": envelope}``. Images are parsed as
``map<string,string>``: every field keeps its raw text, so one parse serves
unknown-field checks, width checks, type checks and typing by any table's
declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import STRING_WIDTH, TableSpec

_FIELDS = ("before map<string,string>, after map<string,string>, "
           "source struct<db:string,table:string,ts_ms:bigint>, op string, ts_ms bigint")
_PAYLOAD = ("payload struct<before:map<string,string>,after:map<string,string>,"
            "source:struct<db:string,table:string,ts_ms:bigint>,op:string,ts_ms:bigint>")
_RAW_SCHEMA = f"{_FIELDS}, {_PAYLOAD}"

UPSERT_OPS = ("c", "u", "r")
DELETE_OP = "d"

# Why an upsert image cannot be stored, in the order the checks apply.
REASON_MALFORMED = "malformed"
REASON_UNKNOWN_COLUMN = "unknown_column"
REASON_TOO_LONG = "too_long"
REASON_BAD_VALUE = "bad_value"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_envelope(text: str | Column) -> Column:
    """The JSON parse of envelope text, bare and wrapped fields side by side.
    A field whose value does not convert is NULL; the others keep theirs."""
    return F.from_json(_col(text), _RAW_SCHEMA)


def is_json_object(text: str | Column) -> Column:
    """Whether the whole text is one JSON object, with nothing after it."""
    t = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))).eqNullSafe(F.lit(1))
    return F.json_object_keys(t).isNotNull() & alone


def envelope_fields(raw: str | Column, text: str | Column, malformed: str | Column) -> Column:
    """The envelope struct from a parsed value (see ``raw_envelope``) and whether its
    text is no JSON object (see ``is_json_object``).

    Fields: ``before``/``after`` (text maps), ``source_db``, ``source_table``,
    ``op``, ``ts_ms`` and ``malformed`` -- true when the text is not a JSON
    object. A wrapped envelope's ``payload`` wins over bare fields. NULL text
    gives a NULL struct.
    """
    r, t, malformed = _col(raw), _col(text), _col(malformed)
    wrapped = r["payload"].isNotNull()

    def pick(field: str) -> Column:
        return F.when(malformed, F.lit(None)).when(wrapped, r["payload"][field]).otherwise(r[field])

    return F.when(t.isNotNull(), F.struct(
        pick("before").alias("before"),
        pick("after").alias("after"),
        pick("source")["db"].alias("source_db"),
        pick("source")["table"].alias("source_table"),
        pick("op").alias("op"),
        pick("ts_ms").alias("ts_ms"),
        malformed.alias("malformed"),
    ))


def bare_envelope(text: str | Column) -> Column:
    """Envelope text without the ``payload`` wrapper that some producers add."""
    t = _col(text)
    return F.coalesce(F.get_json_object(t, "$.payload"), t)


def message_key_id(key: str | Column) -> Column:
    """The ``id`` field of a JSON message key such as ``{"id": 7}``."""
    return F.from_json(_col(key).cast("string"), "id bigint")["id"]


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """Raw JSON text converted to a column type; NULL when it does not convert."""
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def typed_image(image: str | Column, spec: TableSpec) -> Column:
    """A text-map image as a struct of the table's declared columns.

    Unknown fields are dropped; values that do not convert become NULL.
    """
    m = _col(image)
    return F.when(m.isNotNull(), F.struct(*[
        typed_value(m[name], dtype).alias(name) for name, dtype in spec.columns
    ]))


def unknown_fields(image: str | Column, spec: TableSpec) -> Column:
    """Field names of an image that the table does not declare."""
    known = F.array(*[F.lit(n) for n in spec.names])
    return F.array_except(F.map_keys(_col(image)), known)


def too_long(image: str | Column, spec: TableSpec) -> Column:
    """True when a declared field's text is wider than the column allows."""
    m = _col(image)
    widths = [F.coalesce(F.length(m[n]), F.lit(0)) for n in spec.names]
    return F.greatest(*widths) > STRING_WIDTH if len(widths) > 1 else widths[0] > STRING_WIDTH


def bad_value(image: str | Column, spec: TableSpec) -> Column:
    """True when a declared field has text that does not convert to its type."""
    m = _col(image)
    checks = [m[n].isNotNull() & typed_value(m[n], t).isNull()
              for n, t in spec.columns if not isinstance(t, T.StringType)]
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def upsert_reject_reason(env: str | Column, spec: TableSpec) -> Column:
    """Why an event cannot be stored, or NULL when it can (or is not an upsert).

    First match wins: malformed, unknown_column, too_long, bad_value. An
    upsert without an ``after`` image has nothing to store: bad_value.
    Deletes, unknown ops and tombstones are never rejected.
    """
    e = _col(env)
    after = e["after"]
    upsert = e["op"].isin(*UPSERT_OPS)
    return (F.when(e["malformed"], F.lit(REASON_MALFORMED))
            .when(upsert & (F.size(unknown_fields(after, spec)) > 0), F.lit(REASON_UNKNOWN_COLUMN))
            .when(upsert & too_long(after, spec), F.lit(REASON_TOO_LONG))
            .when(upsert & (after.isNull() | bad_value(after, spec)), F.lit(REASON_BAD_VALUE)))


def rejected_upsert(env: str | Column, spec: TableSpec,
                    reasons: tuple[str, ...] = (REASON_UNKNOWN_COLUMN, REASON_TOO_LONG)) -> Column:
    """True for an upsert without an ``after`` image, or that one of ``reasons``
    (unknown_column, too_long, bad_value) rejects; a direct test rather than a
    reason label."""
    e = _col(env)
    after = e["after"]
    checks = {REASON_UNKNOWN_COLUMN: lambda: F.size(unknown_fields(after, spec)) > 0,
              REASON_TOO_LONG: lambda: too_long(after, spec),
              REASON_BAD_VALUE: lambda: bad_value(after, spec)}
    hit = after.isNull()
    for r in reasons:
        hit = hit | F.coalesce(checks[r](), F.lit(False))
    return e["op"].isin(*UPSERT_OPS) & hit


def encode_image(image: str | Column, spec: TableSpec) -> Column:
    """A typed image as a struct ready for JSON: decimals become text."""
    s = _col(image)
    fields = []
    for name, dtype in spec.columns:
        v = s[name]
        if isinstance(dtype, T.DecimalType):
            v = v.cast("string")
        fields.append(v.alias(name))
    return F.when(s.isNotNull(), F.struct(*fields))


def encode_envelope(before: Column, after: Column, table: Column, op: Column,
                    ts_ms: Column, spec: TableSpec) -> Column:
    """JSON envelope text with NULL fields kept and decimals as strings."""
    return F.to_json(F.struct(
        encode_image(before, spec).alias("before"),
        encode_image(after, spec).alias("after"),
        F.struct(table.alias("table")).alias("source"),
        op.alias("op"),
        ts_ms.alias("ts_ms"),
    ), {"ignoreNullFields": "false"})
