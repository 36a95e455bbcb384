"""Table specifications of the CRM database and of its change stream.

A ``TableSpec`` holds the declared columns of a source table, its key, its
natural key and the constraints its loader enforces. Replicas carry the same
columns plus ``stream_ts`` (time of the last streamed change) and
``batch_ts`` (time of the last reconciled change, NULL until then).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING_WIDTH = 255

# The four stages a deal may be in, exactly as written.
DEAL_STAGES = ("Prospecting", "Engaging", "Won", "Lost")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str = "id"
    natural_key: str | None = None
    required: tuple[str, ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def replica_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [
            T.StructField("stream_ts", T.LongType(), True),
            T.StructField("batch_ts", T.LongType(), True),
        ])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


STR = T.StringType()
ACCOUNTS = TableSpec(
    "accounts",
    (("id", T.LongType()), ("account", STR), ("sector", STR), ("year_established", T.IntegerType()),
     ("revenue", T.DecimalType(20, 2)), ("employees", T.IntegerType()), ("office_location", STR),
     ("subsidiary_of", STR)),
    natural_key="account",
    required=("id", "account", "sector", "year_established", "revenue", "employees",
              "office_location", "stream_ts"),
)
PRODUCTS = TableSpec(
    "products",
    (("id", T.LongType()), ("product", STR), ("series", STR), ("sales_price", T.DecimalType(10, 2))),
    natural_key="product",
)
SALES_TEAMS = TableSpec(
    "sales_teams",
    (("id", T.LongType()), ("sales_agent", STR), ("manager", STR), ("regional_office", STR)),
    natural_key="sales_agent",
    required=("id", "sales_agent", "manager", "regional_office", "stream_ts"),
)
# Dates of a deal are day numbers since 1970-01-01 in replicas and events.
DEALS = TableSpec(
    "deals",
    (("id", T.LongType()), ("opportunity_id", STR), ("sales_agent", STR), ("product", STR),
     ("account", STR), ("deal_stage", STR), ("engage_date", T.IntegerType()),
     ("close_date", T.IntegerType()), ("close_value", T.DecimalType(20, 2))),
    natural_key="opportunity_id",
    required=("id", "opportunity_id"),
    references={"sales_agent": ("sales_teams", "sales_agent"),
                "product": ("products", "product"),
                "account": ("accounts", "account")},
    accepted={"deal_stage": DEAL_STAGES},
)

REPLICAS: dict[str, TableSpec] = {s.name: s for s in (ACCOUNTS, PRODUCTS, SALES_TEAMS, DEALS)}

# The deal table of the source database, with real dates.
SOURCE_DEALS_SCHEMA = T.StructType([
    T.StructField(n, T.DateType() if n in ("engage_date", "close_date") else t, True)
    for n, t in DEALS.columns
])

# A deal file as a loader reads it: every cell is text.
DEAL_FILE_COLUMNS = ("opportunity_id", "sales_agent", "product", "account", "deal_stage",
                     "engage_date", "close_date", "close_value")
DEAL_FILE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType(), True)] + [
    T.StructField(c, STR, True) for c in DEAL_FILE_COLUMNS
])

# Change messages as a message-broker source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", STR, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

# The buffered change log: one envelope per (source_table, id, ts_ms) and arrival.
CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("source_table", STR, True),
    T.StructField("id", T.LongType(), True),
    T.StructField("ts_ms", T.LongType(), True),
    T.StructField("envelope", STR, True),
])
