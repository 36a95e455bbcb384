"""Jobs that take people out of everything that is stored about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.erasure import PERSON_FIELDS, renamed, renamed_in_json
from tidemark.session import new_work_dir, run_concurrently
from tidemark.sources.tables import read_table, table_path

# The column of JSON texts in a store, and how deep its row images are nested in strings.
JSON_STORES = {"change_log": ("envelope", 0), "archive_files": ("content", 1)}
STORES = ("sales_teams", "deals", *JSON_STORES)


def _without_name(df: DataFrame, store: str, name: str | None, alias: str) -> DataFrame:
    if name is None:
        return df
    if store in JSON_STORES:
        column, depth = JSON_STORES[store]
        return df.withColumn(column, renamed_in_json(column, name, alias, depth))
    return renamed(df, name, alias)


def forget_agent(spark: SparkSession, data_dir: str, out_dir: str, agent_id: int) -> DataFrame:
    """Write the replicas, the change log and the archive to ``out_dir`` with the name of one
    sales agent replaced by ``agent-<id>``, as agent and as manager; all else stays, so every
    revenue total does too. Returns per store how many rows were changed and kept.

    Nothing is changed in ``data_dir``: a run that broke off is repeated with a new
    ``out_dir``, and once one has ended the old folder is given up as a whole. Only one
    version of each store is written, so none with the name is left in the new folder.
    An agent without a row or a name changes nothing."""
    name = read_table(spark, data_dir, "sales_teams").where(F.col("id") == agent_id).agg(F.min("sales_agent")).first()[0]

    def write(store: str) -> tuple[str, int, int]:
        old = read_table(spark, data_dir, store)
        fields = [JSON_STORES[store][0]] if store in JSON_STORES else [c for c in PERSON_FIELDS if c in old.columns]
        both = old.withColumn("_old", F.struct(*fields))
        new = _without_name(both, store, name, f"agent-{agent_id}")
        counts = Observation()
        changed = F.count_if(~F.struct(*fields).eqNullSafe(F.col("_old")))
        (new.observe(counts, changed.alias("changed"), F.count(F.lit(1)).alias("rows")).drop("_old")
         .write.parquet(table_path(out_dir, store)))
        return store, counts.get["changed"], counts.get["rows"] - counts.get["changed"]

    rows = run_concurrently({store: lambda store=store: write(store) for store in STORES})
    return spark.createDataFrame(list(rows.values()), "store string, changed_rows bigint, kept_rows bigint")


def forget_sales_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forget the sales agent with id 1 in all four stores."""
    return forget_agent(spark, data_dir, new_work_dir(spark, "without-agent"), 1)
