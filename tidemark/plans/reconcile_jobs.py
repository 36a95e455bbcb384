"""Reconciliation jobs: repair the replicas from the archive.

Inputs are the four replica tables and ``archive_files`` (the archive in the
file-per-key layout, as a table). The nightly run first archives the change
log as a new batch, then reconciles against the archive including it.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changelog, reconcile
from tidemark.plans import archive_jobs
from tidemark.schemas import CHANGE_LOG_SCHEMA, DEALS, REPLICAS
from tidemark.session import new_work_dir, run_concurrently
from tidemark.sources import archive as archive_io
from tidemark.sources import storage
from tidemark.sources.storage import VersionedTable
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming import consumers

# As-of times of the runs these jobs stand for (UTC).
AS_OF = "2027-01-01 00:00:00"
BATCH_LIST_AS_OF = "2026-12-29 07:00:00"
NIGHTLY_AS_OF = "2027-01-04 08:00:00"
# Two nights: batch, last change time to archive (None: all), and the time of reconciling.
NIGHTS = (("2027_01_04_07_00_00", 1798329600000, NIGHTLY_AS_OF), ("2027_01_05_07_00_00", None, "2027-01-05 08:00:00"))
# A run shows every BEAT_S seconds that it goes on; one silent for SILENT_S has crashed.
BEAT_S, SILENT_S = 60, 900
LOOKBACK = 3

TABLES = ("accounts", "products", "sales_teams", "deals")


def archive_entries(spark: SparkSession, data_dir: str, batches: list[str] | None = None,
                    table: str | None = None) -> DataFrame:
    """Flat archive entries, optionally of some batches (and one table) only.

    The batch (and table) choice becomes ``path`` prefix filters, which reach
    the Parquet scan, so other batches are neither read nor parsed.
    """
    files = read_table(spark, data_dir, "archive_files")
    if batches is not None:
        prefixes = [f"{b}/{table}/" if table else f"{b}/" for b in batches]
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | F.col("path").startswith(p)
        files = files.where(cond)
    return archive_io.entries_from_files(files)


def archive_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch folder named in each archive file's path."""
    files = read_table(spark, data_dir, "archive_files")
    return files.select(F.split("path", "/")[0].alias("batch_id"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per replica table."""
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dirty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica rows changed by the stream since they were last reconciled."""
    parts = [reconcile.dirty_rows(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "id")
             for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_as_of(spark: SparkSession, data_dir: str, as_of: str = BATCH_LIST_AS_OF,
                n: int = LOOKBACK) -> DataFrame:
    """The ``n`` latest valid archive batches strictly before ``as_of``, ranked newest first."""
    batches = reconcile.lookback_batches(spark, archive_batch_ids(spark, data_dir), as_of, n)
    return reconcile.ranked_batches(spark, batches)


def _versions(spark: SparkSession, data_dir: str, table: str, as_of: str, lookback: int | None,
              entries: DataFrame | None = None, batch_ids: DataFrame | None = None) -> DataFrame:
    """Newest archived version per dirty-or-not key of ``table`` (see operators.reconcile)."""
    batch_ids = archive_batch_ids(spark, data_dir) if batch_ids is None else batch_ids
    batches = reconcile.lookback_batches(spark, batch_ids, as_of, lookback)
    entries = archive_entries(spark, data_dir, batches, table) if entries is None else entries
    return reconcile.newest_versions(entries.where(F.col("source_table") == table), batches)


def _dirty_deal_versions(spark: SparkSession, data_dir: str, as_of: str, lookback: int) -> DataFrame:
    deals = read_table(spark, data_dir, "deals")
    dirty = reconcile.dirty_rows(deals)
    return _versions(spark, data_dir, "deals", as_of, lookback).join(dirty, "id", "left_semi")


def newest_batch_per_key(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                         lookback: int = LOOKBACK) -> DataFrame:
    """For each dirty deal, the newest look-back batch that has a file for it,
    whatever the file holds: only paths are read."""
    batches = reconcile.lookback_batches(spark, archive_batch_ids(spark, data_dir), as_of, lookback)
    held = archive_io.archived_keys(read_table(spark, data_dir, "archive_files")).where(
        (F.col("source_table") == "deals") & F.col("batch_id").isin(*batches))
    return (held.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
            .join(reconcile.dirty_rows(read_table(spark, data_dir, "deals")), "id", "left_semi"))


def latest_version(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                   lookback: int = LOOKBACK) -> DataFrame:
    """For each dirty deal, the archived version reconciliation would use, with its typed image."""
    return reconcile.typed_versions(_dirty_deal_versions(spark, data_dir, as_of, lookback), DEALS)


def guarded_update(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                   lookback: int = LOOKBACK) -> DataFrame:
    """The deal replica after the guarded update from the archive (never inserts or deletes)."""
    versions = reconcile.typed_versions(_versions(spark, data_dir, "deals", as_of, lookback), DEALS)
    return reconcile.guarded_update(read_table(spark, data_dir, "deals"), versions, DEALS)


def reconcile_audit(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                    lookback: int = LOOKBACK) -> DataFrame:
    """Each deal's reconciliation outcome: clean, missing, deleted_upstream, stale or applied."""
    versions = reconcile.typed_versions(_versions(spark, data_dir, "deals", as_of, lookback), DEALS)
    labeled = reconcile.label(read_table(spark, data_dir, "deals"), versions, DEALS)
    return labeled.select("id", "outcome")


def reconcile_tables(spark: SparkSession, replicas: dict[str, VersionedTable],
                     entries: DataFrame | Callable[[str], DataFrame],
                     batches: list[str], tag: str | None = None) -> DataFrame:
    """Reconcile each replica against the archive's ``batches`` and commit a new version.

    Per table: label every row (one aggregation over the look-back batches
    and one join), write the guarded update as the next version -- failing
    if another writer committed since this run read the table -- and count
    the outcomes. A run tagged ``tag`` that already committed a table skips
    it, so a retried run does not apply twice. Returns
    ``(table_name, outcome, row_count)``. ``entries`` is the flat archive,
    or a function giving one table's entries (so each table reads only its
    own archive files).
    """
    def entries_of(name: str) -> DataFrame:
        return entries(name) if callable(entries) else entries.where(F.col("source_table") == name)

    def one_table(name: str, table: VersionedTable) -> list:
        spec = REPLICAS[name]
        counted = tag and storage.read_marker(spark, f"{table.path}/_counts/{tag}")
        if counted and table.tag_version(tag) is not None:
            return [tuple(r) for r in json.loads(counted)]
        base = table.current_version()
        versions = reconcile.typed_versions(reconcile.newest_versions(entries_of(name), batches), spec)
        labeled = reconcile.label(table.read(base), versions, spec).persist()
        try:
            counts = [(name, r["outcome"], r["count"]) for r in labeled.groupBy("outcome").count().collect()]
            if tag:
                storage.create_marker(spark, f"{table.path}/_counts/{tag}", json.dumps(counts))
            table.commit(reconcile.apply_labeled(labeled, spec), base, tag=tag)
            return counts
        finally:
            labeled.unpersist()

    results = run_concurrently({name: (lambda n=name, t=table: one_table(n, t)) for name, table in replicas.items()})
    rows = [r for name in replicas for r in results[name]]
    return spark.createDataFrame(rows, "table_name string, outcome string, row_count bigint")


def replicas_from(spark: SparkSession, data_dir: str, root: str) -> dict[str, VersionedTable]:
    """Versioned replica tables under ``root`` that start from the folder's
    replica tables as version 0 (read in place, not copied)."""
    return {name: VersionedTable(spark, f"{root}/{name}", REPLICAS[name].replica_schema,
                                 initial=table_path(data_dir, name)) for name in TABLES}


def reconcile_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  lookback: int = LOOKBACK) -> DataFrame:
    """Reconcile all four replicas against the archive, commit new versions, count outcomes."""
    replicas = replicas_from(spark, data_dir, new_work_dir(spark, "replicas"))
    batches = reconcile.lookback_batches(spark, archive_batch_ids(spark, data_dir), as_of, lookback)
    return reconcile_tables(spark, replicas, lambda t: archive_entries(spark, data_dir, batches, t), batches)


def nightly_batch(spark: SparkSession, data_dir: str, batch_id: str = archive_jobs.BATCH_ID,
                  as_of: str = NIGHTLY_AS_OF, lookback: int = LOOKBACK, root: str | None = None,
                  attempts: int = 3, wait_s: float = 10, stream_log: str | None = None,
                  mark: int | None = None) -> DataFrame:
    """Archive the change log as a new batch, then reconcile the four replicas.

    ``root`` holds the archive, the change-log versions and the replica
    versions across runs (a fresh folder when omitted). One batch at a time: a run
    leaves a mark in ``<root>/_running`` while it works, and runs of other batches
    fail. A run that was killed is taken up by starting the same batch again; after
    a quarter of an hour without a sign of life it no longer holds up other nights, and the
    next one evicts what it had archived. ``mark``: the last change time to archive.

    The log starts as the data folder's and loses what each night archives. With
    ``stream_log``, the folder of a ``ChangeLogWriter``, it is instead what that
    consumer has written since the night before, and what earlier nights left. A
    failed night is tried again, up to ``attempts`` times: a batch that was written
    is not written again, and each replica commit is tagged with the batch id and
    keeps its counts, so the result is that of an undisturbed night.
    """
    root = root.rstrip("/") if root else new_work_dir(spark, "nightly")
    with _only_run(spark, root, batch_id):
        return _with_retries(lambda: _one_night(spark, data_dir, batch_id, as_of, lookback, root, stream_log, mark),
                             attempts, wait_s)


@contextmanager
def _only_run(spark: SparkSession, root: str, batch_id: str) -> Iterator[None]:
    name = f"{batch_id}.{uuid.uuid4().hex[:8]}"
    lock, ended = f"{root}/_running/{name}", threading.Event()

    def beat() -> None:
        while not ended.wait(BEAT_S):
            storage.renew_marker(spark, lock)

    storage.create_marker(spark, lock)
    signs = threading.Thread(target=beat, daemon=True)
    signs.start()
    try:
        seen = storage.modified(spark, f"{root}/_running")
        running = {other.partition(".")[0] for other, at in seen.items() if at > seen[name] - 1000 * SILENT_S}
        others = running - {batch_id, *storage.list_names(spark, f"{root}/_finished")}
        if others:
            raise RuntimeError(f"the nightly run of {min(others)} has not finished")
        yield
    finally:
        ended.set()
        signs.join()
        storage.remove_own(spark, lock)


def _with_retries(step: Callable[[], DataFrame], attempts: int, wait_s: float) -> DataFrame:
    for attempt in range(1, attempts + 1):
        try:
            return step()
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(wait_s)


def _streamed_log(spark: SparkSession, root: str, batch_id: str, stream_log: str, log_table: VersionedTable) -> DataFrame:
    """The log that earlier nights left and what was streamed since. Every attempt at a
    batch reads up to the micro-batch that its first attempt saw."""
    seen = {name.partition(".")[0]: int(name.partition(".")[2]) for name in storage.list_names(spark, f"{root}/_streamed")}
    if batch_id not in seen:
        seen[batch_id] = consumers.last_epoch(spark, stream_log)
        storage.create_marker(spark, f"{root}/_streamed/{batch_id}.{seen[batch_id]}")
    until = seen[batch_id]
    taken = [n for night, n in seen.items() if log_table.tag_version(f"archived-{night}") is not None]
    new = consumers.read_change_log(spark, stream_log, max(taken, default=-1), until).select(*CHANGE_LOG_SCHEMA.names)
    left = log_table.read()
    return new if left is None else left.unionByName(new)


def _one_night(spark: SparkSession, data_dir: str, batch_id: str, as_of: str, lookback: int, root: str,
               stream_log: str | None, mark: int | None) -> DataFrame:
    log_table = VersionedTable(spark, f"{root}/change_log", CHANGE_LOG_SCHEMA,
                               initial=None if stream_log else table_path(data_dir, "change_log"))
    archive_root = f"{root}/archive"

    def log_for(batch: str) -> DataFrame:
        return _streamed_log(spark, root, batch, stream_log, log_table) if stream_log else log_table.read()

    written = archive_io.archive_batches(spark, archive_root)
    for batch in written:
        # written by an attempt or an earlier night that did not get as far as evicting
        if log_table.tag_version(f"archived-{batch}") is None:
            done = archive_io.entries_from_histories(archive_io.read_archive(spark, archive_root, [batch]))
            log_table.commit(changelog.evict(log_for(batch), done.select("source_table", "id", "ts_ms")),
                             log_table.current_version(), tag=f"archived-{batch}")
    if batch_id not in written:
        archive_jobs.archive_log(spark, log_for(batch_id), archive_root, batch_id, log_table, mark=mark)
    batch_ids = archive_batch_ids(spark, data_dir).unionByName(
        spark.createDataFrame([(b,) for b in archive_io.archive_batches(spark, archive_root)],
                              "batch_id string"))
    batches = reconcile.lookback_batches(spark, batch_ids, as_of, lookback)
    new_entries = archive_io.entries_from_histories(archive_io.read_archive(spark, archive_root, batches))

    def entries(table: str) -> DataFrame:
        return archive_entries(spark, data_dir, batches, table).unionByName(
            new_entries.where(F.col("source_table") == table))

    replicas = replicas_from(spark, data_dir, f"{root}/replicas")
    outcomes = reconcile_tables(spark, replicas, entries, batches, tag=f"nightly-{batch_id}")
    storage.create_marker(spark, f"{root}/_finished/{batch_id}")
    return outcomes


def consecutive_nights(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Two nightly runs, the second going on from the log, archive and replicas that the first
    one left: per night and table, the entries archived and the outcomes of its replica rows."""
    root = root.rstrip("/") if root else new_work_dir(spark, "nights")
    rows = spark.createDataFrame([], "batch_id string, table_name string, outcome string, row_count bigint")
    for batch_id, mark, as_of in NIGHTS:
        outcomes = nightly_batch(spark, data_dir, batch_id, as_of, root=root, mark=mark)
        if batch_id in archive_io.archive_batches(spark, f"{root}/archive"):
            archived = archive_io.entries_from_histories(archive_io.read_archive(spark, f"{root}/archive", [batch_id]))
            outcomes = outcomes.unionByName(archived.groupBy(F.col("source_table").alias("table_name")).agg(
                F.lit("archived").alias("outcome"), F.count(F.lit(1)).alias("row_count")))
        rows = rows.unionByName(outcomes.withColumn("batch_id", F.lit(batch_id)))
    return rows


# The same results in plain SQL (run in DuckDB by the tests) ------------------

_ENTRIES = archive_jobs.ARCHIVE_SCAN_SQL.replace("WITH files AS", "files AS").rsplit("SELECT batch_id, source_table, id, CAST", 1)[0]


def _lookback_cte(as_of: str, n: int, extra_batches: str = "") -> str:
    return f"""
bt AS (SELECT DISTINCT split_part(path, '/', 1) AS batch_id FROM archive_files {extra_batches}),
vb AS (SELECT batch_id, try_strptime(batch_id, '%Y_%m_%d_%H_%M_%S') AS t FROM bt
       WHERE regexp_matches(batch_id, '^\\d{{4}}_\\d{{2}}_\\d{{2}}_\\d{{2}}_\\d{{2}}_\\d{{2}}$')),
lb AS (SELECT batch_id FROM vb WHERE t IS NOT NULL AND t < TIMESTAMP '{as_of}' ORDER BY t DESC LIMIT {n})"""


_ARCH = """arch AS (
  SELECT batch_id, source_table, id, CAST(k AS BIGINT) AS ts_ms,
         json_extract_string(content, '$."' || k || '"') AS envelope
  FROM pairs)"""


def _versions_cte(as_of: str, n: int, arch: str = "arch", extra_batches: str = "") -> str:
    return f""",{_lookback_cte(as_of, n, extra_batches)},
ranked AS (
  SELECT a.*, row_number() OVER (PARTITION BY source_table, id ORDER BY batch_id DESC, ts_ms DESC) AS rn
  FROM {arch} a WHERE batch_id IN (SELECT batch_id FROM lb)
), v AS (
  SELECT source_table, id, batch_id, ts_ms,
         CASE WHEN json_exists(envelope, '$.payload') THEN json_extract(envelope, '$.payload')
              ELSE CAST(envelope AS JSON) END AS env
  FROM ranked WHERE rn = 1
)"""


_OUTCOME = """CASE WHEN NOT (r.batch_ts IS NULL OR r.stream_ts > r.batch_ts) THEN 'clean'
     WHEN v.id IS NULL THEN 'missing'
     WHEN v.env->>'op' = 'd' THEN 'deleted_upstream'
     WHEN r.stream_ts > v.ts_ms THEN 'stale' ELSE 'applied' END"""


def _after(c: str) -> str:
    types = {"id": "BIGINT", "engage_date": "INTEGER", "close_date": "INTEGER",
             "close_value": "DECIMAL(20,2)"}
    e = f"v.env->>'$.after.{c}'"
    return f"TRY_CAST({e} AS {types[c]})" if c in types else e


_DEAL_COLUMNS = [c for c, _ in DEALS.columns]

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES)
DIRTY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id FROM {t} WHERE batch_ts IS NULL OR stream_ts > batch_ts" for t in TABLES)
BATCH_AS_OF_SQL = "WITH" + _lookback_cte(BATCH_LIST_AS_OF, LOOKBACK).replace(
    "lb AS (SELECT batch_id FROM", "lb AS (SELECT batch_id, t FROM") + """
SELECT batch_id, CAST(row_number() OVER (ORDER BY t DESC) AS INTEGER) AS rank FROM lb"""

_DEAL_VERSIONS = "WITH " + _ENTRIES + "," + _ARCH + _versions_cte(AS_OF, LOOKBACK) + "\n"
_DIRTY_DEAL = "(SELECT id FROM deals WHERE batch_ts IS NULL OR stream_ts > batch_ts)"

NEWEST_BATCH_PER_KEY_SQL = _DEAL_VERSIONS + f"""
SELECT id, batch_id FROM v WHERE source_table = 'deals' AND id IN {_DIRTY_DEAL}"""

LATEST_VERSION_SQL = _DEAL_VERSIONS + f"""
SELECT id, batch_id, ts_ms, v.env->>'op' AS op,
       CASE WHEN json_type(v.env, '$.after') = 'OBJECT' THEN
         struct_pack({', '.join(f'{c} := {_after(c)}' for c in _DEAL_COLUMNS)}) END AS after
FROM v WHERE source_table = 'deals' AND id IN {_DIRTY_DEAL}"""

RECONCILE_AUDIT_SQL = _DEAL_VERSIONS + f"""
SELECT r.id, {_OUTCOME} AS outcome
FROM deals r LEFT JOIN v ON v.source_table = 'deals' AND v.id = r.id"""

GUARDED_UPDATE_SQL = _DEAL_VERSIONS + """
, labeled AS (SELECT r.*, v.env, v.ts_ms AS vts, """ + _OUTCOME + """ AS outcome
              FROM deals r LEFT JOIN v ON v.source_table = 'deals' AND v.id = r.id)
SELECT id, """ + ", ".join(
    f"CASE WHEN outcome = 'applied' THEN {_after(c).replace('v.env', 'env')} ELSE {c} END AS {c}"
    for c in _DEAL_COLUMNS[1:]) + """, stream_ts,
       CASE WHEN outcome = 'applied' THEN vts ELSE batch_ts END AS batch_ts
FROM labeled v"""


def _outcome_counts(versions_cte: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {_OUTCOME} AS outcome FROM {t} r "
        f"LEFT JOIN v ON v.source_table = '{t}' AND v.id = r.id" for t in TABLES)
    return versions_cte + f"SELECT table_name, outcome, count(*) AS row_count FROM ({parts}) x GROUP BY 1, 2"


RECONCILE_JOB_SQL = _outcome_counts(_DEAL_VERSIONS)

_NEW_BATCH = archive_jobs.ARCHIVE_WRITE_SQL.split("WITH entries AS", 1)[1].split("SELECT '", 1)[0].strip()
NIGHTLY_BATCH_SQL = _outcome_counts(
    "WITH " + _ENTRIES + "," + _ARCH + ", entries AS " + _NEW_BATCH
    + f", arch_all AS (SELECT batch_id, source_table, id, ts_ms, envelope FROM arch UNION ALL "
      f"SELECT '{archive_jobs.BATCH_ID}', source_table, id, ts_ms, envelope FROM entries)"
    + _versions_cte(NIGHTLY_AS_OF, LOOKBACK, "arch_all",
                    f"UNION SELECT '{archive_jobs.BATCH_ID}' FROM (SELECT 1 FROM change_log LIMIT 1) x") + "\n")


def replica_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replica table: rows, dirty rows, rows never reconciled, and the
    latest streamed and reconciled change times -- how far the batch layer
    trails the speed layer."""
    parts = []
    for t in TABLES:
        df = read_table(spark, data_dir, t)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(reconcile.is_dirty(), 1)).alias("dirty_rows"),
            F.count(F.when(F.col("batch_ts").isNull(), 1)).alias("never_reconciled"),
            F.max("stream_ts").alias("last_stream_ts"),
            F.max("batch_ts").alias("last_batch_ts"),
        ).select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPLICA_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE batch_ts IS NULL OR stream_ts > batch_ts) AS dirty_rows, "
    f"count(*) FILTER (WHERE batch_ts IS NULL) AS never_reconciled, "
    f"max(stream_ts) AS last_stream_ts, max(batch_ts) AS last_batch_ts FROM {t}" for t in TABLES)
