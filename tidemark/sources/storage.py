"""File-system helpers and versioned tables on plain Parquet.

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or object stores. A versioned table is a folder of immutable
versions ``v=00000001``, ``v=00000002``, ...; a version is visible once
Spark's ``_SUCCESS`` marker is in it. A writer first claims the next
version number by creating ``v=N.claim`` atomically: a second writer that
started from the same base fails instead of overwriting, which gives one
writer at a time and detects a table that moved meanwhile. Readers never see
a half-written version, and nothing is rewritten in place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import new_work_dir

_VERSION = re.compile(r"^v=(\d{8})$")


class TableMovedError(RuntimeError):
    """Another writer committed a version after this writer's base version."""


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def modified(spark: SparkSession, path: str) -> dict[str, int]:
    """When each entry directly under ``path`` was last written, in milliseconds of the store's clock."""
    fs, p = _path(spark, path)
    return {str(s.getPath().getName()): s.getModificationTime() for s in fs.listStatus(p)} if fs.exists(p) else {}


def renew_marker(spark: SparkSession, path: str) -> None:
    """Write an empty marker of this run again, so that others see that the run goes on."""
    fs, p = _path(spark, path)
    fs.create(p, True).close()


def create_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Atomically create a small file; False if it already exists."""
    fs, p = _path(spark, path)
    fs.mkdirs(p.getParent())
    if not fs.createNewFile(p):
        return False
    if text:
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
    return True


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(str(line))
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller's path)."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there.

    Replaying the same write is a no-op; a folder left unfinished by an
    earlier attempt is left alone and this attempt writes beside it (readers
    take only committed folders, see ``committed_folders``). Nothing is
    deleted or overwritten. Returns whether anything was written.
    """
    import uuid

    if exists(df.sparkSession, f"{path}/_SUCCESS"):
        return False
    target = path if not exists(df.sparkSession, path) else f"{path}.attempt-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return True


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: it is computed once,
    its lineage ends there, and a lost executor takes nothing of it along."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def committed_folders(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Folders directly under ``root`` named ``prefix...`` with a ``_SUCCESS``
    marker, at most one per name (an attempt folder stands in for its name)."""
    chosen: dict[str, str] = {}
    for name in list_names(spark, root):
        if name.startswith(prefix) and exists(spark, f"{root}/{name}/_SUCCESS"):
            chosen.setdefault(name.split(".attempt-", 1)[0], f"{root}/{name}")
    return [chosen[k] for k in sorted(chosen)]


class VersionedTable:
    """An append-only sequence of immutable Parquet versions of one table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 initial: str | None = None):
        """``initial``: an existing Parquet table read as version 0, so a
        table can start from data already in place without copying it."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.initial = initial

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        found = []
        for name in list_names(self.spark, self.path):
            m = _VERSION.match(name)
            if m and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return found

    def current_version(self) -> int:
        """Latest committed version, 0 if the table has none yet (numbers of
        abandoned, unfinished versions are skipped). One folder listing, then
        ``_SUCCESS`` checks from the newest down -- usually just one."""
        numbers = sorted((int(m.group(1)) for m in map(_VERSION.match, list_names(self.spark, self.path)) if m),
                         reverse=True)
        for number in numbers:
            if exists(self.spark, f"{self.version_path(number)}/_SUCCESS"):
                return number
        return 0

    def version_path(self, version: int) -> str:
        if version == 0 and self.initial is not None:
            return self.initial
        return f"{self.path}/v={version:08d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given (default: current) version, or None for an empty table."""
        version = self.current_version() if version is None else version
        if version == 0 and self.initial is None:
            return None
        df = self.spark.read.parquet(self.version_path(version))
        if self.schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        return df

    def tag_version(self, tag: str) -> int | None:
        """The version committed under ``tag`` (for example a stream epoch), if any.

        A writer that died right after its data was committed left no tag; its claim
        names the tag, and only the newest version can be such a one (see ``commit``)."""
        text = read_marker(self.spark, f"{self.path}/_tags/{tag}")
        if text:
            return int(text)
        newest = self.current_version()
        return newest if newest and self._claimed_for(newest) == tag else None

    def _claimed_for(self, version: int) -> str | None:
        return read_marker(self.spark, f"{self.path}/v={version:08d}.claim")

    def commit(self, df: DataFrame, base: int, tag: str | None = None) -> int:
        """Write ``df`` as version ``base + 1`` in one write and return it.

        Fails with ``TableMovedError`` when that number is already claimed,
        i.e. when another writer committed on top of ``base`` first. A
        writer whose write fails releases its claim and partial folder. A
        claim left unfinished under the same ``tag`` (the same stream epoch
        replayed after a crash) is not a move: that version stays behind,
        invisible without its ``_SUCCESS`` marker, and the writer claims the
        next number instead.
        """
        before = self._claimed_for(base) if base else None
        if before and before != "claim" and committed(self.spark, self.version_path(base)):
            # its writer may have died before it set the tag
            create_marker(self.spark, f"{self.path}/_tags/{before}", str(base))
        version = base + 1
        claim = f"{self.path}/v={version:08d}.claim"
        target = self.version_path(version)
        if not create_marker(self.spark, claim, tag or "claim"):
            unfinished = not exists(self.spark, f"{target}/_SUCCESS")
            if tag and unfinished and read_marker(self.spark, claim) == tag:
                return self.commit(df, version, tag)
            raise TableMovedError(f"{self.path} moved past version {base}")
        if self.schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        try:
            df.write.mode("errorifexists").parquet(target)
        except Exception:
            remove_own(self.spark, target)
            remove_own(self.spark, claim)
            raise
        if tag is not None:
            create_marker(self.spark, f"{self.path}/_tags/{tag}", str(version))
        return version
