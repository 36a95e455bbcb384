"""A web archive that stores every payload once, as plain DataFrame steps.

Crawls fetch many pages whose content they already have. The archive keeps each
distinct payload once, under its SHA-256 digest, and apart from it the exact WARC header
of every record: the first record of a payload is a ``response``, later ones ``revisit``
it. Joining both by the digest gives the original records back; a stored payload
that no longer has its digest fails the read. ``write_warc_files`` turns an archive into
WARC files for other tools.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

# a record holds the page as the server's answer; a revisit holds the answer without the page
_ANSWER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RADIX_32, _BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as WARC spells it: 32 upper-case base32 letters, from four times 40 bits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _RADIX_32, _BASE_32)


def _header(kind: Column, captured: Column) -> Column:
    """The header of a WARC record: one line per field that has a value."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    name = lambda record: F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))
    revisit = kind == "revisit"
    size = F.lit(len(_ANSWER)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    # a line break inside an address would begin a new field
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", kind), field("WARC-Record-ID", name(F.col("record_id"))),
        field("WARC-Date", F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")), field("WARC-Target-URI", address),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, field("WARC-Refers-To", name(F.col("first_id")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"), field("Content-Length", size.cast("string")))


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", min_bytes: int = 0, captured: Column | None = None) -> None:
    """Write an archive of ``pages`` to the new folder ``folder``.

    Among records with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id is the response and the others revisit it; smaller payloads are stored
    once too, but all their records are responses. A null payload is an empty one and
    a null address is left out. Rows that repeat an id are records of their own. A record
    without an id revisits one that has an id, if there is one. ``captured`` (UTC) is the time
    of a record, by default now. Other columns are ignored."""
    spark = pages.sparkSession
    captured = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()) if captured is None else captured
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    addressed = pages.select(F.col(id_column).alias("record_id"), F.col(url_column).cast("string").alias("url"),
                             F.sha2(payload, 256).alias("digest"), payload.alias("payload"), captured.alias("captured"))
    # copies meet before the shuffle, so a payload travels once per task however often it occurs
    (addressed.groupBy("digest").agg(F.min("record_id").alias("first_id"), F.first("payload").alias("payload"))
     .select("digest", "first_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
             base32_sha1(F.col("payload")).alias("payload_digest"), "payload")
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    stored = spark.read.parquet(f"{folder}/payloads").drop("payload")
    first = (F.col("payload_bytes") < min_bytes) | F.col("first_id").eqNullSafe(F.col("record_id"))
    (addressed.drop("payload").join(stored, "digest")
     .select("record_id", "digest", _header(F.when(first, "response").otherwise("revisit"), F.col("captured")).alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records of an archive: record_id, record_type, refers_to (the
    record that a revisit repeats, else null), header, payload, and payload_bytes and
    payload_digest, both measured on the stored payload."""
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    sound = F.assert_true(F.sha2("payload", 256) == F.col("digest"), F.concat(F.lit("damaged payload "), F.col("digest")))
    payloads = payloads.where(sound.isNull()).select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    found = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    return records.join(payloads, "digest").select(
        "record_id", found(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        found(r"\r\nWARC-Refers-To: <urn:record:([^\r]*)>").cast(records.schema["record_id"].dataType).alias("refers_to"),
        "header", "payload", "payload_bytes", "payload_digest")


def write_warc_files(archive: DataFrame, folder: str) -> None:
    """Write records that ``read_archive`` returned as gzipped WARC files. Every record ends
    with two line breaks, which is how Spark's text files separate their rows."""
    body = F.when(F.col("record_type") == "revisit", "").otherwise(F.col("payload"))
    (archive.select(F.concat("header", F.lit("\r\n\r\n" + _ANSWER), body).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every page is stored: in full, or as a revisit of an equal page. Written as an
    archive and read back from it."""
    folder = new_work_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
