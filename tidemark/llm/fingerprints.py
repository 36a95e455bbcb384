"""Bottom-k fingerprints of documents, as plain column expressions.

A text's fingerprint is the ``size`` smallest hashes of its distinct word shingles,
in ascending order. Fingerprints of parts merge into that of the whole, and two of
them estimate how much their texts have in common, without the texts. A text of
fewer words than a shingle is one shingle; a null or blank text has an empty
fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

SIZE = 128
SHINGLE = 5


def fingerprint(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The bottom-k sketch of a text column: array<long>, ascending."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - shingle + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k - 1) for k in range(shingle)]))

    # the one-element transform keeps the split from being written out per shingle word
    sketch = F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, F.slice(
        F.array_sort(F.array_distinct(hashes(w))), 1, size)).otherwise(F.array().cast("array<bigint>")))
    return F.coalesce(F.get(sketch, F.lit(0)), F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def merge_groups(df: DataFrame, by: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint per group of ``by``. Only the smallest ``size`` hashes of
    each task travel, so a group may hold any share of the rows."""
    hashes = df.select(*by, F.explode(column).alias("_hash")).distinct()
    smallest = F.row_number().over(Window.partitionBy(*by).orderBy("_hash"))
    return (hashes.withColumn("_rank", smallest).where(F.col("_rank") <= size)
            .groupBy(*by).agg(F.array_sort(F.collect_list("_hash")).alias(column)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    largest = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / largest)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of both texts that they have in common,
    0 to 1; two empty texts are alike (1)."""
    both = F.transform(F.array(merged(a, b, size)), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)))
    return F.get(both, F.lit(0))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b also has, 0 to 1; an empty text is
    contained in any."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def with_next(docs: DataFrame, columns: list[str], id_column: str, buckets: int) -> tuple[DataFrame, Window]:
    """``docs`` with ``next_<column>`` taken from the next row in descending order
    of ``id_column``; the last row is followed by the first. Rows are dealt into
    ranges of ids, and each range also gets a copy of the row that follows it, so
    no task sees more than its range. Returns the rows with that copy marked
    ``guest``, and the window that walks them."""
    bounds = docs.approxQuantile(id_column, [k / buckets for k in range(1, buckets)], 0.2 / buckets)
    limits = F.array(*map(F.lit, sorted(set(bounds)))).cast("array<double>")
    placed = docs.withColumn("bucket", F.size(F.filter(limits, lambda x: x < F.col(id_column))))
    # one row per range: its own largest id, and that of the range below it
    tops = placed.groupBy("bucket").agg(F.max(id_column).alias("top"))
    below = F.lag("top").over(Window.orderBy("bucket"))
    follows = tops.select("bucket", F.coalesce(below, F.max("top").over(Window.partitionBy())).alias(id_column))
    guests = docs.join(F.broadcast(follows), id_column).withColumn("guest", F.lit(True))
    walk = Window.partitionBy("bucket").orderBy("guest", F.desc(id_column), *columns)
    rows = placed.withColumn("guest", F.lit(False)).unionByName(guests)
    return rows.select("*", *[F.lead(c).over(walk).alias(f"next_{c}") for c in columns]), walk


def edit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints respond to edits: every document against its text with the
    last third replaced by the next document's beginning, and against that document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, walk = with_next(docs, ["text"], "doc_id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    sketched = rows.select("doc_id", "guest", "bucket", "text", n.cast("long").alias("n_chars"), edited.alias("edited")) \
        .select("doc_id", "guest", "bucket", "text", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("other"))
    followed = sketched.withColumn("next", F.lead("own").over(walk)).where(~F.col("guest"))
    text_of = lambda c: F.array_join(F.transform(c, lambda h: F.hex(h)), " ")
    return followed.select(
        "doc_id", "n_chars", "edited_sha256", text_of("own").alias("fingerprint"),
        text_of("other").alias("edited_fingerprint"), resemblance(F.col("own"), F.col("other")).alias("near_edited"),
        resemblance(F.col("own"), F.coalesce("next", F.array().cast("array<bigint>"))).alias("near_next"),
        distinct_shingles(F.col("own")).alias("n_shingles"))
