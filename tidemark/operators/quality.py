"""Cleansing, constraints and data tests as queries over DataFrames.

Spark enforces no table constraint, so each constraint is a query that
returns the violating rows; an empty result is a pass. Comparisons are
exact: case, blanks and accents count.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.dates import strict_iso_date
from tidemark.schemas import DEAL_STAGES, STRING_WIDTH

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?\z"
MAX_INTEGER_DIGITS = 18


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Value repair ---------------------------------------------------------------

def blank_free_mapping(names: DataFrame, column: str) -> DataFrame:
    """``(wrong, right)`` pairs: each name containing a blank, written without
    its blanks, maps to the name. A spelling shared by two names maps to the
    smallest of them."""
    return (names.where(F.col(column).contains(" "))
            .select(F.regexp_replace(column, " ", "").alias("wrong"), F.col(column).alias("right"))
            .groupBy("wrong").agg(F.min("right").alias("right")))


def replace_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace whole values of ``column`` found in ``mapping(wrong, right)``.

    Substrings, other case, other blanks and NULL are left alone. The
    mapping is a join, not a literal, so it can grow with its source table.
    """
    m = mapping.select(F.col("wrong").alias("_wrong"), F.col("right").alias("_right"))
    joined = df.join(m, df[column] == m["_wrong"], "left")
    return joined.select(*[
        (F.coalesce(F.col("_right"), df[c]).alias(c) if c == column else df[c]) for c in df.columns
    ])


# Constraints ----------------------------------------------------------------

def not_null(df: DataFrame, columns: Iterable[str], key: str = "id",
             table_name: str | None = None) -> DataFrame:
    """``(table_name, key, column_name)`` for each NULL in a required column."""
    columns = list(columns)
    checks = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null"))
                       for c in columns])
    rows = df.select(F.col(key).alias(key), F.explode(checks).alias("_c")).where(F.col("_c.is_null"))
    return rows.select(F.lit(table_name).alias("table_name"), key, F.col("_c.column_name").alias("column_name"))


def unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` on more than one row, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def accepted_values(df: DataFrame, column: str, values: Iterable[str] = DEAL_STAGES,
                    key: str = "line_no") -> DataFrame:
    """Rows whose value is neither NULL nor one of ``values`` (empty string fails)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*list(values))).select(key, column)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            key: str = "id") -> DataFrame:
    """``(key, column_name, value)`` for non-NULL references with no parent row."""
    names = parent.select(F.col(parent_column).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    refs = child.where(F.col(column).isNotNull()).select(key, F.col(column).alias("value"))
    missing = refs.join(names, refs["value"] == names["_name"], "left_anti")
    return missing.select(key, F.lit(column).alias("column_name"), "value")


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """A name without case, accents and outer white space."""
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = unicodedata.normalize("NFD", name.lower())
        return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).strip()

    return names.map(plain)


def relinked(orphans: DataFrame, parent: DataFrame, parent_column: str) -> DataFrame:
    """What orphan references mean: each row of ``orphans`` with an outcome and a name.

    One parent name that differs in case, accents or outer white space only is the name
    that was meant ('relinked'). With several such names the reference is 'ambiguous',
    with none 'unknown'; name is then NULL. A name on several parent rows is one name."""
    names = parent.select(F.col(parent_column).alias("_name")).where("_name is not null").distinct()
    alike = names.groupBy(plain_name("_name").alias("_plain")).agg(F.count("_name").alias("_names"), F.min("_name").alias("_name"))
    one = F.col("_names") == 1
    return (orphans.withColumn("_plain", plain_name("value")).join(alike, "_plain", "left")
            .select(*orphans.columns, F.when(one, "relinked").when(F.col("_names") > 1, "ambiguous").otherwise("unknown").alias("outcome"),
                    F.when(one, F.col("_name")).alias("name")))


# Type fit -------------------------------------------------------------------

def too_wide(text: str | Column) -> Column:
    return F.length(_col(text)) > STRING_WIDTH


def amount_to_cents(text: str | Column) -> Column:
    """A plain decimal rounded half up to cents as decimal(20,2); NULL if it
    is not one or has over 18 digits before the point after rounding."""
    t = _col(text)
    # only the third decimal decides the rounding, so the rest is cut, not rounded first
    wide = F.regexp_replace(t, r"(\.\d{3})\d+\z", "$1").try_cast("decimal(38,18)")
    cents = F.round(wide, 2)
    fits = cents.isNotNull() & (F.abs(cents) < F.lit(10 ** MAX_INTEGER_DIGITS))
    return F.when(t.rlike(PLAIN_DECIMAL) & fits, cents.cast("decimal(20,2)"))


def bad_date(text: str | Column) -> Column:
    t = _col(text)
    return t.isNotNull() & strict_iso_date(t).isNull()


def bad_amount(text: str | Column) -> Column:
    t = _col(text)
    return t.isNotNull() & amount_to_cents(t).isNull()


def misfits(df: DataFrame, text_columns: Iterable[str], date_columns: Iterable[str],
            amount_columns: Iterable[str], key: str = "line_no") -> DataFrame:
    """``(key, column_name)`` for each cell that does not fit its declared type."""
    checks = ([(c, too_wide(c)) for c in text_columns]
              + [(c, bad_date(c)) for c in date_columns]
              + [(c, bad_amount(c)) for c in amount_columns])
    flags = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(cond, F.lit(False)).alias("bad"))
                      for c, cond in checks])
    rows = df.select(key, F.explode(flags).alias("_c")).where(F.col("_c.bad"))
    return rows.select(key, F.col("_c.column_name").alias("column_name"))
