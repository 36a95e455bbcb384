"""Date expressions: day numbers, calendar parts and archive batch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive batches are folders named by their UTC run time in this form.
BATCH_ID_FORMAT = "yyyy_MM_dd_HH_mm_ss"
_BATCH_ID_SHAPE = r"^\d{4}_\d{2}_\d{2}_\d{2}_\d{2}_\d{2}$"
_ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_to_date(days: str | Column) -> Column:
    """The date that many days after 1970-01-01, independent of time zone."""
    return F.date_from_unix_date(_col(days))


def date_to_day(date: str | Column) -> Column:
    return F.unix_date(_col(date))


def calendar_parts(date: str | Column) -> list[Column]:
    """year, month, day, quarter and the full English weekday name."""
    d = _col(date)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"),
    ]


def batch_time(batch_id: str | Column) -> Column:
    """The run time of an archive batch folder name; NULL if it is not one."""
    b = _col(batch_id)
    return F.when(b.rlike(_BATCH_ID_SHAPE),
                  F.try_to_timestamp(b, F.lit(BATCH_ID_FORMAT)))


def strict_iso_date(text: str | Column) -> Column:
    """A real calendar date written yyyy-MM-dd; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))
