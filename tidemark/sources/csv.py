"""CSV files with a header line, read under a declared schema.

Columns bind by header name, not position. Cells keep their text exactly:
leading and trailing blanks survive, quotes, commas and line breaks inside a
cell are quoted. An empty cell reads as NULL; a quoted empty cell does too,
unless ``keep_empty`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, keep_empty: bool = False,
             multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header; each declared column is taken by name.

    Every cell is read as text first, empty text becomes NULL (with
    ``keep_empty`` only where the cell is not quoted), then the cell
    is cast to its declared type (NULL when it does not convert, as in a
    permissive read). Cells may hold line breaks; a file is then read by one task. Without
    ``multi_line`` they may not, and large files are split.
    """
    # what an unquoted empty cell reads as, to tell it from a quoted one
    unquoted = {"nullValue": "\0"} if keep_empty else {}
    raw = spark.read.options(**_OPTIONS, **unquoted, multiLine=multi_line).csv(path)
    cols = []
    for f in schema.fields:
        cell = F.col(f"`{f.name}`")
        text = cell if keep_empty else F.when(cell != "", cell)
        cols.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 1_000_000) -> None:
    """Write a header line and one line per row, with no index column.

    NULL is written as an empty cell; an empty string as a quoted empty cell.
    Files are bounded, so that reading them back is spread over tasks.
    """
    df.write.options(**_OPTIONS, maxRecordsPerFile=rows_per_file).mode(mode).csv(path)
