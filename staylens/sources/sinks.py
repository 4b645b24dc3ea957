"""Writing results.

Results go to the caller's folder as Parquet (default), CSV with a header, one
JSON object per line with nulls written out, or one text line per row. An existing folder is an error unless the caller passes
another ``mode``: the library does not delete what it did not write. Text lines join the columns with commas and write
``NA`` for nulls, since ``concat_ws`` would silently skip them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    if fmt == "parquet":
        df.write.mode(mode).parquet(path)
    elif fmt == "csv":
        (df.write.mode(mode).option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
    elif fmt == "json":
        df.write.mode(mode).option("ignoreNullFields", False).json(path)
    elif fmt == "text":
        cols = [F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in df.columns]
        df.select(F.concat_ws(",", *cols).alias("value")).write.mode(mode).text(path)
    else:
        raise ValueError(f"unknown result format {fmt!r}")
