"""CSV tables with a header, whose cells may hold quotes, newlines and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   null_value: str = "") -> DataFrame:
    """Read CSV written by ``write_csv_table`` (or any RFC 4180 CSV with a header).

    Quotes are escaped by doubling, cells may span lines and white space is
    kept.  An empty unquoted cell reads as null; pass ``null_value="NA"`` for
    files that spell null as NA.  Pass ``schema`` to skip inference.
    """
    reader = spark.read.options(**_READ).option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write CSV with a header and no index.

    Null is an empty unquoted cell and the empty string a quoted one.  Cells
    with quotes, commas or newlines are quoted with quotes doubled, and
    leading and trailing white space is kept.
    """
    df.write.mode(mode).options(**_WRITE).csv(path)
    return path
