"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_ORDER = "_row_order"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(base_dir, name))


def with_storage_order(df: DataFrame, col: str = ROW_ORDER) -> DataFrame:
    """Add the row's storage position: (file path, row index within the file).

    Sorting on it gives the order of rows as stored, files in name order, at
    any partitioning.  ``df`` must be a plain Parquet scan.
    """
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                   F.col("_metadata.row_index").alias("row")).alias(col))


def read_ordered(spark: SparkSession, base_dir: str, name: str, col: str = ROW_ORDER) -> DataFrame:
    """A table with its storage order as a column (see ``with_storage_order``)."""
    return with_storage_order(read_table(spark, base_dir, name), col)
