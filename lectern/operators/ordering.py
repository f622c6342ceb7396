"""Dense positions and per-group top-n without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import checkpoint_root


def assign_positions(df: DataFrame, order: list[Column], pos_col: str = "pos",
                     num_partitions: int | None = None) -> DataFrame:
    """Add dense zero-based positions in the given total order.

    The rows are range-partitioned and sorted within partitions, so no single
    task sees all rows.  The sorted partitions are checkpointed to the shared
    checkpoint folder, which fixes each row's partition and offset and cuts the
    lineage; a tiny table of per-partition counts then gives each partition's
    starting offset.  ``order`` must be total (end it with a unique column),
    or equal rows may swap places between runs.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, so this window and the broadcast stay tiny
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(pos_col, (F.col("_off") + local).cast("bigint"))
                  .drop("_pid", "_mid", "_off"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n.

    Catalyst turns ``row_number() <= n`` into a group limit that runs before
    the shuffle, so each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
