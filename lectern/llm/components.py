"""Connected components of an edge table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): every vertex of the edges (a, b) with the smallest id it is linked to.

    Alternates two rewrites until nothing changes: each vertex links its larger
    neighbours, then its smaller ones, to the smallest vertex it knows.  The
    number of rounds grows with the logarithm of the longest path.  Smallest
    neighbours come from partial minima and are stored, so a vertex with very
    many links is a skewed join, which Spark splits, and not one group.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{folder}/{name}")
        out = spark.read.parquet(f"{folder}/{name}")
        return out, tuple(out.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def least_known(edges: DataFrame, least: Column, name: str) -> DataFrame:
        edges.groupBy("a").agg(least.alias("m")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    now, state = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    turn = 0
    while True:
        turn += 1
        both = now.union(now.select("b", "a"))
        least = least_known(both, F.least(F.min("b"), F.first("a")), f"all-{turn}")
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.filter("a <> b").distinct()
        least = least_known(down, F.min("b"), f"smaller-{turn}")
        smaller = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        now, new = stored(smaller.union(least.select("a", F.col("m").alias("b"))), str(turn))
        if new == state:
            break
        state = new
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
