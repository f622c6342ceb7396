"""Exact duplicates by radix partitioning on successive slices of the text.

Documents are split by the first characters of their normalised text; only
groups of two or more go on to the next, longer slice.  A group is settled
when it has one document left or its texts have ended.  Texts are compared
themselves, so no digest can make different texts equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FIRST_SLICE = 48
GROWTH = 16


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are equal when they agree after all white space is deleted; null
    counts as empty.  The document with the longest original text stays, the
    smallest id among equals.  ``text_sha256`` describes the normalised text
    and plays no part in the comparison.  ``doc_id`` must be unique.

    Each level counts its slices with partial sums before the shuffle and
    stores the counts of those that repeat.  Joined back from there, a slice that
    a third of all documents share is a skewed join, which Spark splits.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact")
    whole = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")
    level = (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.char_length(text), F.lit(0)).alias("size"),
                         whole.alias("rest"))
                 .select("id", "size", F.lit(0).cast("long").alias("part"), "rest", F.sha2("rest", 256).alias("sha")))
    settled = []
    width, depth = FIRST_SLICE, 0
    while True:
        key = F.substring("rest", 1, width)
        level = level.select("id", "size", "sha", "part", key.alias("slice"),
                             F.expr(f"substring(rest, {width + 1})").alias("rest"))
        best = F.max_by("id", F.struct("size", -F.col("id")))
        groups = level.groupBy("part", "slice").agg(F.count("*").alias("n"), best.alias("keep")).filter("n > 1")
        groups.write.parquet(f"{folder}/groups-{depth}")
        repeated = spark.read.parquet(f"{folder}/groups-{depth}")
        # Both sides grow with the corpus, so neither is ever broadcast.
        found = level.join(repeated.hint("merge"), ["part", "slice"], "left").select(
            "id", "size", "sha", F.coalesce("keep", "id").alias("keep"), F.coalesce("n", F.lit(1)).alias("n"), "rest",
            (F.col("n").isNull() | (F.char_length("slice") < width)).alias("done"))
        path = f"{folder}/level-{depth}"
        found.write.partitionBy("done").parquet(path)
        stored = spark.read.schema(found.schema).parquet(path)
        settled.append(stored.filter("done").select("id", "keep", "n", "sha"))
        # The group's best document names the group on the next level.
        level = stored.filter(~F.col("done")).select("id", "size", "sha", F.col("keep").alias("part"), "rest")
        if level.isEmpty():
            break
        width, depth = width * GROWTH, depth + 1
    return reduce(DataFrame.union, settled).select(
        F.col("id").alias(doc_id), F.col("keep").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("id") == F.col("keep")).alias("kept"), F.col("sha").alias("text_sha256"))
