"""Cross-site boilerplate: lines that many distinct sites carry.

Every line hash gets a HyperLogLog sketch of its sites; sketches merge as
partial aggregates, so a line on a billion pages travels as one small sketch
a task.  Lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.names import free_name
from lectern.session import run_folder

MIN_SITES = 10
LG_BUCKETS = 10
# Three standard errors of a sketch with 2**LG_BUCKETS buckets: 3 * 1.04 / sqrt(1024).
MARGIN = 0.1


def line_keys(text: Column) -> Column:
    """128-bit keys of a text's lines in order, null for blank lines; outer white space is ignored."""
    def key(line: Column) -> Column:
        line = F.trim(line)
        return F.when(line != "", F.struct(F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b")))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), key)


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, first_id, sites) of the lines that occur on at least ``min_sites`` sites.

    ``lines`` has the columns ``id``, ``site`` and ``line``; a null site is no site.
    """
    spark = lines.sparkSession
    folder = run_folder(spark, "line-sites")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", LG_BUCKETS))
    (lines.groupBy("line").agg(F.min("id").alias("first_id"), F.coalesce(sites, F.lit(0)).alias("sites"))
          .filter(F.col("sites") >= min_sites * (1 - MARGIN)).write.parquet(folder))
    sketched = spark.read.parquet(folder)
    far = F.col("sites") > min_sites * (1 + MARGIN)
    near = sketched.filter(~far).select("line", "first_id")
    exact = (lines.join(near, "line").groupBy("line", "first_id").agg(F.count_distinct("site").alias("sites"))
                  .filter(F.col("sites") >= min_sites))
    return sketched.filter(far).unionByName(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, doc_id: str = "doc_id", text: str = "text",
                       site: str = "source", removed: str = "n_removed_lines") -> DataFrame:
    """Documents without lines that ``min_sites`` or more sites share, and the number of lines removed.

    The document of smallest id keeps such a line, so no content is lost
    altogether.  All rows, other columns, blank lines and null texts stay; a
    text left without lines becomes empty.  ``doc_id`` must be unique, and the
    column ``removed`` must not exist.
    """
    if removed in docs.columns:
        raise ValueError(f"column exists already: {removed}")
    shared_lines = free_name(docs, "shared_lines")
    lines = docs.select(F.col(doc_id).alias("id"), F.col(site).alias("site"),
                        F.explode(line_keys(F.col(text))).alias("line")).filter("line is not null")
    shared = boilerplate_lines(lines, min_sites)
    hits = (lines.join(shared, "line").filter(F.col("id") != F.col("first_id"))
                 .groupBy("id").agg(F.collect_set("line").alias(shared_lines)))
    joined = docs.join(hits.withColumnRenamed("id", doc_id), doc_id, "left")
    numbered = F.arrays_zip(F.split(text, "\n").alias("text"), line_keys(F.col(text)).alias("key"))
    kept = F.filter(numbered, lambda x: x["key"].isNull() | ~F.array_contains(shared_lines, x["key"]))
    changed = F.col(shared_lines).isNotNull()
    n_removed = F.when(changed, F.size(numbered) - F.size(kept)).otherwise(0)
    cleaned = F.when(changed, F.array_join(F.transform(kept, lambda x: x["text"]), "\n")).otherwise(F.col(text))
    return joined.select(*[cleaned.alias(text) if c == text else F.col(c) for c in docs.columns],
                         n_removed.cast("long").alias(removed))
