"""Decisions and statute sections that opinions cite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import run_folder

# '640 F.3d 1101' and '17 U.S.C. § 107', with any white space or none between the parts.
SPACE = r"\p{IsWhite_Space}*+"
EDGE = r"[\p{L}\p{Nd}]"
AUTHORITY = (rf"(?<!{EDGE})[0-9]++{SPACE}(?:F\.[23]d{SPACE}[0-9]++|U\.S\.C\.{SPACE}(?:§|&sect;){SPACE}[0-9][0-9A-Za-z]*+)(?!{EDGE})")


def cited_authorities(texts: DataFrame, reported: DataFrame, case_id: str = "case_id", text: str = "opinion_text") -> DataFrame:
    """(case_id, authority, kind, mentions, cited_cases, n_citing) for each case and authority in its text.

    ``reported`` has the columns case_id and citation, a list: the known cases.
    ``cited_cases`` are those that an authority is a citation of.  A case that
    names its own citation doesn't cite it.
    """
    spark = texts.sparkSession
    tight = F.regexp_replace(F.regexp_replace("found", SPACE.replace("*+", "+"), ""), "&sect;", "§")
    written = F.regexp_replace(F.regexp_replace(tight, r"^([0-9]+)(F\.[23]d)", "$1 $2 "), r"^([0-9]+)U\.S\.C\.§", "$1 U.S.C. § ")
    mentions = (texts.select(F.col(case_id).alias("case_id"), F.explode(F.regexp_extract_all(text, F.lit(AUTHORITY), 0)).alias("found"))
                     .groupBy("case_id", written.alias("authority")).agg(F.count("*").alias("mentions")))
    known = (reported.filter("case_id is not null").select("case_id", F.explode("citation").alias("authority"))
                     .groupBy("authority").agg(F.array_sort(F.collect_set("case_id")).alias("cited_cases")))
    rows = mentions.join(known, "authority", "left").withColumn("cited_cases", F.coalesce("cited_cases", F.array().cast("array<string>")))
    folder = run_folder(spark, "authorities")
    rows.filter(~F.coalesce(F.array_contains("cited_cases", F.col("case_id")), F.lit(False))).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    # Counts are stored too, so that an authority which most cases cite is a skewed join that Spark splits.
    stored.groupBy("authority").agg(F.count("*").alias("n_citing")).write.parquet(f"{folder}/counts")
    kind = F.when(F.col("authority").contains("U.S.C."), "statute").otherwise("decision")
    return stored.join(spark.read.parquet(f"{folder}/counts"), "authority").select(
        "case_id", "authority", kind.alias("kind"), "mentions", "cited_cases", "n_citing")
