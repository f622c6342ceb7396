"""Reports on the collected cases: courts' keywords, cited authorities, changed hits, misplaced opinions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import keys as K
from lectern.operators import audits, citations
from lectern.operators.keywords import distinctive_terms
from lectern.operators.ordering import assign_positions
from lectern.operators.related import related_documents
from lectern.plans import corpus as cp
from lectern.plans.topics import content_tokens
from lectern.session import run_folder
from lectern.sources.pages import landed_hits
from lectern.sources.tables import read_table


def opinions(spark: SparkSession, base_dir: str) -> DataFrame:
    """case_id and text of every case of the clean corpus, stored for this run."""
    folder = run_folder(spark, "opinions")
    cp.corpus_from_merged(cp.merged_cases(spark, base_dir)).select("case_id", "opinion_text").write.parquet(folder)
    return spark.read.parquet(folder)


def court_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that set each court's opinions apart from those of all other courts."""
    tokens = content_tokens(spark, base_dir, opinions(spark, base_dir), ["case_id"])
    courts = read_table(spark, base_dir, "search_hits").filter("court_id <> ''").select(K.key_text("cluster_id").alias("case_id"), "court_id")
    return distinctive_terms(tokens, courts.filter("case_id is not null").distinct(), 10, "case_id", "court_id")


def related_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five opinions most like each opinion in wording, to lead a reader on to related cases."""
    numbered = assign_positions(opinions(spark, base_dir), [F.col("case_id")], "doc_id")
    related = related_documents(content_tokens(spark, base_dir, numbered, ["doc_id"]))
    cases = numbered.select("doc_id", "case_id")
    others = cases.select(F.col("doc_id").alias("related_id"), F.col("case_id").alias("related_case_id"))
    return related.join(cases, "doc_id").join(others, "related_id").select("case_id", "related_case_id", "rank", "similarity")


def cited_authorities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which earlier decisions and statute sections each opinion cites."""
    reported = read_table(spark, base_dir, "search_hits").select(K.key_text("cluster_id").alias("case_id"), "citation")
    return citations.cited_authorities(opinions(spark, base_dir), reported)


def compare_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which cases are new, gone or changed in the landed pages since the hits were saved."""
    saved = read_table(spark, base_dir, "search_hits").withColumn("case_id", K.key_text("cluster_id"))
    return audits.compare_hits(saved, landed_hits(read_table(spark, base_dir, "search_pages")))


def check_case_links(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether each saved response belongs to the case it is stored under; those at fault also get a table of their own."""
    out_dir = out_dir or run_folder(spark, "case_links")
    audits.link_cases(read_table(spark, base_dir, "ledger"), read_table(spark, base_dir, "search_hits")).write.parquet(f"{out_dir}/links")
    links = spark.read.parquet(f"{out_dir}/links")
    links.filter("link <> 'ok'").write.parquet(f"{out_dir}/faults")
    return links
