"""Corpus preparation jobs: fetched opinion bodies and search hits to one clean row per case.

Every job reads the tables of a data folder (``<name>.parquet``) and returns
a DataFrame.  Jobs that must also store results take an output folder; when
none is given they write to a new folder under the session's checkpoint root.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import MIN_DOCUMENT_WORDS, strip_tags, word_count
from lectern.operators import metadata as md
from lectern.operators import responses as rs
from lectern.operators import search as sr
from lectern.operators import text as tx
from lectern.operators.collection import new_responses
from lectern.session import run_folder
from lectern.sources.csv import read_csv_table, write_csv_table
from lectern.sources.pages import landed_metadata
from lectern.sources.tables import ROW_ORDER, read_ordered, read_table

HIT_COLUMNS = ["case_name", "court", "court_id", "date_filed", "docket_number", "citation",
               "judge", "status", "cite_count", "meta"]
CORPUS_COLUMNS = ["case_id", "response_data", "opinion_text"] + HIT_COLUMNS


# ---------------------------------------------------------------- building blocks

def ledger_side(ledger_ordered: DataFrame) -> DataFrame:
    """Parsed ledger responses collapsed to one row per (untrimmed) case_id."""
    parsed = rs.parse_responses(ledger_ordered, keep=["case_id", "response_data", ROW_ORDER])
    return md.collapse_duplicates(parsed, "case_id", ROW_ORDER, ["response_data", "opinion_text"])


def hits_side(hits_ordered: DataFrame) -> DataFrame:
    """Hit metadata keyed by case_id, every column as text, collapsed per case."""
    meta = md.project_metadata(hits_ordered)
    meta = md.stringify_columns(meta, keep=[ROW_ORDER])
    return md.collapse_duplicates(meta, "case_id", ROW_ORDER, HIT_COLUMNS)


def merged_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full join of both collapsed sides, one row per case key found on either side."""
    texts = ledger_side(read_ordered(spark, base_dir, "ledger"))
    meta = hits_side(read_ordered(spark, base_dir, "search_hits"))
    return md.merge_text_metadata(texts, meta, "case_id")


def corpus_from_merged(merged: DataFrame, min_words: int = MIN_DOCUMENT_WORDS) -> DataFrame:
    """Cases whose opinion text has at least ``min_words`` words."""
    return merged.filter(word_count("opinion_text") >= min_words).select(*CORPUS_COLUMNS)


def missing_from_merged(merged: DataFrame) -> DataFrame:
    """Merged cases without opinion text: hit-only cases and cases with no usable body."""
    return merged.filter(F.col("opinion_text").isNull()).select("case_id", "case_name", "in_ledger")


def store_corpus(merged: DataFrame, out_dir: str) -> None:
    """Store merged cases once, then the clean corpus as CSV and the cases without text."""
    merged.write.parquet(f"{out_dir}/merged")
    stored = merged.sparkSession.read.parquet(f"{out_dir}/merged")
    write_csv_table(corpus_from_merged(stored), f"{out_dir}/corpus_csv")
    missing_from_merged(stored).write.parquet(f"{out_dir}/missing_cases")


def refreshed_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged cases from the landed data: ledger and new fetches, with the hits of the search pages."""
    ledger = read_ordered(spark, base_dir, "ledger").select("case_id", "response_data", ROW_ORDER)
    # File paths sort before '~', so a new response follows the saved ones.
    new = new_responses(ledger, read_table(spark, base_dir, "fetch_log")).withColumn(
        ROW_ORDER, F.struct(F.lit("~").alias("file"), F.lit(0).cast("long").alias("row")))
    hits = landed_metadata(read_table(spark, base_dir, "search_pages"), ROW_ORDER)
    return md.merge_text_metadata(ledger_side(ledger.unionByName(new)),
                                  md.collapse_duplicates(hits, "case_id", ROW_ORDER, HIT_COLUMNS), "case_id")


# ---------------------------------------------------------------- jobs

def refresh_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean corpus brought up to date with newly fetched opinions and landed search pages.

    Writes the same tables as ``prepare_corpus``.
    """
    out_dir = out_dir or run_folder(spark, "refresh_corpus")
    store_corpus(refreshed_cases(spark, base_dir), out_dir)
    return corpus_from_merged(spark.read.parquet(f"{out_dir}/merged"))


def prepare_corpus_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the clean corpus as CSV and the cases left without text as Parquet."""
    store_corpus(merged_cases(spark, base_dir), out_dir)
    return {"corpus": f"{out_dir}/corpus_csv", "missing": f"{out_dir}/missing_cases"}


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in CORPUS_COLUMNS)
    return read_csv_table(spark, path, schema)


def prepare_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger and hits to one clean row per case with text and flattened metadata.

    Writes the corpus CSV and the missing-text log.  The result comes from the
    stored Parquet table, which Spark can split; ``read_corpus_csv`` reads the
    same rows from the CSV.
    """
    out_dir = out_dir or run_folder(spark, "prepare_corpus")
    prepare_corpus_job(spark, base_dir, out_dir)
    return corpus_from_merged(spark.read.parquet(f"{out_dir}/merged"))


def merge_text_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapsed texts full-joined with collapsed hit metadata."""
    return merged_cases(spark, base_dir).select(
        "case_id", "opinion_text", "case_name", "court", "in_ledger", "in_hits")


def corpus_missing_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged cases that have no opinion text."""
    return missing_from_merged(merged_cases(spark, base_dir))


def parse_responses_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write parsed responses as Parquet and CSV, rows without text and malformed bodies as Parquet."""
    ledger = read_table(spark, base_dir, "ledger")
    extracted = rs.extract_text(ledger, keep=["case_id", "response_data"])
    extracted.select("case_id", "response_data", strip_tags("raw_text").alias("opinion_text"), "corrupt") \
        .write.parquet(f"{out_dir}/parsed")
    stored = spark.read.parquet(f"{out_dir}/parsed")
    write_csv_table(stored.drop("corrupt"), f"{out_dir}/parsed_csv")
    _, missing = rs.split_missing_text(stored.drop("corrupt"))
    missing.write.parquet(f"{out_dir}/without_text")
    stored.filter("corrupt").select("case_id", "response_data").write.parquet(f"{out_dir}/corrupt_bodies")
    return {"parsed": f"{out_dir}/parsed", "csv": f"{out_dir}/parsed_csv", "without_text": f"{out_dir}/without_text",
            "corrupt": f"{out_dir}/corrupt_bodies"}


def parse_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger rows with their opinion text, stored as Parquet and exported as CSV.

    The rows come from the Parquet copy, because CSV reads an empty text back as null.
    """
    out_dir = out_dir or run_folder(spark, "parse_responses")
    paths = parse_responses_job(spark, base_dir, out_dir)
    return spark.read.parquet(paths["parsed"]).select("case_id", "response_data", "opinion_text")


def extract_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplying field and raw text of each ledger response."""
    return rs.extract_text(read_table(spark, base_dir, "ledger"), keep=["case_id"])


def text_field_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and cases per supplying field, 'none' and 'corrupt'."""
    return rs.text_field_usage(read_table(spark, base_dir, "ledger"))


def split_missing_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both halves of the parsed ledger, stored separately and returned flagged."""
    out_dir = out_dir or run_folder(spark, "split_missing_text")
    parsed = rs.parse_responses(read_table(spark, base_dir, "ledger"), keep=["case_id"])
    kept, missing = rs.split_missing_text(parsed)
    kept.write.parquet(f"{out_dir}/kept")
    missing.write.parquet(f"{out_dir}/missing")
    both = (spark.read.parquet(f"{out_dir}/kept").withColumn("has_text", F.lit(True))
            .unionByName(spark.read.parquet(f"{out_dir}/missing").withColumn("has_text", F.lit(False))))
    return both.select("case_id", "opinion_text", "has_text")


def strip_markup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw web pages with every tag span deleted."""
    return read_table(spark, base_dir, "pages").select("page_id", strip_tags("html").alias("text"))


def collapse_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search hits collapsed to one row per cluster_id."""
    hits = md.stringify_columns(read_ordered(spark, base_dir, "search_hits").drop("opinions"), keep=[ROW_ORDER])
    return md.collapse_duplicates(hits, "cluster_id", ROW_ORDER, HIT_COLUMNS)


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """First occurrences and repeats of the case key in the ledger and the hits."""
    return (md.duplicate_key_report(read_table(spark, base_dir, "ledger"), "case_id", "ledger")
            .unionByName(md.duplicate_key_report(read_table(spark, base_dir, "search_hits"),
                                                 "cluster_id", "search_hits")))


def stringify_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hit column as text."""
    return md.stringify_columns(read_table(spark, base_dir, "search_hits"))


def flatten_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opinion snippets and score record of each hit as flat text."""
    hits = read_table(spark, base_dir, "search_hits").select("cluster_id", "opinions", "meta")
    return md.flatten_nested(hits, ["opinions", "meta"])


def join_list_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hit's citations joined with ','."""
    hits = read_table(spark, base_dir, "search_hits").select("cluster_id", "citation")
    return md.join_list_column(hits, "citation", ",", "citations").select("cluster_id", "citations")


def project_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits with case_id as key and no opinion snippets."""
    return md.project_metadata(read_table(spark, base_dir, "search_hits"))


def reference_query_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched opinions that answer the collection query."""
    parsed = rs.parse_responses(read_table(spark, base_dir, "ledger"), keep=["case_id"])
    toks = tx.tokenize(parsed, "opinion_text", "tokens", keep=["case_id"])
    return sr.search_corpus(toks, sr.collection_query).select("case_id").distinct()


# ---------------------------------------------------------------- the same results in DuckDB SQL

_OPINION_TEXT_SQL = """
    CASE WHEN json_valid(response_data) THEN coalesce(
        nullif(json_extract_string(response_data, '$.plain_text'), ''),
        nullif(json_extract_string(response_data, '$.html'), ''),
        nullif(json_extract_string(response_data, '$.html_lawbox'), ''),
        nullif(json_extract_string(response_data, '$.html_columbia'), ''),
        nullif(json_extract_string(response_data, '$.html_anon_2020'), ''),
        nullif(json_extract_string(response_data, '$.xml_harvard'), '')) END"""

EXTRACT_TEXT_SQL = f"""
SELECT case_id,
  CASE WHEN NOT json_valid(response_data) THEN NULL
       WHEN coalesce(json_extract_string(response_data, '$.plain_text'), '') <> '' THEN 'plain_text'
       WHEN coalesce(json_extract_string(response_data, '$.html'), '') <> '' THEN 'html'
       WHEN coalesce(json_extract_string(response_data, '$.html_lawbox'), '') <> '' THEN 'html_lawbox'
       WHEN coalesce(json_extract_string(response_data, '$.html_columbia'), '') <> '' THEN 'html_columbia'
       WHEN coalesce(json_extract_string(response_data, '$.html_anon_2020'), '') <> '' THEN 'html_anon_2020'
       WHEN coalesce(json_extract_string(response_data, '$.xml_harvard'), '') <> '' THEN 'xml_harvard'
  END AS source_field,
  {_OPINION_TEXT_SQL} AS raw_text,
  NOT json_valid(response_data) AS corrupt
FROM ledger
"""

PARSED_RESPONSES_SQL = f"""
SELECT case_id, response_data,
       regexp_replace({_OPINION_TEXT_SQL}, '<[^>]*>', '', 'g') AS opinion_text
FROM ledger
"""

TEXT_FIELD_USAGE_SQL = f"""
SELECT coalesce(CASE WHEN corrupt THEN 'corrupt' END, source_field, 'none') AS source_field,
       count(*) AS n_rows, count(DISTINCT case_id) AS n_cases
FROM ({EXTRACT_TEXT_SQL}) GROUP BY 1
"""

SPLIT_MISSING_TEXT_SQL = f"""
SELECT case_id, opinion_text, opinion_text IS NOT NULL AS has_text FROM ({PARSED_RESPONSES_SQL})
"""

STRIP_MARKUP_SQL = """
SELECT page_id, regexp_replace(html, '<[^>]*>', '', 'g') AS text FROM pages
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'ledger' AS table_name, count(DISTINCT case_id) + max(CASE WHEN case_id IS NULL THEN 1 ELSE 0 END) AS first_occurrences,
       count(*) - count(DISTINCT case_id) - max(CASE WHEN case_id IS NULL THEN 1 ELSE 0 END) AS repeats FROM ledger
UNION ALL
SELECT 'search_hits', count(DISTINCT cluster_id) + max(CASE WHEN cluster_id IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT cluster_id) - max(CASE WHEN cluster_id IS NULL THEN 1 ELSE 0 END) FROM search_hits
"""

JOIN_LIST_COLUMN_SQL = """
SELECT cluster_id,
       CASE WHEN citation IS NULL THEN NULL
            ELSE array_to_string(list_filter(citation, lambda x: x IS NOT NULL), ',') END AS citations
FROM search_hits
"""

PROJECT_METADATA_SQL = """
SELECT cluster_id AS case_id, case_name, court, court_id, date_filed, docket_number, citation,
       judge, status, cite_count, meta FROM search_hits
"""

REFERENCE_QUERY_SEARCH_SQL = f"""
WITH t AS (
  SELECT case_id, regexp_extract_all(lower(coalesce(opinion_text, '')), '[\\p{{L}}\\p{{N}}_]+') AS tok
  FROM ({PARSED_RESPONSES_SQL})
)
SELECT DISTINCT case_id FROM t
WHERE NOT list_bool_or(list_transform(tok, lambda x: starts_with(x, 'infring')))
  AND (list_contains(tok, 'copyright')
       OR list_bool_or(list_transform(generate_series(1, len(tok)),
            lambda i: tok[i] = 'copy' AND list_contains(tok[i + 1:i + 3], 'right'))))
"""
