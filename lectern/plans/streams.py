"""Streaming jobs over a data folder: each run gets fresh sink and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.session import run_folder
from lectern.sources.tables import table_path
from lectern.streaming import fetches, ledger, pages


def ingest_responses(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "ingest")
    return ledger.ingest_responses(spark, table_path(base_dir, "fetch_log"), table_path(base_dir, "ledger"),
                                   f"{work}/appended", f"{work}/checkpoint")


def parse_responses_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "parse_stream")
    return ledger.parse_responses_stream(spark, table_path(base_dir, "ledger"), f"{work}/out", f"{work}/checkpoint")


def search_hits_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "hits_stream")
    return pages.search_hits_stream(spark, table_path(base_dir, "search_pages"), f"{work}/hits", f"{work}/checkpoint")


def fetch_outcomes_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "outcomes_stream")
    return fetches.fetch_outcomes_stream(spark, table_path(base_dir, "fetch_log"), f"{work}/daily",
                                         f"{work}/checkpoint")


def fetch_state_upsert(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "fetch_state")
    return fetches.fetch_state_upsert(spark, table_path(base_dir, "fetch_log"), f"{work}/state",
                                      f"{work}/checkpoint")


# ---------------------------------------------------------------- the same results in DuckDB SQL

INGEST_RESPONSES_SQL = """
WITH q AS (
  SELECT seq, nullif(nullif(trim(case_id, ' \t\n\r\x0b\x0c'), ''), 'NA') AS k, response_data FROM fetch_log
  WHERE status = 200 AND response_data IS NOT NULL
), f AS (SELECT k, arg_min(response_data, seq) AS response_data FROM q WHERE k IS NOT NULL GROUP BY k)
SELECT case_id, response_data FROM ledger
UNION ALL
SELECT k, response_data FROM f WHERE k NOT IN (SELECT trim(case_id, ' \t\n\r\x0b\x0c') FROM ledger)
"""

FETCH_OUTCOMES_STREAM_SQL = """
WITH d AS (
  SELECT DISTINCT seq, CAST(fetched_at AS DATE) AS day,
         CASE WHEN status = 200 THEN 'ok' WHEN status = 404 THEN 'not_found'
              WHEN status = 502 THEN 'retryable' ELSE 'error' END AS outcome,
         nullif(nullif(trim(case_id, ' \t\n\r\x0b\x0c'), ''), 'NA') AS k
  FROM fetch_log
)
SELECT day, outcome, count(*) AS attempts, count(DISTINCT k) AS cases FROM d GROUP BY day, outcome
"""
