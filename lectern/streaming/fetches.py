"""Streaming views of the fetch log: daily outcome counts and per-case state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions import keys as K
from lectern.streaming.common import read_stream, run_to_end, utc_date
from lectern.streaming.state import StateTable

_DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("outcome", T.StringType()),
                       T.StructField("key", T.StringType()), T.StructField("attempts", T.LongType())])
_STATE = T.StructType([T.StructField("case_id", T.StringType()), T.StructField("last_seq", T.LongType()),
                       T.StructField("last_status", T.IntegerType()), T.StructField("last_outcome", T.StringType()),
                       T.StructField("last_fetched_at", T.TimestampType()), T.StructField("attempts", T.LongType()),
                       T.StructField("ever_ok", T.BooleanType())])


def _keep_state(rows: DataFrame, table: StateTable, checkpoint: str) -> DataFrame:
    """Merge the changed rows of a running aggregate into a table, batch by batch, and return the table."""
    run_to_end(rows.writeStream.outputMode("update").foreachBatch(table.merge).option("checkpointLocation", checkpoint))
    table.drop_before(table.versions())
    return table.read()


def fetch_outcomes_stream(spark: SparkSession, log_path: str, table_dir: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Running attempts and distinct cases per (UTC day, outcome), late rows included.

    Replayed deliveries are dropped by a streaming deduplication on seq.  The
    state keeps one count per (day, outcome, case), merged into a table after
    every batch; no watermark is set, so no late row is ever dropped.
    """
    schema = spark.read.parquet(log_path).schema
    s = read_stream(spark, log_path, schema, max_files)
    rows = (s.select("seq", utc_date("fetched_at").alias("day"), K.outcome("status").alias("outcome"),
                     K.usable_key("case_id").alias("key"))
             .dropDuplicates(["seq"])
             .groupBy("day", "outcome", "key").agg(F.count("*").alias("attempts")))
    table = StateTable(spark, table_dir, ["day", "outcome", "key"], _DAILY)
    return daily_outcomes(_keep_state(rows, table, checkpoint))


def daily_outcomes(per_case: DataFrame) -> DataFrame:
    """(day, outcome, attempts, cases) from per-(day, outcome, case) counts."""
    return per_case.groupBy("day", "outcome").agg(F.sum("attempts").cast("bigint").alias("attempts"),
                                                  F.count("key").alias("cases"))


def fetch_state_upsert(spark: SparkSession, log_path: str, table_dir: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """One state row per case with its latest attempt (highest seq), merged batch by batch."""
    schema = spark.read.parquet(log_path).schema
    s = read_stream(spark, log_path, schema, max_files)
    key = K.usable_key("case_id")
    rows = (s.select("seq", key.alias("case_id"), "status", "fetched_at",
                     ((F.col("status") == 200) & F.col("response_data").isNotNull()).alias("ok"))
             .filter(F.col("case_id").isNotNull())
             .dropDuplicates(["seq"])
             .groupBy("case_id")
             .agg(F.max(F.struct("seq", "status", "fetched_at")).alias("_last"),
                  F.count("*").alias("attempts"), F.max("ok").alias("ever_ok"))
             .select("case_id", F.col("_last.seq").alias("last_seq"), F.col("_last.status").alias("last_status"),
                     K.outcome(F.col("_last.status")).alias("last_outcome"),
                     F.col("_last.fetched_at").alias("last_fetched_at"), "attempts",
                     F.coalesce(F.col("ever_ok"), F.lit(False)).alias("ever_ok")))
    return _keep_state(rows, StateTable(spark, table_dir, ["case_id"], _STATE), checkpoint)
