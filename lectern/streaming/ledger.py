"""Incremental ledger jobs: append landed successful fetches, parse new responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions import keys as K
from lectern.operators import collection as co
from lectern.operators import responses as rs
from lectern.streaming.common import batch_folder, read_if_present, read_stream, run_to_end

LEDGER_SCHEMA = T.StructType([T.StructField("case_id", T.StringType()),
                              T.StructField("response_data", T.StringType())])


APPENDED_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("seq", T.LongType()), T.StructField("batch", T.LongType())])


def current_ledger(spark: SparkSession, ledger_path: str, appended_dir: str) -> DataFrame:
    """The saved ledger plus, of each appended case, the body of lowest seq."""
    base = spark.read.parquet(ledger_path).select("case_id", "response_data")
    appended = read_if_present(spark, appended_dir, APPENDED_SCHEMA)
    return base.unionByName(first_per_key(appended).select("case_id", "response_data"))


def first_per_key(attempts: DataFrame) -> DataFrame:
    """(case_id, response_data, seq): the body of lowest seq of every case."""
    return attempts.groupBy("case_id").agg(F.min_by("response_data", "seq").alias("response_data"), F.min("seq").alias("seq"))


def ingest_responses(spark: SparkSession, log_path: str, ledger_path: str, appended_dir: str,
                     checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append newly landed successful fetches to the ledger, once per case.

    Each micro-batch keeps one body per key, the one of lowest seq, and drops
    keys that the saved ledger holds and bodies no earlier than those appended
    before.  Of a case that was appended again because an earlier success landed
    late, the ledger shows the earliest, so files can land in any order.  Every
    batch has its own folder, which a replay overwrites.  Progress lives in
    ``checkpoint``.  Returns the final ledger.
    """
    schema = spark.read.parquet(log_path).schema
    stream = read_stream(spark, log_path, schema, max_files)

    def append(batch: DataFrame, batch_id: int) -> None:
        saved = spark.read.parquet(ledger_path).select(K.trimmed_key("case_id").alias("case_id")).distinct()
        before = (read_if_present(spark, appended_dir, APPENDED_SCHEMA).filter(F.col("batch") < batch_id)
                  .groupBy("case_id").agg(F.min("seq").alias("known_seq")))
        ok = co.valid_keys(batch).filter((F.col("status") == 200) & F.col("response_data").isNotNull())
        new = first_per_key(ok.join(saved, "case_id", "left_anti")).join(before, "case_id", "left")
        (new.filter(F.col("known_seq").isNull() | (F.col("seq") < F.col("known_seq"))).select("case_id", "response_data", "seq")
            .write.mode("overwrite").parquet(batch_folder(appended_dir, batch_id)))

    run_to_end(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))
    return current_ledger(spark, ledger_path, appended_dir)


def parse_responses_stream(spark: SparkSession, ledger_path: str, out_dir: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Parse appended ledger rows as they arrive; rows without text are also logged.

    Every micro-batch writes to its own folder, overwritten if the batch is
    replayed, so the parsed table neither loses nor repeats rows.
    """
    schema = spark.read.parquet(ledger_path).schema
    stream = read_stream(spark, ledger_path, schema, max_files)

    def parse(batch: DataFrame, batch_id: int) -> None:
        parsed = rs.parse_responses(batch.select("case_id", "response_data")).persist()
        parsed.write.mode("overwrite").parquet(batch_folder(f"{out_dir}/parsed", batch_id))
        parsed.filter(F.col("opinion_text").isNull()).write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/without_text", batch_id))
        parsed.unpersist()

    run_to_end(stream.writeStream.foreachBatch(parse).option("checkpointLocation", checkpoint))
    out = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("opinion_text", T.StringType())])
    return read_if_present(spark, f"{out_dir}/parsed", out).select("case_id", "response_data", "opinion_text")
