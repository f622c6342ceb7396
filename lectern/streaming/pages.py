"""Search pages to hit rows, continuously as pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.sources import pages as pg
from lectern.streaming.common import read_stream, run_to_end


def search_hits_stream(spark: SparkSession, pages_path: str, out_dir: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Append each landed page's hits once, even when the page lands again.

    A streaming deduplication on the hit's place keeps one copy of each (its
    state holds page numbers and positions only), so a page that first landed
    without results counts when it lands again.  The file sink commits each
    batch exactly once.
    """
    schema = spark.read.parquet(pages_path).schema
    s = read_stream(spark, pages_path, schema, max_files).select("page_no", "body")
    hits = pg.explode_search_pages(s).dropDuplicates(["page_no", "hit_pos"])
    run_to_end(hits.writeStream.format("parquet").option("path", out_dir)
               .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.schema(hits.schema).parquet(out_dir).select(*pg.HIT_ROW_COLUMNS)
