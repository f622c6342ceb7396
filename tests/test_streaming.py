"""Restart and replay behaviour of the streaming jobs."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from lectern.streaming import ledger, pages
from lectern.streaming.state import StateTable


def _land(df, folder, name):
    """Write one landed batch as a single Parquet file named ``name``."""
    tmp = f"{folder}/_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, name))


def test_ingest_restart_and_replay_add_nothing_twice(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/fetch_log.parquet")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    first, second = log.filter(F.col("seq") <= 150), log.filter(F.col("seq") > 150)
    _land(first, landing, "a.parquet")
    work = str(tmp_path / "work")
    led = f"{sf001}/ledger.parquet"
    ledger.ingest_responses(spark, landing, led, f"{work}/appended", f"{work}/cp", max_files=1)
    _land(second, landing, "b.parquet")
    _land(first, landing, "c.parquet")  # the first delivery replayed
    ledger.ingest_responses(spark, landing, led, f"{work}/appended", f"{work}/cp", max_files=1)
    once_more = ledger.ingest_responses(spark, landing, led, f"{work}/appended", f"{work}/cp", max_files=1)
    final = sorted(tuple(r) for r in once_more.collect())

    one_go = str(tmp_path / "one_go")
    whole = ledger.ingest_responses(spark, f"{sf001}/fetch_log.parquet", led, f"{one_go}/appended", f"{one_go}/cp")
    assert final == sorted(tuple(r) for r in whole.collect())
    appended = spark.read.parquet(f"{work}/appended")
    assert appended.count() == appended.select("case_id").distinct().count()


def test_hits_stream_ignores_relanded_pages(spark, sf001, tmp_path):
    p = spark.read.parquet(f"{sf001}/search_pages.parquet")
    landing = str(tmp_path / "pages")
    os.makedirs(landing)
    _land(p, landing, "a.parquet")
    work = str(tmp_path / "w")
    pages.search_hits_stream(spark, landing, f"{work}/hits", f"{work}/cp")
    _land(p, landing, "b.parquet")  # every page landed again
    out = pages.search_hits_stream(spark, landing, f"{work}/hits", f"{work}/cp")
    assert out.count() == out.select("page_no", "hit_pos").distinct().count() > 0


def _stored_files(folder):
    return [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_state_table_rewrites_touched_parts_and_replays(spark, tmp_path):
    rows = spark.createDataFrame([(None, 0)] + [(str(i), 0) for i in range(200)], "key string, n int")
    path = str(tmp_path / "state")
    table = StateTable(spark, path, ["key"], rows.schema)
    assert table.read().count() == 0
    table.merge(rows, 0)
    table.merge(rows.limit(0), 1)
    for batch_id in (2, 3, 3):  # the last batch is replayed
        table.merge(spark.createDataFrame([(None, batch_id)], rows.schema), batch_id)
    assert len(_stored_files(f"{path}/v=3")) == 1 and len(_stored_files(f"{path}/v=2")) == 1
    stored = {row["key"]: row["n"] for row in table.read().collect()}
    assert stored == {None: 3, **{str(i): 0 for i in range(200)}}

    # Another run goes on from there and leaves what it did not write.
    later = StateTable(spark, path, ["key"], rows.schema)
    later.merge(spark.createDataFrame([("7", 4)], rows.schema), 4)
    later.drop_before(later.versions())
    assert table.read().count() == 201 and table.read().filter("key = '7'").first()["n"] == 4
    assert len(_stored_files(f"{path}/v=3")) == 1
