"""JSON validity, odd search pages, streams fed in several batches, and the labelled corpus."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lectern.operators import responses as rs
from lectern.operators import text as tx
from lectern.operators import topics as tp
from lectern.plans import corpus as cp
from lectern.plans import topics as plans
from lectern.session import checkpoint_root
from lectern.streaming import fetches, pages

START = datetime(2025, 1, 6)


def test_only_whole_json_bodies_are_valid(spark):
    bodies = {"": (None, True), " \n": (None, True), "[]": (None, False), '"x"': (None, False), "12": (None, False),
              "null": (None, False), '{"plain_text":"x"} junk': (None, True), '{"plain_text":"x"': (None, True),
              '{"plain_text":"x"},{}': (None, True), ' {"plain_text":"", "html":"<b>y</b>"}\n': ("<b>y</b>", False)}
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "case_id int, response_data string")
    found = {r["response_data"]: (r["raw_text"], r["corrupt"]) for r in rs.extract_text(df).collect()}
    assert found == bodies


def page(no, results, **more):
    return (no, f"u{no}", START + timedelta(minutes=no), json.dumps({"results": results, **more}) if results is not None else "{}")


PAGE_SCHEMA = "page_no long, page_url string, landed_at timestamp, body string"


def test_page_landed_again_after_a_throttled_one_counts(spark, tmp_path):
    for i, rows in enumerate([[page(1, None)], [page(1, [{"cluster_id": 7}])], [page(1, [{"cluster_id": 7}])]]):
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        out = pages.search_hits_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "at"))
        assert out.count() == min(i, 1)


def test_daily_outcomes_over_batches_with_unusable_keys(spark, tmp_path):
    schema = "seq long, case_id string, status int, fetched_at timestamp, response_data string"
    for batch in ([1, 2], [3, 4, 2], [5]):
        rows = [(seq, None if seq % 2 else "NA", 500, START, None) for seq in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        out = fetches.fetch_outcomes_stream(spark, str(tmp_path / "log"), str(tmp_path / "t"), str(tmp_path / "c"))
    assert [tuple(r) for r in out.select("attempts", "cases").collect()] == [(5, 0)]


def test_text_of_tags_alone_stays_empty(spark, tmp_path):
    spark.createDataFrame([("1", '{"html":"<p></p>"}'), ("2", "{}")], "case_id string, response_data string").write.parquet(str(tmp_path / "ledger.parquet"))
    assert {r["case_id"]: r["opinion_text"] for r in cp.parse_responses(spark, str(tmp_path)).collect()} == {"1": "", "2": None}


def test_checkpoint_folder_stays_the_same(spark):
    assert len({checkpoint_root(spark) for _ in range(50)}) == 1
    assert spark.range(3).checkpoint().count() == 3


def test_vocabulary_counts(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, ["b"]), (3, [])], "doc_id long, tokens array<string>")
    vocabulary = tx.build_vocabulary(docs)
    assert sorted(map(tuple, vocabulary.collect())) == [(0, "b", 2, 3), (1, "a", 1, 1)]
    assert sorted(map(tuple, tx.bag_of_words(docs, vocabulary).collect())) == [(1, 0, "b", 2), (1, 1, "a", 1), (2, 0, "b", 1)]


def test_number_of_training_steps_is_fixed():
    assert tp.lda_settings(tp.grid_points()[0]).getMaxIter() == tp.PASSES


@pytest.fixture(scope="module")
def small_grid():
    return [tp.GridPoint(0, 2, "symmetric", "symmetric"), tp.GridPoint(1, 3, "symmetric", "symmetric")]


def test_labels_reach_cases_that_only_the_fetch_log_has(spark, sf0001, small_grid):
    labelled = plans.opinion_topic_labels(spark, sf0001, points=small_grid)
    saved = spark.read.parquet(f"{sf0001}/ledger.parquet").select(F.trim("case_id").alias("case_id"))
    new = labelled.join(saved, "case_id", "left_anti").filter("court is not null and date_filed is not null")
    assert new.count() > 0
    assert labelled.count() == cp.refresh_corpus(spark, sf0001).count()


def test_trends_count_every_labelled_opinion_once(spark, sf0001, small_grid):
    rows = plans.topic_trends(spark, sf0001, points=small_grid).collect()
    years = {r["year"] for r in rows}
    clusters = {r["cluster_id"] for r in rows}
    assert len(rows) == len(years) * len(clusters)
    for year in years:
        own = [r for r in rows if r["year"] == year]
        assert {r["n_opinions"] for r in own} == {sum(r["n_top"] for r in own)}
        assert sum(r["mean_share"] for r in own) == pytest.approx(1)
    corpus = cp.prepare_corpus(spark, sf0001)
    assert sum(r["n_top"] for r in rows) == corpus.count()
    assert years == {r[0] for r in corpus.select(F.substring("date_filed", 1, 4)).distinct().collect()}


def test_new_opinions_are_labelled_by_the_stored_model(spark, sf0001, small_grid, tmp_path):
    rows = plans.label_new_opinions(spark, sf0001, f"{tmp_path}/run", small_grid).collect()
    saved = {r[0] for r in spark.read.parquet(f"{sf0001}/ledger.parquet").select(F.trim("case_id")).collect()}
    assert rows and not saved & {r["case_id"] for r in rows} and len({r["case_id"] for r in rows}) == len(rows)
    assert all((r["top_cluster"] is None) == (r["n_known"] == 0) for r in rows)

    vocabulary = [r["term"] for r in spark.read.parquet(f"{tmp_path}/run/labeller/vocabulary").limit(2).collect()]
    odd = spark.createDataFrame([("a", [vocabulary[0], vocabulary[0], "qqzz", vocabulary[1]]), ("b", ["qqzz"]), ("c", [])],
                                "case_id string, tokens array<string>")
    found = {r["case_id"]: r for r in plans.label_with_stored(odd, f"{tmp_path}/run/labeller").collect()}
    assert [(found[k]["n_known"], found[k]["n_unknown"]) for k in "abc"] == [(3, 1), (0, 1), (0, 0)]
    assert found["a"]["top_cluster"] is not None and found["b"]["top_cluster"] is None and found["c"]["top_cluster"] is None
