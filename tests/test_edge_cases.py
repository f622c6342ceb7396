"""Small literal tables for the decisions each operator makes."""

from __future__ import annotations

from pyspark.sql import functions as F
from lectern.functions import text as tf
from lectern.operators import clusters as cl
from lectern.operators import metadata as md
from lectern.operators import responses as rs
from lectern.operators import text as tx
from lectern.operators import topics as tp
from lectern.operators.ordering import assign_positions
from lectern.plans import text as text_plans
from lectern.sources.csv import read_csv_table, write_csv_table


def test_extract_text_picks_first_usable_field(spark):
    df = spark.createDataFrame([("1", '{"plain_text":"","html":"<p>x</p>"}'), ("2", '{"plain_text":" ","html":"x"}'),
                                ("3", "{}"), ("4", "{bad")], "case_id string, response_data string")
    got = {r.case_id: (r.source_field, r.raw_text, r.corrupt) for r in rs.extract_text(df, keep=["case_id"]).collect()}
    assert got == {"1": ("html", "<p>x</p>", False), "2": ("plain_text", " ", False),
                   "3": (None, None, False), "4": (None, None, True)}


def test_strip_tags_crosses_lines_and_keeps_entities(spark):
    df = spark.createDataFrame([("a<p\nclass=x>b</p>c &amp;",), ("1 < 2 and 3 > 2",), ("a < b",)], "t string")
    assert [r[0] for r in df.select(tf.strip_tags("t")).collect()] == ["abc &amp;", "1  2", "a < b"]


def test_flatten_nested_leaves(spark):
    df = spark.createDataFrame([({"a": 1, "b": ["x", None, "y"]},), (None,)],
                               "v struct<a:int, b:array<string>>")
    out = md.flatten_nested(df, ["v"]).collect()
    assert [r.v_text for r in out] == ["1, x, y", None]
    empty = spark.createDataFrame([([],), ([None],)], "v array<string>")
    assert [r.v_text for r in md.flatten_nested(empty, ["v"]).collect()] == [None, None]


def test_duplicate_key_report_counts_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k int")
    r = md.duplicate_key_report(df, "k", "t").first()
    assert (r.first_occurrences, r.repeats) == (3, 3)


def test_collapse_keeps_first_seen_order(spark):
    df = spark.createDataFrame([(1, 0, "b"), (1, 1, ""), (1, 2, "a"), (1, 3, None), (1, 4, "b"),
                                (2, 0, None)], "k int, o int, v string")
    got = {r.k: r.v for r in md.collapse_duplicates(df, "k", "o", ["v"]).collect()}
    assert got == {1: "b; a", 2: None}


def test_collapse_is_independent_of_partitioning(spark):
    rows = [(i % 7, i, f"v{(i * 13) % 5}") for i in range(200)]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    a = sorted(md.collapse_duplicates(df.repartition(1), "k", "o", ["v"]).collect())
    b = sorted(md.collapse_duplicates(df.repartition(9), "k", "o", ["v"]).collect())
    assert a == b


def test_word_count_threshold(spark):
    df = spark.createDataFrame([(" ".join(["w"] * 9),), (" ".join(["w"] * 10),), (None,)], "text string")
    assert tx.drop_short_documents(df).count() == 1


def test_proximity_is_ordered_with_slop(spark):
    df = spark.createDataFrame([(["copy", "a", "b", "right"],), (["copy", "a", "b", "c", "right"],),
                                (["right", "copy"],)], "tokens array<string>")
    assert [r[0] for r in df.select(tf.near("tokens", "copy", "right", 2)).collect()] == [True, False, False]


def test_tokenize_unicode_runs(spark):
    df = spark.createDataFrame([("Café naïve_x don't F.3d",)], "text string")
    assert tx.tokenize(df).first().tokens == ["café", "naïve_x", "don", "t", "f", "3d"]


def test_preprocess_lemmatizes_before_stop_words(spark):
    docs = spark.createDataFrame([(1, "Courts see the works")], "doc_id long, text string")
    lex = spark.createDataFrame([("court",), ("work",)], "lemma string")
    stop = spark.createDataFrame([("court",), ("see",), ("the",)], "term string")
    exc = spark.createDataFrame([], "token string, lemma string")
    out = tx.preprocess_corpus(docs, stop, lex, exc, keep=["doc_id"]).first().tokens
    assert out == ["work"]


def test_lemmatize_prefers_shortest_candidate_and_exceptions(spark):
    docs = spark.createDataFrame([(1, ["bases", "boxes", "geese", "unknowns"])], "doc_id long, tokens array<string>")
    lex = spark.createDataFrame([("base",), ("basis",), ("box",), ("goose",)], "lemma string")
    exc = spark.createDataFrame([("bases", "basis"), ("bases", "base"), ("geese", "goose")], "token string, lemma string")
    assert tx.lemmatize(docs, lex, exc).first().tokens == ["base", "box", "goose", "unknowns"]


def test_average_linkage_differs_from_single_and_complete():
    assert cl.average_linkage([0, 1, 2], {(0, 1): 0.9, (1, 2): 0.8, (0, 2): 0.5}) == {0: 0, 1: 0, 2: 2}
    assert cl.average_linkage([0, 1, 2], {(0, 1): 0.9, (1, 2): 0.8, (0, 2): 0.65}) == {0: 0, 1: 0, 2: 0}


def test_cluster_topics_on_spark(spark):
    sims = spark.createDataFrame([(0, 1, 0.9), (1, 2, 0.8), (0, 2, 0.5)], "topic_a int, topic_b int, similarity double")
    topics = spark.createDataFrame([(0,), (1,), (2,), (3,)], "topic_id int")
    got = {r.topic_id: r.cluster_id for r in cl.cluster_topics(sims, topics).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3}


def test_select_best_model_tie_goes_to_lower_position(spark):
    g = spark.createDataFrame([(0, 0.4), (1, 0.5), (2, 0.5 + 1e-12)], "grid_pos int, coherence double")
    assert tp.select_best_model(g).first().grid_pos == 1


def test_grid_labels_and_priors():
    points = tp.grid_points()
    assert len(points) == 80 and points[8].label == "K10_alpha0.01_betasymmetric"
    asym = tp.GridPoint(0, 10, "asymmetric", "symmetric").alpha_values()
    assert abs(sum(asym) - 1) < 1e-12 and asym[0] > asym[-1]


def test_positions_dense_and_stable(spark):
    df = spark.range(500).select(F.col("id"), (F.col("id") % 3).alias("g"))
    a = assign_positions(df.repartition(7), [F.col("g"), F.col("id")], "pos").collect()
    assert sorted(r.pos for r in a) == list(range(500))
    ordered = sorted(a, key=lambda r: (r.g, r.id))
    assert [r.pos for r in ordered] == list(range(500))


def test_csv_round_trip_keeps_awkward_cells(spark, tmp_path):
    # made-up cells for the test: quotes, newlines, backslashes, padding, NA text
    rows = [("1", 'say "hi"\nnext'), ("2", "back\\slash, comma"), ("3", "  padded  "), ("4", None), ("5", "NA"),
            ("6", "ünï €")]
    df = spark.createDataFrame(rows, "case_id string, response_data string")
    path = str(tmp_path / "csv")
    write_csv_table(df, path)
    back = sorted(tuple(r) for r in read_csv_table(spark, path, "case_id string, response_data string").collect())
    assert back == sorted(rows)


def test_planted_groups_recovered_by_lda(spark):
    en = [(i, ["alpha", "beta", "gamma", "delta"] * 5) for i in range(20)]
    de = [(100 + i, ["eins", "zwei", "drei", "vier"] * 5) for i in range(20)]
    docs = spark.createDataFrame(en + de, "doc_id long, tokens array<string>")
    vocab = tx.build_vocabulary(docs)
    vectors = tp.to_vectors(docs, vocab)
    model = tp.fit_lda(vectors, tp.GridPoint(0, 2, "symmetric", "symmetric"))
    mix = tp.infer_document_topics(model, vectors)
    best = {r.doc_id: r.topic_id for r in mix.groupBy("doc_id").agg(
        F.max_by("topic_id", "prob").alias("topic_id")).collect()}
    assert len({best[i] for i in range(20)}) == 1 and len({best[100 + i] for i in range(20)}) == 1
    assert best[0] != best[100]


def test_stored_bags_are_counted_once_and_add_up_repeated_documents(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (1, ["a"]), (2, [])], "doc_id long, tokens array<string>")
    vocabulary = spark.createDataFrame([(0, "a"), (1, "b")], "term_id int, term string")
    bags = text_plans.term_bags(docs, vocabulary)
    assert bags._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
    assert {tuple(row) for row in bags.collect()} == {(1, 0, 3), (1, 1, 1)}
