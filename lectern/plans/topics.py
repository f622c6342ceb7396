"""Topic modelling jobs: grid of LDA models on the cleaned opinion corpus, c_v scores, clusters.

The corpus is the output of corpus preparation: one row per case with at
least ten words of opinion text.  Each case gets a dense doc_id in case_id
order, and its text goes through tokenizing, lemmatizing and stop-term
removal.  Models are fitted by online variational Bayes; everything downstream
of a model works on long tables.

Fitting the grid takes most of the time of every job here.  A job that gets the
output folder of a finished grid search as ``grid`` takes models, scores and
corpus from there and fits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import text as tf
from lectern.operators import clusters as cl
from lectern.operators import coherence as ch
from lectern.operators import labels as lb
from lectern.operators import responses as rs
from lectern.operators import text as tx
from lectern.operators import topics as tp
from lectern.operators.collection import new_responses
from lectern.operators.ordering import assign_positions, top_n_per_group
from lectern.plans import corpus as cp
from lectern.session import checkpoint_root, run_folder
from lectern.sources.csv import write_csv_table
from lectern.sources.records import write_json_records
from lectern.sources.tables import read_table

COHERENCE_TERMS = 20
LABEL_TERMS = 10


def content_tokens(spark: SparkSession, base_dir: str, opinions: DataFrame, keep: list[str]) -> DataFrame:
    """Lemmas of each opinion without stop terms, by the word lists of a data folder."""
    return tx.preprocess_corpus(opinions, read_table(spark, base_dir, "stop_terms"), read_table(spark, base_dir, "lexicon"),
                                read_table(spark, base_dir, "lemma_exceptions"), text="opinion_text", keep=keep)


def opinion_corpus(spark: SparkSession, base_dir: str, corpus: DataFrame | None = None) -> DataFrame:
    """doc_id, tokens and all columns of the clean corpus, or of the one given, checkpointed."""
    checkpoint_root(spark)
    if corpus is None:
        corpus = cp.corpus_from_merged(cp.merged_cases(spark, base_dir))
    with_ids = assign_positions(corpus, [F.col("case_id").asc()], "doc_id")
    return content_tokens(spark, base_dir, with_ids, ["doc_id", *cp.CORPUS_COLUMNS]).checkpoint(eager=True)


def model_inputs(spark: SparkSession, base_dir: str, corpus: DataFrame | None = None) -> dict:
    """Corpus, vocabulary and count vectors shared by every model of a run."""
    docs = opinion_corpus(spark, base_dir, corpus)
    vocab = tx.build_vocabulary(docs.select("doc_id", "tokens")).checkpoint(eager=True)
    vectors = tp.to_vectors(docs, vocab)
    return {"docs": docs, "vocab": vocab, "vectors": vectors}


def parameter_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 80-model grid with priors resolved and the corpus' number of distinct terms."""
    docs = read_table(spark, base_dir, "documents")
    toks = docs.select(F.explode(tf.drop_short_tokens(tf.tokenize_text("text"))).alias("t"))
    terms = toks.agg(F.count_distinct("t").alias("num_terms"))
    return tp.parameter_grid(spark, tp.grid_points(), terms)


def window_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts of the 20 most frequent content terms and of every pair of them."""
    toks = tx.remove_stopwords(tx.tokenize(read_table(spark, base_dir, "documents"), "text", "tokens",
                                           keep=["doc_id"]), read_table(spark, base_dir, "stop_terms"))
    toks = toks.checkpoint(eager=True) if checkpoint_root(spark) else toks
    freq = toks.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    chosen = freq.orderBy(F.col("n").desc(), F.col("term").asc()).limit(COHERENCE_TERMS).select("term")
    pairs = (chosen.select(F.col("term").alias("term_a"))
             .crossJoin(chosen.select(F.col("term").alias("term_b")))
             .filter(F.col("term_a") <= F.col("term_b")))
    counts = ch.cooccurrence_counts(toks, pairs)
    total = ch.window_counts(toks)
    return counts.crossJoin(F.broadcast(total)).select("term_a", "term_b", "windows", "n_windows")


def fitted(spark: SparkSession, base_dir: str, point: tp.GridPoint) -> tuple:
    inputs = model_inputs(spark, base_dir)
    model = tp.fit_lda(inputs["vectors"], point)
    return model, inputs


def fit_lda(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model (K=10, symmetric priors): its topics with their ten heaviest terms."""
    model, inputs = fitted(spark, base_dir, tp.grid_points()[0])
    w = tp.topic_term_weights(model, inputs["vocab"], tp.grid_points()[0].label)
    top = top_n_per_group(w, ["topic_id"], [F.col("weight").desc(), F.col("term").asc()], LABEL_TERMS)
    items = F.array_sort(F.collect_list(F.struct("rank", "term")))
    return top.groupBy("label", "topic_id").agg(
        F.transform(items, lambda s: s["term"]).alias("top_terms"), F.sum("weight").alias("top_weight"))


def topic_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full term distribution of each topic of the K=10 symmetric model."""
    point = tp.grid_points()[0]
    model, inputs = fitted(spark, base_dir, point)
    return tp.topic_term_weights(model, inputs["vocab"], point.label)


def infer_document_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full topic mixture of each non-empty document under the K=10 symmetric model."""
    model, inputs = fitted(spark, base_dir, tp.grid_points()[0])
    return tp.infer_document_topics(model, inputs["vectors"])


def save_topic_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, store under the grid label with the vocabulary, reload and score the corpus again."""
    out_dir = out_dir or run_folder(spark, "models")
    point = tp.grid_points()[0]
    model, inputs = fitted(spark, base_dir, point)
    path = tp.save_model(model, inputs["vocab"], f"{out_dir}/{point.label}")
    loaded, vocab = tp.load_model(spark, path)
    mix = tp.infer_document_topics(loaded, inputs["vectors"])
    return mix.select(F.lit(point.label).alias("label"), "doc_id", "topic_id", "prob")


def score_models(top_ids: list[tuple[str, int, int]], vocab: DataFrame, docs: DataFrame,
                 points: list[tp.GridPoint]) -> dict[str, DataFrame]:
    """Grid results, per-topic c_v and top terms of every model, with one shared window-count pass."""
    spark = docs.sparkSession
    ranked = [(*row, place) for place, row in enumerate(top_ids)]
    ids = spark.createDataFrame(ranked, "label string, topic_id int, term_id int, place int")
    top_terms = ids.join(vocab.select("term_id", "term"), "term_id").select(
        "label", "topic_id", "term", "place").checkpoint(eager=True)
    per_topic = ch.topic_coherence(top_terms.drop("place"), docs.select("doc_id", "tokens"), ["label", "topic_id"])
    per_topic = per_topic.select("label", F.col("topic_id").cast("int"), "topic_coherence").checkpoint(eager=True)
    grid = spark.createDataFrame([(p.grid_pos, p.label, p.num_topics, p.alpha, p.beta) for p in points],
                                 "grid_pos int, label string, num_topics int, alpha string, beta string")
    results = grid.join(ch.model_coherence(per_topic, ["label"]), "label").select(
        "grid_pos", "label", "num_topics", "alpha", "beta", "coherence")
    return {"grid_results": results, "per_topic": per_topic, "top_terms": top_terms}


GRID_TABLES = ["docs", "vocab", "vectors", "grid_results", "per_topic", "top_terms"]


def stored_grid(spark: SparkSession, path: str) -> dict:
    """The tables and models of a finished grid search, from its output folder."""
    return {"path": path, **{name: spark.read.parquet(f"{path}/run/{name}") for name in GRID_TABLES}}


def grid_search_job(spark: SparkSession, base_dir: str, out_dir: str, points: list[tp.GridPoint] | None = None,
                    parallelism: int | None = None, corpus: DataFrame | None = None, grid: str | None = None) -> dict:
    """Fit and score every grid point; store each model under its label, all tables of the run, and the scores as CSV too."""
    if grid is not None:
        return stored_grid(spark, grid)
    points = points or tp.grid_points()
    inputs = model_inputs(spark, base_dir, corpus)
    top_ids = tp.fit_grid(inputs["vectors"], points, inputs["vocab"], out_dir, COHERENCE_TERMS, parallelism)
    scored = score_models(top_ids, inputs["vocab"], inputs["docs"], points)
    for name, table in {**inputs, **scored}.items():
        table.write.parquet(f"{out_dir}/run/{name}")
    run = stored_grid(spark, out_dir)
    write_csv_table(run["grid_results"], f"{out_dir}/coherence_grid_results_csv")
    write_csv_table(run["per_topic"], f"{out_dir}/per_topic_coherence_csv")
    return run


def grid_search(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grid results (label, num_topics, alpha, beta, coherence) of the full 80-model grid."""
    out_dir = out_dir or run_folder(spark, "grid_search")
    return grid_search_job(spark, base_dir, out_dir)["grid_results"]


def discover_job(spark: SparkSession, base_dir: str, out_dir: str, points: list[tp.GridPoint] | None = None,
                 corpus: DataFrame | None = None, grid: str | None = None) -> dict:
    """Grid search, best model, its topic clusters and the cluster summaries (CSV and JSON)."""
    run = grid_search_job(spark, base_dir, out_dir, points, corpus=corpus, grid=grid)
    best = tp.select_best_model(run["grid_results"]).first()
    label = best["label"]
    model = tp.load_grid_model(run["path"], label)
    weights = tp.stored_topic_weights(f"{run['path']}/models/{label}", run["vocab"]).drop("label").checkpoint(eager=True)
    sims = cl.topic_similarity(weights)
    topics = weights.select("topic_id").distinct()
    clusters = cl.cluster_topics(sims, topics).checkpoint(eager=True)
    per_topic = run["per_topic"].filter(F.col("label") == label).drop("label")
    members = cl.cluster_members(clusters)
    coh = cl.cluster_coherence(per_topic, clusters)
    top = cl.cluster_top_terms(cl.cluster_centroids(weights, clusters), LABEL_TERMS).checkpoint(eager=True)
    summaries = cl.cluster_summaries(members, coh, top)
    write_csv_table(summaries, f"{out_dir}/cluster_coherence_csv")
    write_json_records(summaries, f"{out_dir}/cluster_summaries_json")
    return {**run, "best_label": label, "model": model, "weights": weights, "clusters": clusters, "summaries": summaries,
            "cluster_terms": cl.joined_terms(top, ", ", "terms")}


def discover_topics(spark: SparkSession, base_dir: str, out_dir: str | None = None, grid: str | None = None) -> DataFrame:
    """Cluster summaries of the best model of the grid."""
    out_dir = out_dir or run_folder(spark, "discover_topics")
    run = discover_job(spark, base_dir, out_dir, grid=grid)
    return run["summaries"].withColumn("label", F.lit(run["best_label"]))


def label_job(spark: SparkSession, base_dir: str, out_dir: str, points: list[tp.GridPoint] | None = None,
              corpus: DataFrame | None = None, grid: str | None = None) -> dict:
    """Label the corpus with the topic clusters of the best model of the grid; writes the labels as CSV."""
    run = discover_job(spark, base_dir, out_dir, points, corpus, grid)
    mix = tp.infer_document_topics(run["model"], run["vectors"])
    parts = lb.label_documents(run["docs"].drop("tokens"), mix, run["clusters"], run["cluster_terms"])
    write_csv_table(parts["top1"].select("doc_id", "top_cluster", "top_score"), f"{out_dir}/top_cluster_csv")
    write_csv_table(parts["top3"].orderBy(F.col("relevance_score").desc(), "doc_id", "rank"),
                    f"{out_dir}/top_3_clusters_csv")
    write_csv_table(parts["labelled"], f"{out_dir}/opinions_with_topics_csv")
    return {**run, **parts}


def label_corpus(spark: SparkSession, base_dir: str, out_dir: str, points: list[tp.GridPoint] | None = None,
                 corpus: DataFrame | None = None, grid: str | None = None) -> DataFrame:
    """The corpus with its metadata and the topic clusters of the best model of the grid."""
    return label_job(spark, base_dir, out_dir, points, corpus, grid)["labelled"].drop("doc_id")


def label_documents_lda(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        points: list[tp.GridPoint] | None = None, grid: str | None = None) -> DataFrame:
    """Every opinion of the clean corpus with its metadata and topic clusters."""
    return label_corpus(spark, base_dir, out_dir or run_folder(spark, "label_documents_lda"), points, grid=grid)


def topic_trends(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 points: list[tp.GridPoint] | None = None, grid: str | None = None) -> DataFrame:
    """How much of each filing year's opinions every topic cluster takes up."""
    run = label_job(spark, base_dir, out_dir or run_folder(spark, "topic_trends"), points, grid=grid)
    years = run["docs"].select("doc_id", F.substring("date_filed", 1, 4).alias("year"))
    return lb.cluster_trends(run["scores"], run["top1"], years, run["cluster_terms"])


def save_labeller(run: dict, path: str) -> str:
    """Store what labelling needs: the best model with its vocabulary, topic clusters and their terms."""
    tp.save_model(run["model"], run["vocab"], path)
    run["clusters"].write.parquet(f"{path}/clusters")
    run["cluster_terms"].write.parquet(f"{path}/cluster_terms")
    return path


def label_with_stored(docs: DataFrame, path: str, doc_id: str = "case_id") -> DataFrame:
    """Label tokenized documents by a stored labeller, without fitting.

    n_known and n_unknown count the tokens inside and outside the model's
    vocabulary; a document without known tokens has null labels.
    """
    spark = docs.sparkSession
    model, vocab = tp.load_model(spark, path)
    known = tx.known_tokens(docs, vocab, doc_id)
    counted = docs.join(known, doc_id, "left").withColumn("n_known", F.coalesce("n_known", F.lit(0).cast("long")))
    counted = counted.withColumn("n_unknown", F.size("tokens") - F.col("n_known")).checkpoint(eager=True)
    vectors = tp.to_vectors(counted.filter("n_known > 0"), vocab, doc_id)
    mix = tp.infer_document_topics(model, vectors, doc_id)
    return lb.label_documents(counted.drop("tokens"), mix, spark.read.parquet(f"{path}/clusters"),
                              spark.read.parquet(f"{path}/cluster_terms"), doc_id)["labelled"]


def label_new_opinions(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       points: list[tp.GridPoint] | None = None, grid: str | None = None) -> DataFrame:
    """Newly fetched opinions, labelled by the model of the saved corpus so that old and new labels compare."""
    out_dir = out_dir or run_folder(spark, "label_new_opinions")
    path = save_labeller(discover_job(spark, base_dir, out_dir, points, grid=grid), f"{out_dir}/labeller")
    new = new_responses(read_table(spark, base_dir, "ledger"), read_table(spark, base_dir, "fetch_log"))
    texts = rs.parse_responses(new, keep=["case_id"]).filter(tf.word_count("opinion_text") >= tf.MIN_DOCUMENT_WORDS)
    return label_with_stored(content_tokens(spark, base_dir, texts, ["case_id", "opinion_text"]), path)


def grid_search_small(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      points: list[tp.GridPoint] | None = None, grid: str | None = None) -> DataFrame:
    """Every topic of every model of the grid with its top terms and coherence; the best model is marked."""
    run = grid_search_job(spark, base_dir, out_dir or run_folder(spark, "grid_search_small"), points, grid=grid)
    best = tp.select_best_model(run["grid_results"]).first()["label"]
    terms = F.array_sort(F.collect_list(F.struct("place", "term")))
    topics = run["top_terms"].groupBy("label", "topic_id").agg(F.transform(terms, lambda s: s["term"]).alias("top_terms"))
    return (run["grid_results"].join(topics.join(run["per_topic"], ["label", "topic_id"]), "label")
            .select("grid_pos", "label", "num_topics", "alpha", "beta", "topic_id", "top_terms", "topic_coherence",
                    "coherence", (F.col("label") == best).alias("best")))


def opinion_topic_labels(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         points: list[tp.GridPoint] | None = None) -> DataFrame:
    """The whole project: a topic-labelled opinion table from the landed data.

    The ledger is extended with the successful responses of the fetch log and
    merged with the hits of the landed search pages; the grid picks a model
    and its clusters label every opinion.
    """
    out_dir = out_dir or run_folder(spark, "opinion_topic_labels")
    corpus = cp.refresh_corpus(spark, base_dir, f"{out_dir}/corpus")
    return label_corpus(spark, base_dir, out_dir, points, corpus)


def topic_reading_list(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       points: list[tp.GridPoint] | None = None, grid: str | None = None) -> DataFrame:
    """The ten opinions that belong most clearly to each topic cluster, to read before naming it."""
    run = label_job(spark, base_dir, out_dir or run_folder(spark, "topic_reading_list"), points, grid=grid)
    cases = run["docs"].select("doc_id", "case_id", "case_name", "court", "date_filed")
    scored = run["scores"].join(cases, "doc_id")
    best = top_n_per_group(scored, ["cluster_id"], [F.col("score").desc(), F.col("case_id")], LABEL_TERMS)
    return lb.attach_cluster_terms(best, run["cluster_terms"], "cluster_id", "cluster_terms").select(
        F.col("cluster_id").cast("int"), "rank", "cluster_terms", "case_id", "score", "case_name", "court", "date_filed")


def match_topics(topics: DataFrame, refits: DataFrame) -> DataFrame:
    """For each topic and seed, the refitted topic that shares most top terms; ties go to the lower id.

    ``topics`` has topic_id and top_terms; ``refits`` seed, topic_id and top_terms.
    """
    ours = topics.select("topic_id", F.explode("top_terms").alias("term"))
    theirs = refits.select("seed", F.col("topic_id").alias("match"), F.explode("top_terms").alias("term"))
    shared = ours.join(theirs, "term").groupBy("topic_id", "seed", "match").agg(F.count("*").cast("int").alias("n_shared"))
    # A topic that shares no term with any is matched with the first.
    seeds = F.array_sort(F.collect_set("seed"))
    none = topics.join(F.broadcast(refits.agg(seeds.alias("seeds"), F.min("topic_id").alias("match"))), F.lit(True)).select(
        "topic_id", F.explode("seeds").alias("seed"), "match", F.lit(0).alias("n_shared"))
    best = top_n_per_group(shared.unionByName(none), ["topic_id", "seed"], [F.col("n_shared").desc(), F.col("match")], 1).drop("rank")
    mean = best.groupBy("topic_id").agg(F.avg("n_shared").alias("mean_shared"))
    found = refits.select("seed", F.col("topic_id").alias("match"), F.col("top_terms").alias("match_terms"))
    return (topics.join(best, "topic_id").join(found, ["seed", "match"]).join(mean, "topic_id")
                  .select("topic_id", "seed", "top_terms", "match_terms", "n_shared", "mean_shared"))


def topic_stability(spark: SparkSession, base_dir: str, out_dir: str | None = None, points: list[tp.GridPoint] | None = None,
                    grid: str | None = None, seeds: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Which topics of the best model come back when it is fitted again with other random seeds."""
    run = grid_search_job(spark, base_dir, out_dir or run_folder(spark, "topic_stability"), points, grid=grid)
    best = tp.select_best_model(run["grid_results"]).first()
    point = tp.GridPoint(best["grid_pos"], best["num_topics"], best["alpha"], best["beta"])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda s: s["term"]).alias("top_terms")
    topics = run["top_terms"].filter(F.col("label") == best["label"]).groupBy("topic_id").agg(in_order)

    ids = spark.createDataFrame(tp.refit_top_terms(run["vectors"], point, seeds, COHERENCE_TERMS), "seed int, topic_id int, place int, term_id int")
    refits = ids.join(run["vocab"].select("term_id", "term"), "term_id").groupBy("seed", "topic_id").agg(in_order)
    return match_topics(topics, refits).select(F.lit(best["label"]).alias("label"), "*")
