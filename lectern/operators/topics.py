"""LDA topic models: parameter grid, fitting, topic terms and document mixtures.

Models are fitted by online variational Bayes with fixed priors, several at
once, and are MLlib models afterwards.  Documents stay distributed as sparse
count vectors; each pass broadcasts the K x V topic matrices and aggregates
the updates, so the driver holds one such matrix for each model being fitted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.operators.text import bag_of_words
from lectern.operators.variational import fit_models
from lectern.session import run_folder

# Grid of the topic search: topic counts, document priors and term priors.
TOPIC_COUNTS = [10, 20, 30, 40]
ALPHAS = ["symmetric", "asymmetric", 0.01, 0.1, 0.5]
BETAS = ["symmetric", 0.01, 0.1, 0.5]
PASSES = 10
SEED = 42
STORED_WEIGHTS = "topicsMatrix struct<numRows int, numCols int, values array<double>>"


@dataclass(frozen=True)
class GridPoint:
    grid_pos: int
    num_topics: int
    alpha: str
    beta: str

    @property
    def label(self) -> str:
        return f"K{self.num_topics}_alpha{self.alpha}_beta{self.beta}"

    def alpha_values(self) -> list[float]:
        k = self.num_topics
        if self.alpha == "symmetric":
            return [1.0 / k] * k
        if self.alpha == "asymmetric":
            raw = [1.0 / (i + math.sqrt(k)) for i in range(k)]
            total = sum(raw)
            return [x / total for x in raw]
        return [float(self.alpha)] * k

    def beta_value(self) -> float:
        return 1.0 / self.num_topics if self.beta == "symmetric" else float(self.beta)


def grid_points(ks=TOPIC_COUNTS, alphas=ALPHAS, betas=BETAS) -> list[GridPoint]:
    """Every combination, topic count outermost, then alpha, then beta."""
    out = []
    for k in ks:
        for a in alphas:
            for b in betas:
                out.append(GridPoint(len(out), int(k), str(a), str(b)))
    return out


def parameter_grid(spark: SparkSession, points: list[GridPoint], num_terms: DataFrame) -> DataFrame:
    """The grid as a table with priors resolved; ``num_terms`` is a one-row count."""
    rows = [(p.grid_pos, p.label, p.num_topics, p.alpha, p.beta, p.alpha_values(), p.beta_value())
            for p in points]
    grid = spark.createDataFrame(rows, "grid_pos int, label string, num_topics int, alpha string, beta string, "
                                       "alpha_values array<double>, beta_value double")
    return grid.crossJoin(F.broadcast(num_terms.select(F.col("num_terms").cast("bigint"))))


def to_vectors(tokens: DataFrame, vocabulary: DataFrame, doc_id: str = "doc_id", tok: str = "tokens",
               out: str = "features") -> DataFrame:
    """Sparse count vectors indexed by term_id, for documents with at least one known token.

    The vectors are put together on the executors from counts by term, and
    stored in the fields that MLlib keeps a vector in; read back, they are
    vectors.  Their order is fixed, so that a model fitted again is the same.
    """
    spark = tokens.sparkSession
    size = vocabulary.agg(F.coalesce(F.max("term_id") + 1, F.lit(0))).first()[0]
    counts = F.array_sort(F.collect_list(F.struct("term_id", F.col("cnt").cast("double").alias("cnt"))))
    bags = bag_of_words(tokens, vocabulary, doc_id, tok).groupBy(doc_id).agg(counts.alias("counts"))
    vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).cast("int").alias("size"),
                      F.col("counts.term_id").cast("array<int>").alias("indices"), F.col("counts.cnt").alias("values"))
    folder = run_folder(spark, "vectors")
    bags.select(doc_id, vector.alias(out)).sortWithinPartitions(doc_id).write.parquet(folder)
    schema = T.StructType([T.StructField(doc_id, tokens.schema[doc_id].dataType), T.StructField(out, VectorUDT())])
    return spark.read.schema(schema).parquet(folder)


def lda_settings(point: GridPoint, passes: int = PASSES, seed: int = SEED) -> LDA:
    """Online LDA with fixed priors: ``passes`` steps, each over all documents."""
    return LDA(k=point.num_topics, optimizer="online", seed=seed,
               maxIter=passes, subsamplingRate=1.0,
               docConcentration=point.alpha_values(), topicConcentration=point.beta_value(),
               optimizeDocConcentration=False, learningOffset=1.0, learningDecay=0.5,
               featuresCol="features", topicDistributionCol="topic_distribution")


def fit_lda(vectors: DataFrame, point: GridPoint, passes: int = PASSES, seed: int = SEED) -> LocalLDAModel:
    """Fit one model; ``vectors`` should be stored, since every pass reads them."""
    folder = run_folder(vectors.sparkSession, "fitted")
    fit_models(vectors, [lda_settings(point, passes, seed)], [folder], 0, 1)
    return LocalLDAModel.load(folder)


def refit_top_terms(vectors: DataFrame, point: GridPoint, seeds: tuple[int, ...], n_terms: int) -> list[tuple[int, int, int, int]]:
    """(seed, topic_id, place, term_id) of each topic's ``n_terms`` heaviest terms when a grid point is fitted with other seeds."""
    spark = vectors.sparkSession
    found = fit_models(vectors, [lda_settings(point, seed=seed) for seed in seeds], [run_folder(spark, "refitted") for _ in seeds],
                       n_terms, default_parallelism(spark))
    return [(seed, topic, place, term) for seed, topics in zip(seeds, found, strict=True)
            for topic, terms in enumerate(topics) for place, term in enumerate(terms)]


def topic_term_weights(model: LocalLDAModel, vocabulary: DataFrame, label: str | None = None) -> DataFrame:
    """(label, topic_id, term_id, term, weight): each topic's full distribution over terms."""
    folder = run_folder(vocabulary.sparkSession, "model")
    model.save(folder)
    return stored_topic_weights(folder, vocabulary, label)


def stored_topic_weights(path: str, vocabulary: DataFrame, label: str | None = None) -> DataFrame:
    """``topic_term_weights`` of a stored model, read by the executors.

    MLlib stores the weights of all topics as one array, topic after topic.
    """
    stored = vocabulary.sparkSession.read.schema(STORED_WEIGHTS).parquet(f"{path}/data")
    size = F.col("topicsMatrix.numRows")
    cells = stored.select(size.alias("size"), F.posexplode("topicsMatrix.values").alias("place", "raw")).select(
        F.expr("place div size").cast("int").alias("topic_id"), (F.col("place") % F.col("size")).alias("term_id"), "raw")
    totals = cells.groupBy("topic_id").agg(F.sum("raw").alias("total"))
    out = cells.join(F.broadcast(totals), "topic_id").join(vocabulary.select("term_id", "term"), "term_id")
    return out.select(F.lit(label).alias("label"), "topic_id", "term_id", "term", (F.col("raw") / F.col("total")).alias("weight"))


def infer_document_topics(model: LocalLDAModel, vectors: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, topic_id, prob): the full topic mixture of each non-empty document."""
    mixed = model.transform(vectors).select(doc_id, vector_to_array("topic_distribution").alias("_p"))
    return mixed.select(doc_id, F.posexplode("_p").alias("topic_id", "prob")) \
                .withColumn("topic_id", F.col("topic_id").cast("int"))


def fit_grid(vectors: DataFrame, points: list[GridPoint], vocabulary: DataFrame, path: str, n_terms: int,
             parallelism: int | None = None, passes: int = PASSES, seed: int = SEED) -> list[tuple[str, int, int]]:
    """Fit every grid point, several at a time, and store each under ``path/models/<label>``.

    The shared vocabulary is stored once.  Returns (label, topic_id, term_id) of
    each topic's ``n_terms`` heaviest terms.  A model leaves the driver as soon
    as it is stored; ``load_grid_model`` reads one again.
    """
    vocabulary.select("term_id", "term").write.mode("overwrite").parquet(f"{path}/vocabulary")

    found = fit_models(vectors, [lda_settings(p, passes, seed) for p in points], [f"{path}/models/{p.label}" for p in points],
                       n_terms, parallelism or default_parallelism(vectors.sparkSession))
    return [(p.label, topic, term) for p, topics in zip(points, found, strict=True) for topic, terms in enumerate(topics) for term in terms]


def load_grid_model(path: str, label: str) -> LocalLDAModel:
    """A model that ``fit_grid`` stored."""
    return LocalLDAModel.load(f"{path}/models/{label}")


def default_parallelism(spark: SparkSession) -> int:
    """Groups of models handled at once: enough concurrent small jobs to keep the executors busy."""
    return max(1, min(16, 2 * spark.sparkContext.defaultParallelism))


def select_best_model(grid_results: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The model with the highest coherence; within ``tolerance`` the lowest grid_pos wins."""
    best = grid_results.agg(F.max("coherence").alias("_best"))
    return (grid_results.crossJoin(F.broadcast(best))
                        .filter(F.col("coherence") >= F.col("_best") - tolerance)
                        .orderBy("grid_pos").limit(1).drop("_best"))


def save_model(model: LocalLDAModel, vocabulary: DataFrame, path: str) -> str:
    """Store a model and its vocabulary under one folder."""
    model.write().overwrite().save(f"{path}/model")
    vocabulary.select("term_id", "term").write.mode("overwrite").parquet(f"{path}/vocabulary")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[LocalLDAModel, DataFrame]:
    return LocalLDAModel.load(f"{path}/model"), spark.read.parquet(f"{path}/vocabulary")
