"""The operators of this package on the tables of a data folder, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import bpe, exact, hmm, language, lines, minhash, mixing, neighbours, quality, ranking, substrings
from lectern.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"


def _fold(n: int) -> Column:
    """Documents dealt to ``n`` folds by checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to byte-level BPE ids and back; digests of the ids and of the decoded bytes."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    encoded = bpe.encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    ids = encoded.select("doc_id", "token_ids")
    return bpe.decode_tokens(ids, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    return minhash.near_duplicates(read_table(spark, base_dir, "documents"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = hmm.score_texts(docs, _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    found = language.learn_and_identify(docs, _fold(5) != 0)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mix = mixing.mix_sources(read_table(spark, base_dir, "documents"))
    taken = mix.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(taken.hint("merge"), "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without passages that an earlier one holds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return substrings.remove_duplicate_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return lines.remove_boilerplate(read_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one of them that stays."""
    return exact.exact_duplicates(read_table(spark, base_dir, "documents"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked test questions."""
    return ranking.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is a good one, learnt from the labels of two thirds of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels")
    scored = quality.score_quality(docs, quality.learn_quality(docs.filter(_fold(3) != 1), labels.filter(_fold(3) != 1)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
