"""From raw documents to token ids: language, boilerplate, near duplicates, source mix, tokens.

``run`` applies the stages in order.  Each stage's result is written as Parquet
and read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import bpe, language, lines, minhash, mixing
from lectern.session import run_folder
from lectern.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised, learnt from those that name theirs."""
    return language.learn_and_identify(docs, F.lit(True)).filter(~F.col("rejected")).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share, except where they stand first."""
    return lines.remove_boilerplate(docs).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    kept = minhash.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by its weight; a document can come up to three times."""
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text, by the rank file in TOKENIZER_DIR."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_texts(docs, ranks)


STAGES = [
    ("language", known_languages),
    ("line dedup", without_boilerplate),
    ("near dedup", one_of_each),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
