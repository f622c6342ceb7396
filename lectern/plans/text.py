"""Text feature jobs over the documents table: tokens, vocabulary, bags, search and term reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import text as tx_fn
from lectern.operators import search as sr
from lectern.operators import sketches as sk
from lectern.operators import text as tx
from lectern.operators.ordering import assign_positions, top_n_per_group
from lectern.session import run_folder
from lectern.sources.tables import read_table

TOP_TERMS = 10


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def content_tokens(spark: SparkSession, base_dir: str, keep: list[str]) -> DataFrame:
    """Tokens without stop terms and short tokens, no lemmatizing."""
    toks = tx.tokenize(documents(spark, base_dir), "text", "tokens", keep=keep)
    return tx.remove_stopwords(toks, read_table(spark, base_dir, "stop_terms"), "tokens")


def modelling_tokens(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Tokens for topic modelling: tokenize, lemmatize, drop stop terms and short tokens."""
    return tx.preprocess_corpus(documents(spark, base_dir), read_table(spark, base_dir, "stop_terms"),
                                read_table(spark, base_dir, "lexicon"),
                                read_table(spark, base_dir, "lemma_exceptions"),
                                keep=keep or ["doc_id"])


def top_terms_by_source(counts: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    ranked = top_n_per_group(counts, ["source"], [F.col("cnt").desc(), F.col("term").asc()], n)
    return ranked.select("source", F.col("rank").cast("int"), "term", "cnt")


def source_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent content terms of each source, long documents only."""
    docs = tx.drop_short_documents(documents(spark, base_dir).select("source", "text"))
    toks = tx.tokenize(docs, "text", "tokens", keep=["source"])
    toks = tx.remove_stopwords(toks, read_table(spark, base_dir, "stop_terms"), "tokens")
    return top_terms_by_source(tx.term_counts(toks, ["source"]))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.tokenize(documents(spark, base_dir), "text", "tokens", keep=["doc_id"])


def lemmatize(spark: SparkSession, base_dir: str) -> DataFrame:
    toks = tx.tokenize(documents(spark, base_dir), "text", "tokens", keep=["doc_id"])
    lem = tx.lemmatize(toks, read_table(spark, base_dir, "lexicon"),
                       read_table(spark, base_dir, "lemma_exceptions"), "tokens", "lemmas")
    return lem.select("doc_id", "lemmas")


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    return content_tokens(spark, base_dir, ["doc_id"]).select("doc_id", "tokens")


def preprocess_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return modelling_tokens(spark, base_dir).select("doc_id", "tokens")


def build_stoplist(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.build_stoplist(read_table(spark, base_dir, "stop_terms"))


def build_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.build_vocabulary(modelling_tokens(spark, base_dir))


def bag_of_words(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "tokens")
    modelling_tokens(spark, base_dir).write.parquet(folder)
    toks = spark.read.parquet(folder)
    return tx.bag_of_words(toks, tx.build_vocabulary(toks))


def term_bags(tokens: DataFrame, vocabulary: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, term_id, cnt): counted once, by document and term, as every term has one id."""
    return tx.bag_of_words(tokens, vocabulary, doc_id).select(doc_id, "term_id", "cnt")


def save_corpus_tables(tokens: DataFrame, out_dir: str, doc_id: str = "doc_id") -> dict[str, str]:
    """Store token lists, vocabulary and bags of words as Parquet tables."""
    paths = {"tokens": f"{out_dir}/tokens", "vocabulary": f"{out_dir}/vocabulary", "bags": f"{out_dir}/bags"}
    tokens.select(doc_id, "tokens").write.parquet(paths["tokens"])
    spark = tokens.sparkSession
    stored = spark.read.parquet(paths["tokens"])
    tx.build_vocabulary(stored, doc_id).write.parquet(paths["vocabulary"])
    vocab = spark.read.parquet(paths["vocabulary"])
    term_bags(stored, vocab, doc_id).write.parquet(paths["bags"])
    return paths


def save_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the preprocessed corpus and read the bags back."""
    out_dir = out_dir or run_folder(spark, "corpus_store")
    paths = save_corpus_tables(content_tokens(spark, base_dir, ["doc_id"]), out_dir)
    return spark.read.parquet(paths["bags"]).select("doc_id", F.col("term_id").cast("int"), "cnt")


def drop_short_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.drop_short_documents(documents(spark, base_dir).select("doc_id", "text")).select("doc_id", "n_words")


def drop_empty_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return tx.drop_empty_documents(content_tokens(spark, base_dir, ["doc_id"])).select("doc_id", "n_tokens")


def assign_doc_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense positions ordered by source (nulls first), then doc_id."""
    docs = documents(spark, base_dir).select("doc_id", "source")
    pos = assign_positions(docs, [F.col("source").asc_nulls_first(), F.col("doc_id").asc()], "pos")
    return pos.select("doc_id", "pos")


def search_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the term 'license', or with 'the' and a token starting 'rewh'."""
    toks = tokenize(spark, base_dir)
    def pred(t):
        return tx_fn.has_term(t, "license") | (tx_fn.has_term(t, "the") & tx_fn.has_prefix(t, "rewh"))
    return sr.search_corpus(toks, pred).select("doc_id")


def proximity_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents where 'with' follows 'that' with at most two tokens between."""
    return sr.proximity_search(tokenize(spark, base_dir), "that", "with", 2).select("doc_id")


def vocabulary_size_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct content terms per source."""
    return sk.distinct_terms_estimate(content_tokens(spark, base_dir, ["source"]), ["source"])


def approx_top_terms_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent content terms per source from mergeable frequency summaries."""
    docs = tx.drop_short_documents(documents(spark, base_dir).select("source", "text"))
    toks = tx.remove_stopwords(tx.tokenize(docs, "text", "tokens", keep=["source"]),
                               read_table(spark, base_dir, "stop_terms"), "tokens")
    return sk.approx_top_terms(toks, "source", "tokens", TOP_TERMS)


# ---------------------------------------------------------------- the same results in DuckDB SQL

_TOKENS = "regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]+')"
_CONTENT = f"list_filter({_TOKENS}, lambda x: length(x) >= 3 AND NOT list_contains(s.stop, x))"
_STOP = "(SELECT list(DISTINCT term) AS stop FROM stop_terms) AS s"
_WORDS = "length(regexp_extract_all(coalesce(text, ''), '[\\p{L}\\p{M}\\p{Nd}\\p{Pc}]+'))"

SOURCE_TOP_TERMS_SQL = f"""
WITH t AS (SELECT source, unnest({_TOKENS}) AS term FROM documents WHERE {_WORDS} >= 10),
c AS (SELECT source, term, count(*) AS cnt FROM t
      WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM stop_terms) GROUP BY source, term),
r AS (SELECT source, term, cnt, row_number() OVER (PARTITION BY source ORDER BY cnt DESC, term) AS rank FROM c)
SELECT source, CAST(rank AS INTEGER) AS rank, term, cnt FROM r WHERE rank <= 10
"""

TOKENIZE_SQL = f"SELECT doc_id, {_TOKENS} AS tokens FROM documents"

DROP_SHORT_DOCUMENTS_SQL = f"SELECT doc_id, {_WORDS} AS n_words FROM documents WHERE {_WORDS} >= 10"

BUILD_STOPLIST_SQL = "SELECT term, list_sort(list(DISTINCT list_name)) AS lists FROM stop_terms GROUP BY term"

ASSIGN_DOC_IDS_SQL = """
SELECT doc_id, row_number() OVER (ORDER BY source ASC NULLS FIRST, doc_id) - 1 AS pos FROM documents
"""

SEARCH_CORPUS_SQL = f"""
SELECT doc_id FROM (SELECT doc_id, {_TOKENS} AS tok FROM documents)
WHERE list_contains(tok, 'license')
   OR (list_contains(tok, 'the') AND list_bool_or(list_transform(tok, lambda x: starts_with(x, 'rewh'))))
"""

PROXIMITY_SEARCH_SQL = f"""
SELECT doc_id FROM (SELECT doc_id, {_TOKENS} AS tok FROM documents)
WHERE len(tok) > 0 AND list_bool_or(list_transform(generate_series(1, len(tok)),
      lambda i: tok[i] = 'that' AND list_contains(tok[i + 1:i + 3], 'with')))
"""

REMOVE_STOPWORDS_SQL = f"SELECT doc_id, {_CONTENT} AS tokens FROM documents, {_STOP}"

DROP_EMPTY_DOCUMENTS_SQL = f"""
SELECT doc_id, CAST(len({_CONTENT}) AS BIGINT) AS n_tokens FROM documents, {_STOP} WHERE len({_CONTENT}) > 0
"""
