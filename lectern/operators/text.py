"""Token tables: tokenize, lemmatize, drop stop words, vocabulary and bags of words.

Word lists (stop terms, the lexicon and irregular forms) are fixed tables that
do not grow with the corpus.  They are compiled into the token expression as
hash sets, so filtering and lemmatizing are map-only and JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions import text as tx
from lectern.operators.ordering import assign_positions

# Noun plural endings and their singular rewrites, tried when a token has no
# listed irregular form: s, ses>s, ves>f, xes>x, zes>z, ches>ch, shes>sh,
# men>man, ies>y.
SUFFIX_RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
                ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]


def listed_values(df: DataFrame, col: str) -> list:
    """The distinct non-null values of a word list."""
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def tokenize(docs: DataFrame, text: str = "text", out: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """Lower-cased Unicode word tokens of each row, in order."""
    keep = [c for c in docs.columns if c != out] if keep is None else keep
    return docs.select(*keep, tx.tokenize_text(text).alias(out))


def remove_stopwords(docs: DataFrame, stop_terms: DataFrame, tokens: str = "tokens",
                     term_col: str = "term", min_len: int = tx.MIN_TOKEN_LENGTH) -> DataFrame:
    """Drop stop terms and tokens under ``min_len`` characters; order and repeats stay."""
    terms = listed_values(stop_terms, term_col)
    return docs.withColumn(tokens, tx.drop_listed_tokens(tx.drop_short_tokens(tokens, min_len), terms))


def _candidates(t: Column) -> Column:
    """The token and each suffix rewrite that applies to it (nulls where none)."""
    rewrites = [F.when(t.endswith(suf), F.concat(t.substr(F.lit(1), F.length(t) - len(suf)), F.lit(rep)))
                for suf, rep in SUFFIX_RULES]
    return F.array(t, *rewrites)


def _shortest(cands: Column) -> Column:
    """Shortest candidate, ties to the alphabetically first; null when there is none."""
    return F.array_min(F.transform(cands, lambda c: F.struct(F.char_length(c).alias("n"), c.alias("c"))))["c"]


def lemma_of(t: Column, lexicon: list[str], exceptions: dict[str, list[str]]) -> Column:
    """Noun base form of one token from in-memory word lists; unknown tokens stay."""
    normal = _candidates(t)
    if exceptions:
        keys = sorted(exceptions)
        table = F.create_map(*[x for k in keys for x in (F.lit(k), F.array(*[F.lit(v) for v in exceptions[k]]))])
        cands = F.when(t.isin(keys), F.concat(F.array(t), F.element_at(table, t))).otherwise(normal)
    else:
        cands = normal
    kept = F.filter(cands, lambda c: c.isNotNull() & c.isin(lexicon)) if lexicon else F.array().cast("array<string>")
    resolved = F.coalesce(_shortest(kept), t)
    # Only a listed irregular form or a token with a rule ending can change.
    endings = sorted({suf for suf, _ in SUFFIX_RULES if not any(suf != o and suf.endswith(o) for o, _ in SUFFIX_RULES)})
    may_change = None
    for suf in endings:
        cond = t.endswith(suf)
        may_change = cond if may_change is None else (may_change | cond)
    if exceptions:
        may_change = may_change | t.isin(sorted(exceptions))
    return F.when(may_change, resolved).otherwise(t)


def lemmatize(docs: DataFrame, lexicon: DataFrame, exceptions: DataFrame, tokens: str = "tokens",
              out: str | None = None, lemma_col: str = "lemma", exc_token: str = "token",
              exc_lemma: str = "lemma") -> DataFrame:
    """Replace each token by its noun lemma: the shortest listed candidate, else itself.

    Candidates are the token with its irregular forms when the exception
    table lists it, otherwise the token with its suffix rewrites.
    """
    out = out or tokens
    lex = listed_values(lexicon, lemma_col)
    exc: dict[str, list[str]] = {}
    for r in exceptions.select(exc_token, exc_lemma).distinct().collect():
        exc.setdefault(r[0], []).append(r[1])
    return docs.withColumn(out, F.transform(tokens, lambda t: lemma_of(t, lex, exc)))


def preprocess_corpus(docs: DataFrame, stop_terms: DataFrame, lexicon: DataFrame | None = None,
                      exceptions: DataFrame | None = None, text: str = "text", out: str = "tokens",
                      keep: list[str] | None = None) -> DataFrame:
    """Tokenize, lemmatize (when a lexicon is given), then drop stop words and short tokens."""
    toks = tokenize(docs, text, out, keep)
    if lexicon is not None:
        if exceptions is None:
            exceptions = lexicon.sparkSession.createDataFrame([], "token string, lemma string")
        toks = lemmatize(toks, lexicon, exceptions, out)
    return remove_stopwords(toks, stop_terms, out)


def build_stoplist(stop_terms: DataFrame, term: str = "term", list_name: str = "list_name") -> DataFrame:
    """Set union of all stop lists: one row per term with its sorted list names."""
    return (stop_terms.groupBy(term)
            .agg(F.sort_array(F.collect_set(list_name)).alias("lists")))


def drop_short_documents(docs: DataFrame, text: str = "text", min_words: int = tx.MIN_DOCUMENT_WORDS,
                         out: str = "n_words") -> DataFrame:
    """Documents whose text has at least ``min_words`` words."""
    return docs.withColumn(out, tx.word_count(text)).filter(F.col(out) >= min_words)


def drop_empty_documents(docs: DataFrame, tokens: str = "tokens", out: str = "n_tokens") -> DataFrame:
    """Documents that keep at least one token."""
    return docs.withColumn(out, F.size(tokens).cast("bigint")).filter(F.col(out) > 0)


def term_counts(docs: DataFrame, group: list[str], tokens: str = "tokens", term: str = "term") -> DataFrame:
    """Occurrences of each term per group (partial aggregation before the shuffle)."""
    return (docs.select(*group, F.explode(tokens).alias(term))
                .groupBy(*group, term).agg(F.count("*").alias("cnt")))


def build_vocabulary(docs: DataFrame, doc_id: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """Every distinct term with ids by total count descending, then term; no cut-off."""
    # Each document is one row: a token counts once for itself and once for its document.
    def counted(terms, in_docs: int):
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(in_docs).alias("d"), F.lit(1 - in_docs).alias("t")))

    rows = docs.select(F.inline(F.concat(counted(F.col(tokens), 0), counted(F.array_distinct(tokens), 1))))
    freq = rows.groupBy("term").agg(F.sum("d").alias("doc_freq"), F.sum("t").alias("term_freq"))
    ids = assign_positions(freq, [F.col("term_freq").desc(), F.col("term").asc()], "term_id")
    return ids.select(F.col("term_id").cast("int"), "term", "doc_freq", "term_freq")


def known_tokens(docs: DataFrame, vocabulary: DataFrame, doc_id: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """(doc_id, n_known): how many of a document's tokens the vocabulary has, for documents with any."""
    known = term_counts(docs, [doc_id], tokens).join(vocabulary.select("term"), "term", "left_semi")
    return known.groupBy(doc_id).agg(F.sum("cnt").alias("n_known"))


def bag_of_words(docs: DataFrame, vocabulary: DataFrame, doc_id: str = "doc_id",
                 tokens: str = "tokens") -> DataFrame:
    """(doc_id, term_id, term, cnt) for each term of each document; unknown terms ignored."""
    bag = term_counts(docs, [doc_id], tokens)
    return bag.join(vocabulary.select("term", "term_id"), "term").select(doc_id, "term_id", "term", "cnt")
