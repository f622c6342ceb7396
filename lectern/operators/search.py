"""Corpus search over token lists: whole terms, prefixes and ordered proximity.

Predicates are Columns over a token list, so they combine with ``&``, ``|``
and ``~`` and run as a map-only filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions import text as tx
from lectern.functions.binding import bind


def has_term(term: str, tokens: str = "tokens") -> Column:
    return tx.has_term(tokens, term)


def has_prefix(prefix: str, tokens: str = "tokens") -> Column:
    return tx.has_prefix(tokens, prefix)


def near(first: str, second: str, slop: int = 2, tokens: str = "tokens") -> Column:
    return tx.near(tokens, first, second, slop)


def search_corpus(docs: DataFrame, predicate, tokens: str = "tokens") -> DataFrame:
    """Rows whose tokens satisfy ``predicate``.

    ``predicate`` is a function of the token-list Column (the token list is
    then built once per row, see ``functions.binding``) or a ready Column.
    """
    cond = bind(F.col(tokens), predicate) if callable(predicate) else predicate
    return docs.filter(F.coalesce(cond, F.lit(False)))


def proximity_search(docs: DataFrame, first: str, second: str, slop: int = 2,
                     tokens: str = "tokens") -> DataFrame:
    """Rows where ``second`` follows ``first`` with at most ``slop`` tokens between."""
    return search_corpus(docs, lambda t: tx.near(t, first, second, slop), tokens)


def collection_query(t: Column) -> Column:
    """The collection query over a token list: copyright, or copy near right, and no infringement term.

    ``!infring`` is read as "no token starting with infring", and
    ``"copy right"~2`` as an ordered match with at most two tokens between.
    """
    no_infringement = ~tx.has_prefix(t, "infring")
    return ((tx.has_term(t, "copyright") & no_infringement)
            | (tx.near(t, "copy", "right", 2) & no_infringement))
