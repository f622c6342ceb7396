"""Text expressions: tokens, word counts and markup removal.

All of them are built-in Spark expressions, so they run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of Unicode letters, Unicode numbers and '_'.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# A word for length checks: a run of letters, combining marks, decimal digits
# or connector punctuation (the Unicode form of \w).
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}\p{Pc}]+"
# A tag: from '<' to the nearest following '>', across line breaks.
TAG_PATTERN = r"<[^>]*>"

MIN_TOKEN_LENGTH = 3
MIN_DOCUMENT_WORDS = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_text(text) -> Column:
    """Lower-cased tokens of a text in order; null text gives an empty list."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))),
                                F.lit(TOKEN_PATTERN), 0)


def word_count(text) -> Column:
    """Number of words in a text; null text has none."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def strip_tags(text) -> Column:
    """Delete every '<...>' span.  No space is inserted and no entity decoded."""
    return F.regexp_replace(_col(text), TAG_PATTERN, "")


def drop_short_tokens(tokens, min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """Keep tokens of at least ``min_len`` code points, in order."""
    return F.filter(_col(tokens), lambda t: F.char_length(t) >= min_len)


def drop_listed_tokens(tokens, terms: list[str]) -> Column:
    """Remove every token equal to one of ``terms``; order and repeats of the rest stay.

    ``terms`` is compiled into a hash set inside the expression.
    """
    if not terms:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(terms))


def has_term(tokens, term: str) -> Column:
    """Some token equals ``term``."""
    return F.array_contains(_col(tokens), term)


def has_prefix(tokens, prefix: str) -> Column:
    """Some token starts with ``prefix``."""
    return F.exists(_col(tokens), lambda t: t.startswith(prefix))


def near(tokens, first: str, second: str, slop: int = 2) -> Column:
    """``second`` follows ``first`` with at most ``slop`` tokens between them.

    The list is zipped with copies of itself shifted by 1 .. slop + 1, so the
    lambda only reads struct fields and the list is built once per row.
    """
    toks = _col(tokens)
    rest = F.greatest(F.size(toks), F.lit(1))
    arrays = [toks] + [F.slice(toks, k + 1, rest) for k in range(1, slop + 2)]
    zipped = F.arrays_zip(*[a.alias(f"s{i}") for i, a in enumerate(arrays)])

    def hit(z):
        follows = z["s1"] == F.lit(second)
        for i in range(2, slop + 2):
            follows = follows | (z[f"s{i}"] == F.lit(second))
        return (z["s0"] == F.lit(first)) & F.coalesce(follows, F.lit(False))

    return F.coalesce(F.exists(zipped, hit), F.lit(False))
