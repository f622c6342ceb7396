"""Case keys and fetch outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fetch outcome of each HTTP status: success, not found, worth a retry, error.
OUTCOME_OK = "ok"
OUTCOME_NOT_FOUND = "not_found"
OUTCOME_RETRYABLE = "retryable"
OUTCOME_ERROR = "error"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_key(key) -> Column:
    """The key without surrounding white space."""
    return F.regexp_replace(_col(key), r"^\s+|\s+$", "")


def usable_key(key) -> Column:
    """Trimmed key, or null when it is null, empty or the text NA."""
    k = trimmed_key(key)
    return F.when(k.isNull() | (k == F.lit("")) | (k == F.lit("NA")), F.lit(None).cast("string")).otherwise(k)


def outcome(status) -> Column:
    """'ok' for 200, 'not_found' for 404, 'retryable' for 502, else 'error' (null included)."""
    s = _col(status)
    return (F.when(s == 200, F.lit(OUTCOME_OK))
            .when(s == 404, F.lit(OUTCOME_NOT_FOUND))
            .when(s == 502, F.lit(OUTCOME_RETRYABLE))
            .otherwise(F.lit(OUTCOME_ERROR)))


def key_text(key) -> Column:
    """A numeric key as decimal text."""
    return _col(key).cast("string")
