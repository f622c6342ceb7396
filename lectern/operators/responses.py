"""Opinion responses: pick the text field, strip markup, split by presence of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import opinion as op
from lectern.functions.text import strip_tags


def extract_text(responses: DataFrame, body: str = "response_data", keep: list[str] | None = None) -> DataFrame:
    """Add ``source_field``, ``raw_text`` (markup kept) and ``corrupt`` to each response.

    A body that is not valid JSON, blank ones included, gives null text and
    ``corrupt`` true; valid JSON that is no object has no text either.
    """
    keep = responses.columns if keep is None else keep
    parsed = op.parse_opinion(body)
    return (responses
            .select(*keep, F.col(body).alias("_body"), parsed.alias("_parsed"))
            .select(*keep,
                    op.first_text_field(F.col("_parsed")).alias("source_field"),
                    op.first_text(F.col("_parsed")).alias("raw_text"),
                    op.is_corrupt("_body").alias("corrupt")))


def parse_responses(responses: DataFrame, body: str = "response_data",
                    keep: list[str] | None = None) -> DataFrame:
    """Ledger columns plus ``opinion_text``: the first usable field with tags removed.

    Text that becomes empty after tag removal stays the empty string; a body
    without a usable field, or not valid JSON, gives null.
    """
    keep = responses.columns if keep is None else keep
    parsed = op.parse_opinion(body)
    return responses.select(*keep, strip_tags(op.first_text(parsed)).alias("opinion_text"))


def split_missing_text(parsed: DataFrame, text: str = "opinion_text") -> tuple[DataFrame, DataFrame]:
    """(rows with text, rows without); together they hold every row once."""
    has = F.col(text).isNotNull()
    return parsed.filter(has), parsed.filter(~has)


def text_field_usage(responses: DataFrame, key: str = "case_id", body: str = "response_data") -> DataFrame:
    """Rows and distinct keys per supplying field, 'none' or 'corrupt'."""
    ex = extract_text(responses, body=body, keep=[key])
    group = (F.when(F.col("corrupt"), F.lit("corrupt"))
             .when(F.col("source_field").isNull(), F.lit("none"))
             .otherwise(F.col("source_field")))
    return (ex.select(group.alias("source_field"), F.col(key))
              .groupBy("source_field")
              .agg(F.count("*").alias("n_rows"), F.count_distinct(key).alias("n_cases")))
