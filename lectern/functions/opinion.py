"""Opinion bodies: pick the text field of a JSON response."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.binding import bind

# Candidate text fields of an opinion body, in priority order.
TEXT_FIELDS = ["plain_text", "html", "html_lawbox", "html_columbia", "html_anon_2020", "xml_harvard"]

OPINION_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TEXT_FIELDS])

# Strict JSON: no single quotes, no unquoted names, no comments.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
}


def is_json(body: Column) -> Column:
    """True when a text is exactly one JSON value of any kind, with nothing after it; null for null.

    The parser stops where an array closes.  So the text stands before a mark
    that it cannot hold itself, its own hash, and both must come back.
    """
    def ends_with_mark(mark: Column) -> Column:
        items = F.from_json(F.concat(F.lit("["), body, F.lit("\n,"), mark, F.lit("]")), "array<string>", JSON_OPTIONS)
        return bind(items, lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1)) == mark))

    return F.when(body.isNotNull(), F.coalesce(bind(F.xxhash64(body).cast("string"), ends_with_mark), F.lit(False)))


def json_object(body: Column) -> Column:
    """The text if it is one JSON object, else null."""
    return F.when(F.ltrim(F.translate(body, "\n\r\t", "   ")).startswith("{") & F.coalesce(is_json(body), F.lit(False)), body)


def parse_opinion(body) -> Column:
    """The six text fields of a body; null fields when it is not one JSON object."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(json_object(body), OPINION_TEXT_SCHEMA, JSON_OPTIONS)


def _usable(v: Column) -> Column:
    return v.isNotNull() & (v != F.lit(""))


def first_text(parsed: Column) -> Column:
    """First field that is present, not null and not empty; white space counts as text."""
    return bind(parsed, lambda p: F.coalesce(*[F.nullif(p[f], F.lit("")) for f in TEXT_FIELDS]))


def first_text_field(parsed: Column) -> Column:
    """Name of the field that ``first_text`` picks, or null."""
    def pick(p: Column) -> Column:
        expr = None
        for f in TEXT_FIELDS:
            expr = (F.when(_usable(p[f]), F.lit(f)) if expr is None
                    else expr.when(_usable(p[f]), F.lit(f)))
        return expr
    return bind(parsed, pick)


def is_corrupt(body) -> Column:
    """True when a non-null body is not valid JSON; an empty body is not."""
    body = F.col(body) if isinstance(body, str) else body
    return body.isNotNull() & ~F.coalesce(is_json(body), F.lit(False))
