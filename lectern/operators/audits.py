"""Checks of the collected data: changed search results, and opinions stored under another case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions import keys as K
from lectern.functions.opinion import JSON_OPTIONS, is_corrupt, json_object

COMPARED = ["case_name", "citation", "cite_count", "court", "court_id", "date_filed", "docket_number", "judge", "status"]


def compare_hits(saved: DataFrame, new: DataFrame, fields: list[str] = COMPARED) -> DataFrame:
    """(case_id, change, changed_fields) for every case of two sets of search hits.

    Both sides have case_id and ``fields``.  A field is compared as the set of
    its non-empty values over all hits of a case, list elements counting one by
    one.  ``change`` is new, gone, changed or same.
    """
    def values(side: DataFrame, name: str) -> DataFrame:
        def texts(c: str) -> Column:
            value = F.col(c) if side.schema[c].dataType.typeName() == "array" else F.array(c)
            return F.transform(value.cast("array<string>"), lambda v: F.struct(F.lit(c).alias("field"), v.alias("value")))

        here = F.array(F.struct(F.lit("").alias("field"), F.lit(" ").alias("value")))
        lists = F.concat(here, *[F.coalesce(texts(c), F.slice(here, 1, 0)) for c in fields])
        return (side.filter("case_id is not null").select("case_id", F.inline(lists)).filter("value is not null and value <> ''")
                    .select("case_id", "field", "value", F.lit(name == "saved").alias("saved"), F.lit(name == "new").alias("new")))

    # One row for each distinct value first, so a case with very many hits costs no more than its values.
    seen = (values(saved, "saved").union(values(new, "new")).groupBy("case_id", "field", "value")
            .agg(F.max("saved").alias("saved"), F.max("new").alias("new")))
    cases = seen.groupBy("case_id").agg(
        F.max(F.col("saved") & (F.col("field") == "")).alias("in_saved"), F.max(F.col("new") & (F.col("field") == "")).alias("in_new"),
        F.collect_set(F.when(F.col("saved") != F.col("new"), F.col("field"))).alias("differ"))
    both = F.col("in_saved") & F.col("in_new")
    changed = F.when(both, F.filter(F.array(*map(F.lit, fields)), lambda f: F.array_contains("differ", f))).otherwise(F.array().cast("array<string>"))
    change = (F.when(~F.col("in_saved"), "new").when(~F.col("in_new"), "gone").when(F.size(changed) > 0, "changed").otherwise("same"))
    return cases.select("case_id", change.alias("change"), changed.alias("changed_fields"))


def link_cases(ledger: DataFrame, hits: DataFrame) -> DataFrame:
    """(case_id, body_case_id, opinion_id, link) of every stored response.

    ``link`` is ok if the body names the case that it is stored under, and a
    search hit of that case lists the opinion.  Else it names the first fault:
    corrupt, other_case, no_hit, unlisted.
    """
    def number(field: str) -> Column:
        return F.from_json(json_object(F.col("response_data")), f"{field} bigint", JSON_OPTIONS)[field]

    bodies = ledger.select("case_id", number("cluster_id").alias("body_case_id"), number("id").alias("opinion_id"),
                           is_corrupt("response_data").alias("corrupt"))
    listed = (hits.filter("cluster_id is not null").select(K.key_text("cluster_id").alias("case_id"), F.explode_outer("opinions.id").alias("id"))
                  .groupBy("case_id").agg(F.collect_set("id").alias("listed")))
    link = (F.when(F.col("corrupt"), "corrupt")
             .when(F.col("body_case_id").cast("string") != K.trimmed_key("case_id"), "other_case")
             .when(F.col("listed").isNull(), "no_hit")
             .when(~F.coalesce(F.array_contains("listed", F.col("opinion_id")), F.lit(False)), "unlisted")
             .otherwise("ok"))
    return bodies.join(listed, "case_id", "left").select("case_id", "body_case_id", "opinion_id", link.alias("link"))
