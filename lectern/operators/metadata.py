"""Hit metadata and corpus assembly: flatten, collapse repeats, merge with texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.nested import flatten_to_text, to_text

VALUE_SEPARATOR = "; "


def join_list_column(df: DataFrame, col: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """Join a list of strings into one string: nulls skipped, '' kept, [] gives ''."""
    return df.withColumn(out or col, F.array_join(F.col(col), sep))


def flatten_nested(df: DataFrame, cols: list[str], suffix: str = "_text") -> DataFrame:
    """Replace each nested column by the text of its non-null leaves (see ``functions.nested``)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[c for c in df.columns if c not in cols],
                     *[flatten_to_text(F.col(c), types[c]).alias(c + suffix) for c in cols])


def stringify_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every column as text, same names and order; ``keep`` columns pass unchanged."""
    keep = keep or []
    return df.select(*[F.col(f.name) if f.name in keep
                       else to_text(F.col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def project_metadata(hits: DataFrame, key: str = "cluster_id", new_key: str = "case_id",
                     drop: tuple[str, ...] = ("opinions",)) -> DataFrame:
    """Rename the case key and drop the opinion snippets; other columns unchanged."""
    return hits.withColumnRenamed(key, new_key).drop(*drop)


def duplicate_key_report(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Distinct key values (null counted once) and the rows beyond them.

    The per-key count is a partial aggregation, so a hot key costs no more
    than any other.
    """
    per_key = df.groupBy(key).count()
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("first_occurrences"),
        (F.coalesce(F.sum("count"), F.lit(0)) - F.count("*")).alias("repeats"))


def collapse_duplicates(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key; each column keeps its distinct non-empty values in first-seen order.

    Values are joined with '; ', and a column with no value left is null.
    ``order`` is a sortable column giving the row order (see
    ``sources.tables.with_storage_order``).  All value columns must be strings.

    Plan: the rows are unpivoted to (key, column, value) and reduced to the
    first position of each distinct value with a partial aggregation, so
    repeated rows of a hot key collapse on the map side.  Values are told apart
    by 128 bits of hash, so long texts are never compared or sorted.  The second
    aggregation by key only sees distinct values, which the output holds
    anyway.  Its output is hash-partitioned by key, ready for a merge join.
    """
    columns = columns or [c for c in df.columns if c not in (key, order)]
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("_c"), F.col(c).cast("string").alias("_v"))
                                for i, c in enumerate(columns)]))
    long = df.select(F.col(key), F.col(order).alias("_o"), cells.alias("_cell")) \
             .select(key, "_o", "_cell._c", "_cell._v")
    firsts = (long.groupBy(key, "_c", F.xxhash64("_v").alias("_h"), F.xxhash64("_v", F.lit(1)).alias("_i"))
                  .agg(F.min("_o").alias("_o"), F.min_by("_v", "_o").alias("_v")))
    usable = F.col("_v").isNotNull() & (F.col("_v") != F.lit(""))
    aggs = []
    for i, c in enumerate(columns):
        items = F.array_sort(F.collect_list(F.when((F.col("_c") == i) & usable, F.struct("_o", "_v"))))
        aggs.append(F.nullif(F.array_join(F.transform(items, lambda s: s["_v"]), VALUE_SEPARATOR),
                             F.lit("")).alias(c))
    return firsts.groupBy(key).agg(*aggs)


def merge_text_metadata(texts: DataFrame, meta: DataFrame, key: str = "case_id") -> DataFrame:
    """Full outer join of the collapsed sides on the key, with side flags.

    Clashing non-key names get ``_x`` (texts) and ``_y`` (metadata) suffixes.
    """
    clash = (set(texts.columns) & set(meta.columns)) - {key}
    t = texts.select(*[F.col(c).alias(c + "_x" if c in clash else c) for c in texts.columns],
                     F.lit(True).alias("_in_x"))
    m = meta.select(*[F.col(c).alias(c + "_y" if c in clash else c) for c in meta.columns],
                    F.lit(True).alias("_in_y"))
    joined = t.join(m, key, "full")
    return (joined.withColumn("in_ledger", F.coalesce(F.col("_in_x"), F.lit(False)))
                  .withColumn("in_hits", F.coalesce(F.col("_in_y"), F.lit(False)))
                  .drop("_in_x", "_in_y"))
