"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["documents", "pages", "search_pages", "search_hits", "fetch_log", "ledger", "stop_terms",
          "lexicon", "lemma_exceptions"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, base_dir: str, sql: str):
    cols, rows = spark_rows(df)
    dcols, drows = duckdb_rows(base_dir, sql)
    assert cols == dcols, (cols, dcols)
    got = Counter(tuple(_norm(v) for v in r) for r in rows)
    want = Counter(tuple(_norm(v) for v in r) for r in drows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(rows)} vs {len(drows)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
