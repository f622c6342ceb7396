"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, id string, size string, band int, whole int, taken_spans int, shared_lines int"


def sentence(rng: random.Random, n: int, words: int = 300) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def documents(spark, texts, sources=None):
    """One document for each text, with extra columns whose names operators use inside."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, text, None, source, "x", None, 1, 2, 3, 4) for i, (text, source) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD_TEXTS = [None, "", " \n\t ", "a", "A a\x0ba\r\nb", "é ü 漢字 😀", "a a", "!!! 123", "x" * 5000, "tab\tand\fform"]
