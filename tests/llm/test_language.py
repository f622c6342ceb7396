from __future__ import annotations

import random

from pyspark.sql import functions as F

from lectern.llm import language
from tests.llm.rows import ODD_TEXTS, documents


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.learn_and_identify(docs, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0")
    right, kept = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int"))).first()
    assert right > 0.97 and kept > 0.97


def test_foreign_languages_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit(docs.selectExpr("doc_id as id", "text", "lang"))
    texts = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
             "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza.",
             "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
             "".join(random.Random(1).choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(400))]
    assert {row["rejected"] for row in language.identify_language(documents(spark, texts), model).collect()} == {True}


def test_odd_texts_and_missing_labels(spark):
    texts = ODD_TEXTS + ["the cat sat on the mat"] * 5 + ["le chat est sur la table"] * 5
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("text").startswith("the"), "en").when(F.col("text").startswith("le"), "fr"))
    rows = {row["doc_id"]: row for row in language.learn_and_identify(docs, F.lit(True)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lettered = any(c.isalpha() for c in text or "")
        assert rows[i]["lang_pred"] in (("en", "fr") if lettered else ("und",)) and 0 <= rows[i]["score"] <= 1
    assert {rows[i]["lang_pred"] for i in range(len(ODD_TEXTS), len(ODD_TEXTS) + 5)} == {"en"}
    unknown = language.learn_and_identify(documents(spark, ["a", None]), F.lit(True)).collect()
    assert {(row["lang_pred"], row["rejected"]) for row in unknown} == {("und", False)}
    assert language.learn_and_identify(docs.limit(0), F.lit(True)).count() == 0
