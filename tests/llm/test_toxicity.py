"""Toxicity on held-out labels, and disguised spelling restored."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import toxicity
from tests.conftest import scale_dir


def test_held_out_labels_are_predicted(spark):
    folder = scale_dir("sf0.1")
    rows = toxicity.document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    apart = rows.join(labels, F.col("doc_id") == F.col("id")).where("held_out").toPandas()
    hit = ((apart.predicted == 1) & (apart.toxic == 1)).sum()
    assert hit >= 0.85 * apart.toxic.sum() and hit >= 0.9 * apart.predicted.sum()
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


# Insults and filler made up for the test.
CLEAN = ["the garden was green and the idea was kind", "we read a book by the river that day",
         "an early train took the others to the sea", "bread and tea were on the table in the morning"]
TOXIC = ["you are an idiot and a stupid fool", "what a stupid idea from such an idiot", "that idiot is a fool"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [(i, (TOXIC if i % 4 == 0 else CLEAN)[i % 3] + f" {'and so on ' * (i % 5)}") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1.0) for i in range(400)] + [(1, None, 1.0), (None, 1, 1.0)],
                                   "doc_id long, toxic int, text double")
    return toxicity.learn(docs, labels)


@pytest.mark.parametrize("shown, plain", [
    ("an 1d10t said", "an idiot said"), ("$tup1d!", "stupid"), ("i d i o t", "idiot"), ("s.t.u.p.i.d fool", "stupid fool"),
    ("idiooooot", "idiot"), ("idi" + "o" * 70 + "t", "idiot"), ("y o u a r e a n i d i o t", "you are an idiot"),
    (" ".join("youareanidiotandastupidfoolwhatastupidideafromsuchanidiot"),
     "you are an idiot and a stupid fool what a stupid idea from such an idiot"),
    ("the garden at 10 a.m.", "the garden at 10 a.m."), ("a b", "a b")])
def test_disguised_words_are_restored(model, shown, plain):
    assert model.restorer.restore(shown).rstrip("!i") == plain.rstrip("!i")


def test_scores_of_odd_rows(spark, model):
    texts = [None, "", "12 ?!", "you 1 d 1 0 t", "you i d i o t", "the garden was kind", "idiot " * 20_000, "a " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and got[0] == got[1] == got[2]
    assert min(got[3], got[4], got[6]) > 0.5 > max(got[5], got[0])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= model.score("some text") <= 1 and np.isfinite(model.restorer.log_p).all()
