"""Language identification on held-out texts and odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pytest

from salesmart.llm import language
from tests.conftest import scale_dir


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(os.path.join(scale_dir("sf0.01"), "documents.parquet"))
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    rows = language.document_languages(spark, scale_dir("sf0.01")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    apart = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in apart) >= 0.97 * len(apart)


# Sentences made up for the test.
ROWS = ([(i, f"the weather was good on day {i} and we went out with the others", "en") for i in range(30)]
        + [(100 + i, f"das Wetter war gut am Tag {i} und wir gingen mit den anderen hinaus", "de") for i in range(30)]
        + [(200, None, "en"), (201, "", "de"), (202, "12 34 -- !!", None), (202, "12 34 -- !!", None),
           (None, "we went out with the others", None), (204, "und die anderen gingen hinaus " * 5000, None)])


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(*r, 1.0) for r in ROWS], "doc_id long, text string, lang string, score double")


def test_odd_rows(docs):
    model = language.learn(docs)
    got = docs.select("doc_id", language.language_of(docs["text"], model).alias("found")).collect()
    found = {r.doc_id: (r.found.lang, r.found.score) for r in got if r.doc_id is None or r.doc_id >= 200}
    assert len(got) == len(ROWS)
    assert found[200] == found[201] == found[202] == ("und", 0.0)
    assert found[None][0] == "en" and found[204][0] == "de"


def test_repeated_rows_and_clashing_columns_do_not_swell_the_sample(spark, monkeypatch):
    # Made-up table: one row 300 times, and columns named like those used on the way.
    rows = [(1, "the others went out", "en", 5, 7)] * 300 + [(i, f"das Wetter {i}", "de", 5, 7) for i in range(2, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, turn int, part int")
    seen = []
    monkeypatch.setattr(language, "fit", lambda languages, grams: seen.append(languages))
    language.learn(docs, sample=30)
    assert len(seen[0]) <= 30 and seen[0].count("en") == 1 and seen[0].count("de") > 10


def test_equals_kernel_ridge_regression_on_sets(spark):
    """With every text a landmark, the folded weights give what solving with the full kernel gives."""
    texts = [t for _, t, lang in ROWS if lang and t]
    languages = [lang for _, t, lang in ROWS if lang and t]
    held = [set(language.gram_codes(t).tolist()) for t in texts]
    alike = lambda a, b: len(a & b) / np.sqrt(len(a) * len(b))
    kernel = np.array([[alike(a, b) for b in held] for a in held])
    sign = np.array([1.0 if lang == "en" else -1.0 for lang in languages])
    ridge = 0.01
    duals = np.linalg.solve(kernel.T @ kernel + ridge * kernel + 1e-8 * np.eye(len(held)), kernel.T @ sign)
    model = language.fit(languages, [language.gram_codes(t) for t in texts], len(texts), ridge)
    new = pd.Series(["we went out on a good day", "wir gingen am Abend mit", "the Wetter was gut"])
    known = set().union(*held)
    for text, score, lang in zip(new, model.predict(new)["score"], model.predict(new)["lang"]):
        own = set(language.gram_codes(text).tolist()) & known
        value = sum(d * alike(own, h) for d, h in zip(duals, held))
        assert lang == ("en" if value > 0 else "de")
        assert abs(score - min((abs(value) + 1) / 2, 1)) < 1e-3


def test_only_texts_without_language_are_dropped(docs):
    kept = language.with_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r[0]) for r in ROWS if r[0] not in (200, 201, 202))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "..", None)], "doc_id long, text string, lang string")
    model = language.learn(docs)
    assert [r[0] for r in docs.select(language.language_of(docs["text"], model)["lang"]).collect()] == [None, "und"]
    assert [r.doc_id for r in language.with_known_language(docs).collect()] == [1]
    assert language.with_known_language(docs.limit(0)).collect() == []
