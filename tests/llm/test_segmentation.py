"""Sampled segmentations: exact probabilities, distinctness, seeding and decoding."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import sentencepiece

from salesmart.llm import segmentation
from salesmart.llm.pieces import piece_ranks, tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")


def all_ways(chunks):
    """Every segmentation with its probability, by enumeration."""
    library, ranks = sentencepiece.SentencePieceProcessor(model_file=MODEL), piece_ranks(MODEL)

    def ways(text):
        if not text:
            return [((), 0.0)]
        return [((library.piece_to_id(text[:k]), *rest), weight - math.log(ranks[text[:k]] + 2))
                for k in range(1, len(text) + 1) if text[:k] in ranks for rest, weight in ways(text[k:])]

    out = [((), 0.0)]
    for chunk in chunks:
        out = [(a + b, x + y) for a, x in out for b, y in ways("▁" + chunk)]
    total = np.logaddexp.reduce([w for _, w in out])
    return {a: math.exp(w - total) for a, w in out}


def test_samples_follow_the_distribution_without_replacement():
    p, n = all_ways(["the", "of"]), 20_000
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(7919)
    counts, seen, weighed = [Counter(), Counter(), Counter()], defaultdict(set), defaultdict(float)
    for doc, number, ids, log_p, log_inclusion in segmentation.sample_segmentations(["the of"] * n, seeds, MODEL, 3):
        way = tuple(ids.tolist())
        assert math.isclose(log_p, math.log(p[way]), abs_tol=1e-6)
        counts[number][way] += 1
        seen[doc].add(way)
        weighed[doc] += math.exp(log_p - log_inclusion)
    assert all(len(s) == 3 for s in seen.values())
    second = {x: sum(p[y] * p[x] / (1 - p[y]) for y in p if y != x) for x in p}
    for way in p:
        assert abs(counts[0][way] / n - p[way]) < 0.02 and abs(counts[1][way] / n - second[way]) < 0.02
    assert abs(np.mean(list(weighed.values())) - 1) < 0.02  # weighting by inclusion is unbiased


TEXTS = [None, "", " ", "a", "😀 漢字 \x1c ▁ é", "  two  spaces\n\tand lines ", "the " * 30_000, "a" * 2000,
         "a longer text that can be cut in very many ways, of which two are drawn"]


def test_every_way_decodes_to_the_text(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = segmentation.segmentations(docs, MODEL, with_text=True).collect()
    ways = defaultdict(list)
    for r in got:
        source = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.text == source.replace("▁", " ")
        assert r.log_probability <= 1e-6 and r.log_inclusion <= 1e-6
        ways[r.doc_id].append((r.sample, tuple(r.ids)))
    assert {k: len(v) for k, v in ways.items()} == {0: 1, 1: 1, 2: 2, 3: 4, 4: 2, 5: 2, 6: 2, 7: 2, 8: 2, None: 2}
    assert len(set(ways[3])) == 2  # equal rows get equal samples
    again = segmentation.segmentations(docs.where("doc_id = 8").repartition(3), MODEL).collect()
    assert sorted((r.sample, tuple(r.ids)) for r in again) == sorted(ways[8])


def test_documents_of_a_folder_are_decoded(spark, tmp_path):
    texts = {1: "a text that is cut and put together again", 2: "another one"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = segmentation.document_segmentations(spark, str(tmp_path)).collect()
    assert [(r.doc_id, r.text) for r in sorted(got)] == [(i, texts[i]) for i in (1, 1, 2, 2)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert segmentation.segmentations(docs, MODEL, with_text=True).collect() == []
