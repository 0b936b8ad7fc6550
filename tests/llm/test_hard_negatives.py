"""Hard negatives: exact products, mergeable heaps, and the same rows as a brute-force search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 40), (77, 64, 131), (40, 3, 200), (5, 0, 7)])
def test_products_are_exact(shape, monkeypatch):
    monkeypatch.setattr(hn, "_LEAF", 4)
    r = np.random.default_rng(1)
    a, b = r.integers(-2**36, 2**36, shape[:2]), r.integers(-2**20, 2**20, shape[1:])
    assert (hn.multiply(a, b) == a.astype(object) @ b.astype(object)).all()


def test_heaps_merge_in_any_order():
    rnd = random.Random(2)
    # Made-up entries with many ties and repetitions; slot 3 stays empty.
    entries = [(rnd.randrange(3), rnd.randrange(-4, 4), rnd.randrange(30)) for _ in range(400)]
    want = [(s, score, i) for s in range(3)
            for score, i in sorted({(e[1], e[2]) for e in entries if e[0] == s}, key=lambda e: (-e[0], e[1]))[:5]]
    for _ in range(3):
        rnd.shuffle(entries)
        heaps = hn.Heaps(4, 5)
        for at in range(0, len(entries), 37):
            heaps.add(*np.array(entries[at:at + 37]).T)
        assert list(zip(*(x.tolist() for x in heaps.rows()))) == want


def brute_force(rows, is_anchor, kept=5):
    """Every pair compared in plain Python, over distinct usable rows."""
    usable = {}
    for vec_id, label, vector, _ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[(vec_id, label, tuple(vector))] = [math.floor(256 * x) for x in vector]
    out = []
    for (anchor, label, _), own in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, other)), i, other_label)
                        for (i, other_label, _), other in usable.items())
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:kept]:
            fit = [(-m, i) for m, i, other in scored if other != label and 80 * -minus <= 100 * -m <= 100 * -minus]
            out += [(anchor, positive, rank + 1, i, -minus, s) for rank, (s, i) in enumerate(fit[:kept])]
    return sorted(out)


@pytest.mark.parametrize("anchors_at_once", [7, 1000])
def test_equals_brute_force_on_odd_rows(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hn, "_ROW_TILE", 16)
    r = np.random.default_rng(3)
    centres = r.normal(size=(4, 9))
    rows = [(i, int(r.integers(4)), (centres[i % 4] + r.normal(size=9) / 3).tolist(), "x") for i in range(150)]
    rows += [(200 + i, 1, rows[8][2], "copy") for i in range(40)]  # equal vectors tie
    rows += rows[:20]  # repeated rows
    nan, inf = float("nan"), float("inf")
    rows += [(300, None, [1.0] * 9, ""), (301, 1, None, ""), (302, 1, [None] * 9, ""), (303, 1, [nan] * 9, ""),
             (305, 2, [inf] * 9, ""), (None, 1, [1.0] * 9, ""), (310, 1, [], ""), (315, 2, [2.0] * 4, ""),
             (316, 1, [2.0] * 12, ""), (320, 9, [0.5] * 9, "")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hn.hard_negatives(vectors, F.col("vec_id") % 5 == 0, anchors_at_once=anchors_at_once)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(want) > 100
    assert sorted(tuple(x) for x in got.collect()) == want


def test_without_anchors_or_rows(spark):
    some = spark.createDataFrame([(1, 1, [1.0], "")], SCHEMA)
    assert hn.hard_negatives(some, F.col("vec_id") == 2).collect() == []
    assert hn.hard_negatives(some, F.col("vec_id") == 1).collect() == []
    assert hn.hard_negatives(some.limit(0), F.lit(True)).collect() == []
