"""Embedding links against all pairs compared in double precision."""

from __future__ import annotations

import math

import numpy as np

from salesmart.llm import vector_duplicates


def brute_force(rows, bar=0.9):
    ids = [r[0] for r in rows]
    sound = [r[1] is not None and len(r[1]) > 0 and all(x is not None and math.isfinite(x) for x in r[1])
             and any(r[1]) for r in rows]
    units = [np.float32(r[1]).astype(float) / np.linalg.norm(np.float32(r[1]).astype(float)) if ok else None
             for r, ok in zip(rows, sound)]
    links = {i: [] for i in range(len(rows))}
    for width in {len(u) for u in units if u is not None}:
        own = np.array([i for i, u in enumerate(units) if u is not None and len(u) == width])
        for i, near in zip(own, np.stack([units[i] for i in own]) @ np.stack([units[i] for i in own]).T >= bar):
            links[int(i)] = [int(j) for j in own[near] if j != i]
    least = {}
    for i in range(len(rows)):
        if i not in least:
            seen, todo = {i}, [i]
            while todo:
                todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
            least.update(dict.fromkeys(seen, min(ids[j] for j in seen)))
    out = [(ids[i], len(links[i]), least[i], ids[i] == least[i]) for i in range(len(rows))]
    return sorted(out)


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for size in [1] * 300 + [2] * 60 + [40, 1500]:  # groups of near vectors, one larger than a block
        centre = rng.standard_normal(16)
        for _ in range(size):
            rows.append((len(rows) * 7 % 10007, (centre + rng.standard_normal(16) * rng.choice([0.05, 0.2])).tolist()))
    rows += [(20000 + i, rows[5][1]) for i in range(50)]  # exact copies
    rows += [(30000, None), (30001, []), (30002, [0.0] * 16), (30003, [float("nan")] + [1.0] * 15),
             (30004, [None] + [1.0] * 15), (30005, [float("inf")] * 16), (30006, [1.0, 2.0]), (30007, [2.0, 4.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, node int")
    got = sorted(map(tuple, vector_duplicates.near_vectors(vectors).collect()))
    want = brute_force(rows)
    wrong = [(g, w) for g, w in zip(got, want) if g != w]
    assert len(got) == len(want) and len(wrong) <= 0.01 * len(want), wrong[:5]


def test_near_pairs_meet_in_a_dense_cloud():
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    around = lambda centre, cosine, n: unit(cosine * centre + math.sqrt(1 - cosine ** 2) * unit(rng.standard_normal((n, 64))))
    cloud = around(unit(rng.standard_normal(64)), math.sqrt(0.7), 10_000)  # cosines near 0.7, not linked
    pairs = around(cloud[:1000], 0.9, 1000)
    rows = np.concatenate((cloud, pairs, unit(rng.standard_normal((20_000, 64)))))
    met = np.zeros(1000, bool)
    for turn in range(vector_duplicates.passes_needed(rng.permutation(rows)[:8000], len(rows))):
        place = np.argsort(np.argsort(vector_duplicates.bit_chains(rows, turn), kind="stable"))
        met |= np.abs(place[:1000] - place[10_000:11_000]) <= vector_duplicates.WINDOW
    assert met.mean() >= 0.98


def test_rows_without_id_and_empty_table(spark):
    kind = "vec_id long, embedding array<float>"
    got = vector_duplicates.near_vectors(spark.createDataFrame([(None, [1.0]), (3, [1.0]), (3, [1.0])], kind)).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 1, 3, True), (3, 1, 3, True), (None, 0, None, None)]
    assert vector_duplicates.near_vectors(spark.createDataFrame([], kind)).collect() == []
