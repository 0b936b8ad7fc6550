"""SimHash groups against direct definitions over small rows."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import simhash
from salesmart.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)})
             .translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


TEXTS = [None, "", " \t\n", "One", "one two", "One two  three", "ÉCOLE École école", "a a a a a a a",
         "x\x1cy z q", "the quick brown fox\njumps over the lazy dog again and again", "é" * 5000 + " end of text",
         "word " * 40_000]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(60):  # clouds of close fingerprints, some dense, around random centres
        centre = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            bits = centre
            for b in rng.sample(range(64), rng.randint(0, 5)):
                bits ^= 1 << b
            values.add(bits)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"))
    near = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 3
    pairs = [tuple(r) for r in links.collect()]
    assert pairs and all(near(a, b) and a != b for a, b in pairs)
    got = plain_components(signed, lambda a, b: False)
    got.update({r.node: r.component for r in connected_components(links).collect()})
    assert got == plain_components(signed, near)


def test_documents_are_grouped_with_odd_rows(spark):
    base = [f"w{i}" for i in range(400)]
    near = base[:200] + ["changed"] + base[201:]
    rows = [(9, " ".join(base), "x"), (4, " ".join(near), "x"), (7, " ".join(base), None), (7, " ".join(base), None),
            (3, None, "x"), (2, "", "x"), (1, "some other text", "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0))
    hexed = lambda words: f"{plain_fingerprint(' '.join(words)):016x}"
    assert bin(int(hexed(base), 16) ^ int(hexed(near), 16)).count("1") <= 3  # so 4 and 7 belong together
    zero = "0" * 16
    assert got == [(1, f"{plain_fingerprint('some other text'):016x}", 1), (2, zero, 2), (3, zero, 2),
                   (4, hexed(near), 4), (7, hexed(base), 4), (7, hexed(base), 4), (9, hexed(base), 4), (None, zero, 2)]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 2, 4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(1, 300)]
    hub = [(1000, i) for i in range(1001, 1400)] + [(1399, 999), (None, 5), (5000, 5000)]
    links = spark.createDataFrame(chain + hub, "a long, b long")
    got = connected_components(links).groupBy("component").agg(F.count("*"), F.countDistinct("node")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 300, 300), (999, 401, 401)]
