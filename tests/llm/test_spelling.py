"""Spelling variants: the tree search finds what comparing every pair of words finds."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import spelling

ALPHABET = "abcéß"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts, min_letters=6, min_count=5):
    """Every pair of words compared in plain Python."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = str.maketrans(upper, upper.lower())
    counts = Counter(run.translate(lower) for t in texts if t for run in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in counts.items() if c >= min_count and len(w) >= min_letters}
    near = {w: sorted((-n[v], v) for v in n if one_edit(w, v)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def found(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def made_up_words(rnd, size, count):
    return sorted({"".join(rnd.choices(ALPHABET, k=size)) for _ in range(count)})


@pytest.mark.parametrize("longer", [0, 1])
def test_near_words_equal_all_pairs(longer):
    rnd = random.Random(longer)
    words, others = made_up_words(rnd, 6, 900), made_up_words(rnd, 6 + longer, 1500)
    i, j = spelling.near_words(spelling.letters(words), spelling.letters(others))
    want = {(a, b) for a in words for b in others if one_edit(a, b)}
    assert len(i) == len(want) > 100
    assert {(words[a], others[b]) for a, b in zip(i.tolist(), j.tolist())} == want


@pytest.mark.parametrize("cell_words", [40, 100_000])
def test_equals_brute_force(spark, cell_words):
    rnd = random.Random(5)
    # Made-up words over few letters, some a hundred times as frequent as others.
    words = [w for size in (5, 6, 7, 8) for w in made_up_words(rnd, size, 150)]
    words += ["éclair", "Éclair", "eclair", "ECLAIRS"]
    texts = []
    for _ in range(60):
        some = rnd.choices(words, [10 ** (i % 3) for i in range(len(words))], k=300)
        texts.append(rnd.choice([" ", ", ", "1", "_", "ž", "\n"]).join(some))
    texts += ["chocolate " * 3000, "chocolat " * 400, "chocolte " * 50, "hocolte " * 6]
    texts += [None, "", "  ", "x" * 50_000, "\x00 ÷×÷×÷× \U0001f600"] + texts[:2]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = brute_force(texts)
    assert found(spelling.spelling_variants(docs.repartition(4), cell_words=cell_words)) == want
    roots = {w: r for w, _, r, *_ in want}
    assert roots["hocolte"] == "chocolate"  # by way of chocolte
    assert sum(w != r for w, r in roots.items()) > 10


def test_very_long_words(spark):
    # Made-up text: two long runs of letters that differ in the middle.
    a = "ab" * 20_000
    docs = spark.createDataFrame([(1, " ".join([a] * 25 + [a[:9999] + a[10_000:]] * 5))], "doc_id long, text string")
    assert sorted((r.n, r.n_near, r.root == a) for r in spelling.spelling_variants(docs).collect()) == [
        (5, 1, True), (25, 1, True)]


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words only")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_letter_counts_tell_words_apart():
    counts = spelling.letter_counts(spelling.letters(["abca", "zzéé"]))
    assert counts.sum(axis=1).tolist() == [4, 4] and counts[0, :3].tolist() == [2, 1, 1]
    assert np.abs(counts[0] - counts[1]).sum() == 8
