"""Benchmark items planted in documents, whole, reworded by parameter, or only alike."""

from __future__ import annotations

import random

from salesmart.llm import decontamination

ITEMS = [
    (1, "A train leaves Boston at 9 with 120 passengers and Alice counts 35 km of track, then Alice rests at 9."),
    (2, "Der schnelle braune Fuchs springt über den faulen Hund und läuft danach weit in den Wald hinein."),
    (3, "What is the capital of France"),
    (4, None), (5, ""), (6, "Too short"), (1, "A train leaves Boston at 9 with 120 passengers and Alice counts 35 km "
                                              "of track, then Alice rests at 9."),
]
FILL = "some words that stand around a passage and say nothing of note, as texts so often do. "


def found(spark, docs, items=ITEMS):
    rows = decontamination.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    return {(r.doc_id, r.item_id) for r in rows}


def test_planted_items_are_found_and_clean_texts_left_alone(spark):
    train = ITEMS[0][1]
    docs = [
        (1, FILL + train + " " + FILL),
        (2, FILL + ITEMS[1][1].upper() + FILL),
        (3, " ".join(w + "%%%" for w in (FILL + ITEMS[1][1]).split())),
        (4, FILL + "in short, what is the capital of france? " + FILL),
        (5, train.replace("120", "7").replace("35", "1,200").replace("Alice", "Robert").replace("at 9", "at 4")),
        (6, train.replace("Alice rests at 9", "Mary rests at 6").replace("120", "9")),  # slots contradict each other
        (7, FILL * 50), (8, None), (9, ""), (10, "What is the capital of a country"),
        (11, (ITEMS[1][1] + " ") * 300), (None, FILL + train),
    ]
    got = found(spark, [(i, t, "x") for i, t in docs])
    assert got == {(1, 1), (2, 2), (3, 2), (4, 3), (5, 1), (11, 2), (None, 1)}


def test_changed_values_do_not_hide_a_copy(spark):
    apples = "Tom buys 3 apples and 5 pears at the market and eats two of them"
    long = ("On Monday 12 boats leave the harbour before the storm and no one sees them again until the next week, "
            "when 12 boats and 12 crews come back to the harbour with a good catch of fish for the whole town.")
    docs = [(1, apples.replace("3", "4").replace("5", "4"), "x"),  # two values became one
            (2, long.replace("12 crews", "11 crews"), "x")]  # one of three equal numbers changed
    assert found(spark, docs, [(1, apples), (2, long)]) == {(1, 1), (2, 2)}


def test_lists_of_numbers_leak_only_word_for_word(spark):
    rnd = random.Random(1)
    # Made-up price lists. Every window of numbers has the same template.
    numbers = [" ".join(str(rnd.randrange(1000)) for _ in range(300)) for _ in range(3)]
    items = [(1, numbers[0]), (2, "3 8 15 24 35 48 63 80"), (3, "0 " * 200)]
    docs = [(1, numbers[1], "x"), (2, FILL + numbers[0] + FILL, "x"), (3, "sizes 2 7 14 23 34 47 62 79 99 in stock", "x"),
            (4, "the series 3 8 15 24 35 48 63 80 goes on", "x"), (5, "0 " * 3000, "x"), (6, numbers[2] + " Anna Berta Carla", "x")]
    assert found(spark, docs, items) == {(2, 1), (4, 2), (5, 3)}


def plain_matches(docs, items):
    """Items with 40 % of their different windows in a document, for texts without numbers and names."""
    out = set()
    for doc_id, text, _ in docs:
        words = text.split()
        for item_id, item in items:
            own = item.split()
            n = min(len(own), 6)
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)}
            held = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
            if windows and len(windows & held) >= 0.4 * len(windows):
                out.add((doc_id, item_id))
    return out


def test_equals_brute_force_on_plain_words(spark):
    rnd = random.Random(2)
    word = lambda: rnd.choice("abcdefgh") * 2
    # Made-up items of any length, and documents that hold parts of them.
    items = [(i, " ".join(word() for _ in range(rnd.choice([1, 2, 3, 4, 5, 6, 9, 30])))) for i in range(60)]
    docs = []
    for i in range(150):
        own = rnd.choice(items)[1].split()
        at = rnd.randrange(len(own))
        docs.append((i, " ".join([word() for _ in range(rnd.randrange(4))] + own[at:at + rnd.randrange(1, 31)] + [word()]), "x"))
    want = plain_matches(docs, items)
    assert found(spark, docs, items) == want and len(want) > 100


def test_everyday_phrases_do_not_drop_a_document(spark):
    docs = spark.createDataFrame([(1, "in short, it is too short"), (2, ITEMS[1][1])], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect()} == {(1, 6), (2, 2)}
    assert [r.doc_id for r in decontamination.without_benchmark(docs, items).collect()] == [1]


def test_filter_keeps_columns_rows_and_rows_without_id(spark):
    rows = [(1, ITEMS[1][1], "a"), (2, FILL, "b"), (2, FILL, "b"), (None, FILL, None), (3, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, share string")
    kept = decontamination.without_benchmark(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[1:]))


def test_empty_tables(spark):
    assert found(spark, []) == set()
    assert found(spark, [(1, FILL, "x")], []) == set()
