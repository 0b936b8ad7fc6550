"""Quality rules: counts as in plain Python, and verdicts on prose and on junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmart.llm import quality_rules

SCHEMA = "doc_id long, text string, n_words string, counts int"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {at for i, w in enumerate(windows) if often[w] > 1 for at in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    rnd = random.Random(1)
    # Made-up texts over few words, so that windows and lines repeat and overlap.
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "a a a a a a", "    x\u0085y", "😀 é\x1c b", "||| ## <>"]
    for _ in range(300):
        words = rnd.choices(["a", "b", "c#", "dé", "\n", "\r\n", "\t", "\n\n", "😀"], k=rnd.randrange(1, 60))
        texts.append(rnd.choice(["", " "]).join(words))
    texts += ["same line of words\n" * 5000, " ".join(map(str, range(50_000))), texts[5]]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = quality_rules.rated(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_counts(texts[r.doc_id])
        assert tuple(r[1:6]) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
        assert r.kept == (not r.base_failed and not r.failed_rules)


PROSE = ("The harbour was quiet in the early morning, and the boats lay still on the water. A woman with a red "
         "scarf walked along the wall and looked for her brother, who had been out at sea since the evening.")

# Made-up texts, each spoilt in one way.
SPOILT = {
    "n_symbols": re.sub(r"(\w+)", r"\1##", PROSE), "n_drawn_out": PROSE.replace(" ", "!!! "),
    "n_capital_words": PROSE.upper(), "n_lettered_words": " 12 7,5 ".join(PROSE.split()),
    "n_stop_words": "blue green yellow violet orange purple silver golden crimson indigo scarlet amber",
    "word_chars": "the of a " + " ".join("pneumonoultramicroscopic" + c * 9 for c in "abcdefghijkl"),
    "n_dup_lines": "\n".join([PROSE, "and the end", "and the end", "and the end", "of it"]),
    "n_bullet_lines": "\n".join(f"- {part}" for part in PROSE.split(",")),
    "n_cut_lines": "\n".join(f"{part}..." for part in PROSE.split(","))}


def test_each_rule_finds_its_junk(spark):
    docs = spark.createDataFrame([(0, PROSE)] + [(i + 1, t) for i, t in enumerate(SPOILT.values())],
                                 "doc_id long, text string")
    rows = sorted(quality_rules.rated(docs).collect())
    assert rows[0].kept and rows[0].failed_rules == []
    for row, name in zip(rows[1:], SPOILT):
        assert name in row.failed_rules and not row.kept, name
    assert {rule.part for rule in quality_rules.RULES} == set(SPOILT)


def test_runs_without_python_or_shuffle(spark, capsys):
    docs = spark.createDataFrame([(0, PROSE)], "doc_id long, text string")
    quality_rules.rated(docs).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(step in plan for step in ("EvalPython", "MapInArrow", "MapInPandas", "Exchange"))


def test_empty_table(spark):
    assert quality_rules.rated(spark.createDataFrame([], "doc_id long, text string")).collect() == []
