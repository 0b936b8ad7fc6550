"""Quality rules: which texts read like prose, by a table of thresholds.

Every rule bounds the ratio of two counts of a text. The table is compiled into
one projection of DataFrame functions, so texts are neither moved nor handed to
Python, and each text is cut into words and lines once.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import bound, read_corpus

MIN_WORDS = 10
MAX_REPEATED = 20  # percent of the words
WINDOW_WORDS = 5


class Rule(NamedTuple):
    """``part / whole`` must lie between ``low`` and ``high``; a text without any ``whole`` keeps the rule."""
    part: str
    whole: str
    low: float
    high: float


RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    Rule("n_drawn_out", "n_words", 0.0, 0.1),
    Rule("n_capital_words", "n_words", 0.0, 0.5),
    Rule("n_lettered_words", "n_words", 0.7, 1.0),
    Rule("n_stop_words", "n_words", 0.02, 0.9),
    Rule("n_dup_lines", "n_lines", 0.0, 0.3),
    Rule("n_bullet_lines", "n_lines", 0.0, 0.9),
    Rule("n_cut_lines", "n_lines", 0.0, 0.3),
)

# Frequent short words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = tuple(
    "the of and to in a is that for it as was with on be at by this are from or an have not "
    "der die das und zu den von mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le et les des en un une du que est pour qui dans par plus pas au sur "
    "el los las del y se por con una para su al lo como "
    "il di che e per non sono della i o os da do em um uma het een van dat niet op te zijn".split())

_SPACES = r"[ \t-\r]+"
_SYMBOLS = r"[#*$%&|<>]"
_DRAWN_OUT = r"[!?]{2,}"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with_word(items: Column) -> Column:
    return F.filter(items, lambda item: item.rlike(r"[^ \t-\r]"))


def repeated_words(words: Column, length: int = WINDOW_WORDS) -> Column:
    """Number of words that stand in a window of ``length`` words found twice or more in the text.

    Equal windows are neighbours once the windows are sorted by hash. Their
    places, back in order, say how many words they cover together. Most texts
    repeat no window and are never sorted.
    """
    whole = F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda place, i: F.least(F.coalesce(F.get(places, i + 1) - place, F.lit(length)),
                                                         F.lit(length))), F.lit(0), lambda total, own: total + own)

    def repeated(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        return bound(ordered, lambda all_: bound(F.array_sort(F.transform(
            F.filter(all_, lambda own, i: F.coalesce(own["hash"] == F.get(all_, i - 1)["hash"], F.lit(False))
                     | F.coalesce(own["hash"] == F.get(all_, i + 1)["hash"], F.lit(False))),
            lambda own: own["at"])), covered))

    hashes = F.transform(whole, lambda word, at: F.xxhash64(word, *[F.get(words, at + i) for i in range(1, length)]))
    return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h)))


def text_counts(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """What the rules look at, as a struct of counts of the whole ``text``."""
    def share_of(items: Column, test) -> Column:
        return F.size(F.filter(items, test))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(*[value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.size(F.split(text, _SYMBOLS)) - 1,
            "n_drawn_out": F.size(F.split(text, _DRAWN_OUT)) - 1,
            "n_capital_words": share_of(words, lambda w: w.rlike(r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$")),
            "n_lettered_words": share_of(words, lambda w: w.rlike(r"\p{L}")),
            "n_stop_words": share_of(words, lambda w: F.lower(w).isin(*stop_words)),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": share_of(lines, lambda line: line.rlike(r"^\s*[-*•·‣◦]")),
            "n_cut_lines": share_of(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$")),
        }.items()])

    return bound(F.filter(F.split(text, _SPACES), lambda w: w != ""),
                 lambda words: bound(_with_word(F.split(text, "\n")), lambda lines: counts(words, lines)))


def _kept(counts: Column, rule: Rule) -> Column:
    ratio = counts[rule.part] / F.nullif(counts[rule.whole], F.lit(0))
    return F.coalesce(ratio.between(rule.low, rule.high), F.lit(True))


def rated(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, failed_rules).

    Texts fail outright with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED`` percent of them in repeated windows. Others are kept when
    they keep every rule; ``failed_rules`` names the counts whose rule is broken.
    Words are separated by ASCII white space only. A null text counts as an empty
    one, repeated rows are rated each, and other columns are dropped.
    """
    counts = docs.select("doc_id", text_counts(F.coalesce("text", F.lit(""))).alias("counts"))
    count = F.col("counts")
    failed = (count["n_words"] < MIN_WORDS) | (100 * count["n_repeat_words"] > MAX_REPEATED * count["n_words"])
    return counts.select(
        "doc_id", *[count[name].alias(name) for name in _COUNTS], failed.alias("base_failed"),
        (~failed & reduce(Column.__and__, [_kept(count, rule) for rule in rules], F.lit(True))).alias("kept"),
        F.array_compact(F.array(*[F.when(~_kept(count, rule), rule.part) for rule in rules])).alias("failed_rules"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of the documents in ``folder``."""
    return rated(read_corpus(spark, folder, "documents", "doc_id", "text"))
