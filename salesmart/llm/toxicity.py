"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike signs (1d10t), spacing (i d i o t) and drawn-out
letters (idioooot). Every suspicious stretch of a text is read as a lattice of the
letters it may stand for and decoded by the Viterbi algorithm under a character
model counted over the whole corpus. The restored text is then scored by a
logistic regression on how often word beginnings and words occur in it, learned
from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.language import held_out
from salesmart.llm.tables import materialized, read_corpus

SAMPLE_TEXTS = 8000  # labelled texts learned from at most
FEATURES = 500
RIDGE = 30.0
THRESHOLD = 0.3
FOLDS, TEST_FOLD = 4, 2

# Signs and the letters they may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

_SIGNS = re.escape("".join(LOOKALIKES))
_DISGUISED = re.compile(rf"(?<![a-z{_SIGNS}])(?=[a-z]*[{_SIGNS}])[a-z{_SIGNS}]*[a-z](?:[a-z{_SIGNS}]*[a-z{_SIGNS}])?"
                        rf"(?![a-z])")
_SPACED = re.compile(rf"(?<![\w{_SIGNS}])[a-z{_SIGNS}](?:[ .*_-][a-z{_SIGNS}](?![\w])){{3,}}")
_DRAWN_OUT = re.compile(r"(?<![a-z])(?=[a-z]*?([a-z])\1\1)[a-z]+")
_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED, _REMEMBERED_LENGTH = 400_000, 60

_CLASSES = 32  # 0 between words, 1-26 for a-z, the rest for other letters
_SIGN_COST, _JOIN_COST, _DRAWN_COST = -1.5, -0.3, -0.5
_CODES = 1 << 20


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    ascii_letter = (points >= 97) & (points <= 122)
    return np.where(ascii_letter, points - 96, np.where(points >= 192, 27 + points % 5, 0))


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three characters follow each other in all of ``docs`` (text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CLASSES ** 3, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                c = _classes(text or "")
                np.add.at(counts, (c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["code", "n"])

    rows = docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(_CLASSES ** 3)
    counts[rows["code"].to_numpy(int)] = rows["n"]
    return counts.reshape(_CLASSES, _CLASSES, _CLASSES)


@dataclass
class Restorer:
    """Decodes disguised stretches; ``log_p[a, b, c]`` is the log probability of c after a and b."""

    log_p: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Restorer:
        short = counts.sum(axis=0) + 0.1  # of two characters, for backing off
        short = short / short.sum(axis=1, keepdims=True)
        long = counts + 5 * short[None]
        return cls(np.log(long / long.sum(axis=2, keepdims=True)))

    def _read(self, shown: list[tuple[list[str], float]]) -> tuple[float, str]:
        """Most probable reading of a row of (candidate strings, cost of a look-alike)."""
        best = {(0, 0): (0.0, None)}  # last two characters -> score and text, a chain from its end
        for choices, cost in [*shown, ([" "], 0.0)]:
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, text) in best.items():
                for letters in choices:
                    x, y, value = a, b, score + cost
                    if letters[0] == " ":  # not joined to the letter before
                        value -= _JOIN_COST
                    for c in letters:
                        z = ord(c) - 96 if "a" <= c <= "z" else 0
                        value += self.log_p[x, y, z]
                        x, y = y, z
                    if (x, y) not in after or value > after[x, y][0]:
                        after[x, y] = (value, (text, letters))
            best = after
        score, text = max(best.values(), key=lambda found: found[0])
        parts = []
        while text:
            text, letters = text
            parts.append(letters)
        return score, "".join(reversed(parts)).rstrip()

    def _decoded(self, shown: str) -> str:
        letters = re.sub(r"[ .*_-]", "", shown)
        spaced = len(letters) < len(shown)
        lattice = []
        for run in re.finditer(r"(.)\1*", letters):
            one, size = list(LOOKALIKES.get(run[1], run[1])), len(run[0])
            cost = _SIGN_COST if run[1] in LOOKALIKES else 0.0
            if size > 2:
                one, cost, size = [c * k for c in one for k in (1, 2)], cost + _DRAWN_COST, 1
            if spaced:
                cost += _JOIN_COST * len(run[0]) / size
            for _ in range(size):  # between spaced letters a new word may begin
                lattice.append((one + [f" {c}" for c in one] if spaced and lattice else one, cost))
        score, text = self._read(lattice)
        if spaced:  # spaced letters may be just that
            apart = sum(self._read([(list(LOOKALIKES.get(c, c)), 0.0)])[0] for c in letters)
            if apart + _JOIN_COST * len(letters) > score:  # each reading ends with a blank
                return shown
        return text

    def word(self, shown: str) -> str:
        """What a disguised stretch most probably stands for, spaced letters as several words; itself if it hides none."""
        if len(shown) > _REMEMBERED_LENGTH:
            return self._decoded(shown)
        if shown not in self.known:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            self.known[shown] = self._decoded(shown)
        return self.known[shown]

    def restore(self, text: str) -> str:
        """The lower-cased text with its disguised words in plain spelling."""
        text = text.lower()
        for pattern in (_SPACED, _DISGUISED, _DRAWN_OUT):
            text = pattern.sub(lambda m: self.word(m[0]), text)
        return text


def _codes_of(word: str) -> list[int]:
    """Hashed features of a word: its beginnings of three to five letters and itself."""
    grams = {f" {word} "[:size] for size in (4, 5, 6)} | {f" {word} "}
    return [zlib.crc32(g.encode("utf-8", "surrogatepass")) % _CODES for g in grams]


@dataclass
class ToxicityModel:
    restorer: Restorer
    weights: dict[int, float]
    bias: float
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        words = _WORD.findall(self.restorer.restore(text or ""))
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        counts: Counter[int] = Counter()
        for word, n in Counter(words).items():
            codes = self.known.get(word)
            if codes is None:
                codes = self.known[word] = tuple(c for c in _codes_of(word) if c in self.weights)
            for code in codes:
                counts[code] += n
        value = self.bias + sum(self.weights[c] * math.sqrt(n / len(words)) for c, n in counts.items())
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, value))))


def _rates(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    counts: Counter[int] = Counter()
    for word, n in Counter(words).items():
        for code in _codes_of(word):
            counts[code] += n
    return (np.fromiter(counts, np.int32, len(counts)),
            np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)) / max(1, len(words))))


def _telling_codes(features: DataFrame, texts: int, share: float) -> np.ndarray:
    """The features that tell toxic texts from others best (chi-squared), ascending."""
    seen = (features.select("toxic", F.explode("codes").alias("code")).groupBy("code")
            .agg(F.count("*").alias("seen"), F.sum("toxic").alias("bad")).where("seen >= 3"))
    tells = F.pow(F.col("bad") - F.col("seen") * share, 2) / (F.col("seen") * (1 - F.col("seen") / (texts + 1)))
    return np.sort([r.code for r in seen.orderBy(tells.desc(), "code").limit(FEATURES).collect()]).astype(np.int64)


def _fit(features: DataFrame) -> tuple[dict[int, float], float]:
    """Logistic regression on (doc_id, toxic, codes, rates); only the chosen features reach the driver."""
    texts, toxic = features.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 0.5) / (texts + 1)
    bias = math.log(share / (1 - share))
    chosen = _telling_codes(features, texts, share) if 0 < toxic < texts else np.empty(0, np.int64)
    if not len(chosen):
        return {}, bias

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(chosen)), np.float32)
            for row, codes, rates in zip(rows, batch.column("codes"), batch.column("rates")):
                codes, rates = (np.asarray(x.values) for x in (codes, rates))
                at = np.minimum(np.searchsorted(chosen, codes), len(chosen) - 1)
                hit = chosen[at] == codes
                row[at[hit]] = rates[hit]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(list(rows))],
                                             ["doc_id", "toxic", "rates"])

    rows = features.mapInArrow(dense, "doc_id string, toxic int, rates array<float>").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"], kind="stable")
    x, toxic = np.stack(rows["rates"]).astype(float), rows["toxic"].to_numpy(float)
    spread = x.std(axis=0) + 1e-6
    x = np.hstack((x / spread, np.ones((len(x), 1))))
    ridge = np.append(np.full(len(chosen), RIDGE), 0.0)
    w = np.append(np.zeros(len(chosen)), bias)
    for _ in range(15):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-4)[:, None]).T @ x + np.diag(ridge + 1e-6)
        w -= np.linalg.solve(curve, x.T @ (p - toxic) + ridge * w)
    return dict(zip(chosen.tolist(), (w[:-1] / spread).tolist())), float(w[-1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit to ``docs`` (doc_id, text) and at most ``sample`` of ``labels`` (doc_id, toxic), drawn by a hash of the id.

    The character model counts all of ``docs``. Of repeated ids one row is learned from.
    """
    restorer = Restorer.from_counts(character_counts(docs))
    shared = docs.sparkSession.sparkContext.broadcast(restorer)
    drawn = (labels.where("toxic is not null and doc_id is not null")
             .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int"))
             .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_rates(_WORD.findall(shared.value.restore(t or ""))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("toxic"),
                 pa.array([f[0] for f in found], pa.list_(pa.int32())),
                 pa.array([f[1] for f in found], pa.list_(pa.float32()))], ["doc_id", "toxic", "codes", "rates"])

    features = materialized(
        docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled"))
        .groupBy("doc_id").agg(F.min(F.struct("text", "toxic")).alias("own")).select("doc_id", "own.toxic", "own.text")
        .mapInArrow(run, "doc_id string, toxic int, codes array<int>, rates array<float>"), "toxicity-features")
    return ToxicityModel(restorer, *_fit(features))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get that of a text without telling words."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score)

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of the documents in ``folder``; one fold of labels is kept from learning."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    labels = read_corpus(spark, folder, "labels", "doc_id", "toxic")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"), FOLDS, TEST_FOLD)))
    return (docs.select("doc_id", held_out(F.col("doc_id"), FOLDS, TEST_FOLD).alias("held_out"),
                        toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
