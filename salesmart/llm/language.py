"""Language identification with a string kernel.

Two texts are as alike as the character n-grams (one to four characters) that
occur in both, whatever their number. The kernel is approximated from landmark
texts (Nystroem), and a ridge regression per language separates it from the rest.
As the kernel is linear in the n-grams of the landmarks, the fitted regressions
fold into one weight per n-gram and language: a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus

UNKNOWN = "und"
SAMPLE_TEXTS = 1200  # labelled texts learned from at most, the same number of each language where it has them
LANDMARKS = 400
RIDGE = 1e-2
FOLDS = 5

_LONGEST_GRAM = 4
_CODE_BITS = 18
_TEXTS_AT_ONCE = 64
_PARTS = 64


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_codes(text: str | None) -> np.ndarray:
    """Hashed n-grams of the lower-cased text, repeats included; empty if it has no letter.

    Whatever stands between letters counts as one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint32)
    points = np.where(letter, points, np.uint32(32))[letter | np.concatenate(([True], letter[:-1]))]
    grams, out = points, []
    for length in range(1, _LONGEST_GRAM + 1):
        if length > 1:
            grams = grams[:-1] * np.uint32(1000003) + points[length - 1:]
        out.append(((grams ^ np.uint32(length)) * np.uint32(2654435769)) >> np.uint32(32 - _CODE_BITS))
    return np.concatenate(out)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    place: np.ndarray  # of each n-gram code among the landmarks' n-grams; their number where absent
    weights: np.ndarray  # n-gram x language

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """(lang, score) per text: the best language and its regression scaled to 0 to 1.

        Without any language learned, texts with letters get null.
        """
        best, scores = np.full(len(texts), len(self.languages)), np.zeros(len(texts))
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            grams = [gram_codes(t) for t in texts.iloc[at:at + _TEXTS_AT_ONCE]]
            present = np.zeros((len(grams), len(self.weights) + 1), np.float32)
            for row, codes in zip(present, grams):
                row[self.place[codes]] = 1
            present = present[:, :-1]
            values = present @ self.weights / np.sqrt(np.maximum(present.sum(axis=1), 1))[:, None]
            rows = np.flatnonzero([len(g) > 0 for g in grams])
            best[at + rows] = values[rows].argmax(axis=1) if self.languages else 1
            scores[at + rows] = np.clip((values[rows].max(axis=1, initial=-1) + 1) / 2, 0, 1)
        names = np.array([*self.languages, UNKNOWN, None], object)
        return pd.DataFrame({"lang": names[best], "score": scores})


def fit(languages: list[str], grams: list[np.ndarray], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """A model from texts given as arrays of n-gram codes, with the language of each.

    The first texts serve as landmarks, so they should come in mixed order.
    """
    names = sorted(set(languages))
    chosen = grams[:landmarks]
    known = np.unique(np.concatenate([np.empty(0, np.int64), *chosen]).astype(np.int64))
    place = np.full(1 << _CODE_BITS, len(known), np.int32)
    place[known] = np.arange(len(known))
    present = np.zeros((len(grams), len(known) + 1), np.float32)
    for row, codes in zip(present, grams):
        row[place[codes]] = 1
    present = present[:, :-1]
    present /= np.sqrt(np.maximum(present.sum(axis=1), 1))[:, None]
    to_landmarks = (present @ present[:len(chosen)].T).astype(float)
    target = np.array([[1.0 if own == name else -1.0 for name in names] for own in languages])
    target = target.reshape(len(grams), len(names))
    gram = to_landmarks.T @ to_landmarks + ridge * to_landmarks[:len(chosen)] + 1e-8 * np.eye(len(chosen))
    weights = present[:len(chosen)].T @ np.linalg.solve(gram, to_landmarks.T @ target)
    return LanguageModel(tuple(names), place, weights.astype(np.float32))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a row is kept from learning: the CRC-32 of its id leaves ``fold``. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def learn(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit a model to ``docs`` (doc_id, text, lang), from at most ``sample`` rows with a language.

    Rows are drawn by a hash of doc_id, in turn from each language. Of repeated ids
    one row is taken.
    """
    docs = docs.select("doc_id", "text", "lang")
    order = [F.xxhash64("doc_id"), "doc_id"]
    first = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    # A language may hold most rows, so it is first thinned out in many parts.
    drawn = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
             .withColumn("part", F.pmod(F.hash("doc_id"), F.lit(_PARTS)))
             .withColumn("turn", first("lang", "part")).where(F.col("turn") <= sample)
             .withColumn("turn", first("lang")).where(F.col("turn") <= sample)
             .orderBy("turn", "lang").limit(sample).groupBy(F.col("doc_id").alias("drawn")).agg(F.min("turn").alias("turn")))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.unique(gram_codes(t)).astype(np.int32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("turn"), batch.column("lang"), pa.array(codes, pa.list_(pa.int32()))],
                ["turn", "lang", "grams"])

    rows = (docs.where("lang is not null and text is not null").join(F.broadcast(drawn), F.col("doc_id") == F.col("drawn"))
            .groupBy("turn", "drawn").agg(F.min(F.struct("lang", "text")).alias("own")).select("turn", "own.*")
            .mapInArrow(grams, "turn int, lang string, grams array<int>").toPandas())
    rows = rows[rows["grams"].map(len) > 0].sort_values(["turn", "lang"], kind="stable")
    return fit(rows["lang"].tolist(), [np.asarray(g) for g in rows["grams"]])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of a text column; ``und`` and 0 for a null text or one without letters."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of the documents in ``folder``; one fold is kept from learning."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text", "lang")
    apart = held_out(F.col("doc_id"), FOLDS, 0)
    model = learn(docs.where(~apart))
    return (docs.select("doc_id", apart.alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang and others) without the rows whose text is in no language."""
    model = learn(docs)
    return docs.where(~language_of(F.col("text"), model)["lang"].eqNullSafe(UNKNOWN))
