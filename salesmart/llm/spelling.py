"""Spelling variants: words one edit apart, each led to the far more frequent form it stands for.

A word becomes the counts of its letters. One edit changes those counts by two at
most: a replaced letter takes one away and adds one, an inserted one only adds. So
near words lie close together in a k-d tree over the counts. A range search passes
over every box that lacks more letters, or has more left over, than the edit
allows, and the letter order of what remains is compared. Words of equal length,
and of lengths one apart, are searched separately.

The top of the tree comes from a sample and deals the words to cells of bounded
size, one task each. The sample only places the cuts; every word is searched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import materialized

MIN_LETTERS = 6
MIN_COUNT = 5
TIMES_MORE = 5
CELL_WORDS = 16_384

_RUN = re.compile("[a-zÀ-ÿ]+")
_COUNTED_AT_ONCE = 500_000
_SAMPLE = 100_000  # words, about
_BOX_WORDS = 48
_PAIRS_AT_ONCE = 2_000_000
_LETTERS, _SHOWN = 32, 4


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of Latin letters stands in the whole texts, with A to Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                             ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                # Lower-casing bytes changes A to Z alone.
                seen.update(_RUN.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > _COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of character codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word; letters with accents share six places."""
    place = np.where(codes < 128, codes - 97, 26 + codes % 6).astype(np.int64)
    at = (np.arange(len(codes))[:, None] * _LETTERS + place).ravel()
    return np.bincount(at, minlength=len(codes) * _LETTERS).reshape(-1, _LETTERS).astype(np.int32)


def _reaches(counts: np.ndarray, low: np.ndarray, high: np.ndarray, longer: int) -> np.ndarray:
    """Whether one edit may lead from each word into the box between ``low`` and ``high``.

    The box holds words longer by ``longer`` (0 or 1). An edit adds one letter at
    most, and takes one away only where the length stays.
    """
    lacking = np.maximum(low - counts, 0).sum(axis=1)
    left_over = np.maximum(counts - high, 0).sum(axis=1)
    return (lacking <= 1) & (left_over <= 1 - longer)


def _cut(counts: np.ndarray) -> tuple[int, int]:
    """(letter, count): the cut of a box along the letter whose counts differ most."""
    letter = int(counts.std(axis=0).argmax())
    return letter, int(np.floor(counts[:, letter].mean()))


def _packed(counts: np.ndarray) -> np.ndarray:
    """Counts up to four as bits, so that the bits in which two words differ add up to their distance at least."""
    bits = np.arange(_SHOWN) < counts[:, :, None]
    return np.packbits(bits.reshape(len(counts), -1), axis=1).view(np.uint64)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the rows of ``b`` are those of ``a`` with exactly one letter replaced, or one inserted if longer."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    # The first difference from the front comes after the last one from the back.
    front, back = a != b[:, :size], a != b[:, 1:]
    first = np.where(front.any(axis=1), front.argmax(axis=1), size)
    last = np.where(back.any(axis=1), size - 1 - back[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_words(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``words``, in ``others``) of all pairs one edit apart.

    Both hold character codes, one length each; ``others`` has the same length or
    one more letter.
    """
    longer = others.shape[1] - words.shape[1]
    counts, box_counts = letter_counts(words), letter_counts(others)
    packed, box_packed = _packed(counts), _packed(box_counts)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    open_ = [(np.arange(len(words)), np.arange(len(others)))]
    while open_:
        own, box = open_.pop()
        if not len(own) or not len(box):
            continue
        low, high = box_counts[box].min(axis=0), box_counts[box].max(axis=0)
        own = own[_reaches(counts[own], low, high, longer)]
        if len(box) > _BOX_WORDS and (low < high).any():
            letter, count = _cut(box_counts[box])
            few = box_counts[box, letter] <= count
            open_ += [(own, box[few]), (own, box[~few])]
            continue
        step = max(_PAIRS_AT_ONCE // len(box), 1)
        for at in range(0, len(own), step):
            some = own[at:at + step]
            apart = np.bitwise_count(packed[some, None] ^ box_packed[box]).sum(axis=2)
            i, j = np.nonzero(apart <= 2 - longer)
            i, j = some[i], box[j]
            real = _one_edit(words[i], others[j])
            found.append((i[real], j[real]))
    return tuple(np.concatenate(side) for side in zip(*found))


class _Cells:
    """The top of one k-d tree: cuts that deal words of one length to cells."""

    def __init__(self, sample: np.ndarray, cell_words: float):
        self.cuts: list[tuple[int, int, int, int]] = []  # letter, count, cell or cut for few and for many
        self.cells = 0
        self.root = self._grow(letter_counts(sample), cell_words)

    def _grow(self, counts: np.ndarray, cell_words: float) -> int:
        """Number of a new cut, or ``-1 - cell``."""
        if len(counts) <= cell_words or (counts == counts[0]).all():
            self.cells += 1
            return -self.cells
        letter, count = _cut(counts)
        few = counts[:, letter] <= count
        at = len(self.cuts)
        self.cuts.append((letter, count, 0, 0))
        self.cuts[at] = (letter, count, self._grow(counts[few], cell_words), self._grow(counts[~few], cell_words))
        return at

    def deal(self, codes: np.ndarray, longer: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(cell, places of words): the cell each word lies in or, with ``longer``, all that one edit may reach."""
        counts = letter_counts(codes)
        endless = np.full(_LETTERS, np.iinfo(np.int32).max, np.int32)
        open_ = [(self.root, np.arange(len(codes)), np.zeros(_LETTERS, np.int32), endless)]
        while open_:
            at, own, low, high = open_.pop()
            if longer is not None:
                own = own[_reaches(counts[own], low, high, longer)]
            if at < 0:
                yield -1 - at, own
                continue
            letter, count, few, many = self.cuts[at]
            less, more = high.copy(), low.copy()
            less[letter], more[letter] = count, count + 1
            below = counts[own, letter] <= count
            open_ += [(few, own if longer is not None else own[below], low, less),
                      (many, own if longer is not None else own[~below], more, high)]


def _dealt(words: DataFrame, cell_words: int) -> DataFrame:
    """(size, cell, role, word, n): each word where it lies (role 0), and where near words may lie (role 1)."""
    total = words.count()
    drawn = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < _SAMPLE
    sample = [r[0] for r in words.where(drawn).select("word").collect()]
    by_size: dict[int, list[str]] = {}
    for word in sample:
        by_size.setdefault(len(word), []).append(word)
    share = cell_words * len(sample) / max(total, 1)
    cells = {size: _Cells(letters(own), share) for size, own in by_size.items()}
    one = _Cells(letters(["a"]), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("word").to_pylist()
            sizes = np.array([len(w) for w in own])
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                codes = letters([own[i] for i in at])
                for role, longer in ((0, None), (1, 0), (1, 1)):
                    into = size + (longer or 0)
                    for cell, places in cells.get(into, one).deal(codes, longer):
                        rows = batch.take(pa.array(at[places]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(places), value, np.int32)) for value in (into, cell, role)]
                            + rows.columns, ["size", "cell", "role", "word", "n"])

    # Cells cost time rather than bytes, so they are spread over more tasks than their size would ask for.
    tasks = 4 * sum(own.cells for own in cells.values()) + 1
    return (words.mapInArrow(run, "size int, cell int, role int, word string, n long")
            .repartition(tasks, "size", "cell"))


def _near_in_cell(rows: pa.Table) -> pa.Table:
    """(word, n_near, best): for each word in a cell's pairs its near words there and the most frequent of them."""
    rows = rows.sort_by("word")  # by code point
    word, n = np.array(rows.column("word").to_pylist(), object), rows.column("n").to_numpy()
    role = rows.column("role").to_numpy()
    size = int(rows.column("size")[0].as_py())
    inside, sizes = np.flatnonzero(role == 0), np.array([len(w) for w in word])
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for own_size in (size - 1, size):
        asking = np.flatnonzero((role == 1) & (sizes == own_size))
        if len(asking) and len(inside):
            i, j = near_words(letters(word[asking].tolist()), letters(word[inside].tolist()))
            a.append(asking[i])
            b.append(inside[j])
            if own_size < size:  # of two lengths only the shorter word asks
                a.append(inside[j])
                b.append(asking[i])
    a, b = np.concatenate(a), np.concatenate(b)
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1]))) if len(a) else np.empty(0, np.int64)
    return pa.table({"word": pa.array(word[a[first]], pa.string()),
                     "n_near": pa.array(np.diff(np.append(first, len(a))), pa.int64()),
                     "near": pa.array(word[b[first]], pa.string()), "near_n": pa.array(n[b[first]], pa.int64())})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): each word's last form, found by doubling the steps taken at once."""
    steps = materialized(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = steps.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        longer = materialized(steps.join(onward, F.col("root") == F.col("_at"), "left")
                              .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").alias("moved")),
                              "spelling-roots")
        steps = longer.select("word", "root")
        if longer.where("moved IS NOT NULL").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      times_more: int = TIMES_MORE, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of the whole texts of ``docs``.

    A word is a run of Latin letters, A to Z in lower case, with at least
    ``min_letters`` letters that occurs ``min_count`` times in all. Words are near
    if one inserted, deleted or replaced letter turns one into the other. The most
    frequent near word (of equals the first in code-point order) is a word's
    ``form`` if it occurs ``times_more`` times as often; otherwise the form is
    null. ``root`` is where forms lead in the end, the word itself if nowhere.

    Null and empty texts hold no words. Repeated rows count each time, and only
    the column ``text`` is read.
    """
    words = materialized(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)),
                         "spelling-words")
    near = (_dealt(words, cell_words).groupBy("size", "cell")
            .applyInArrow(_near_in_cell, "word string, n_near long, near string, near_n long"))
    best = near.groupBy(F.col("word").alias("_word")).agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    known = words.join(best, F.col("word") == F.col("_word"), "left")
    form_n = -F.col("best")["col1"]
    often = form_n >= times_more * F.col("n")
    known = materialized(known.select("word", F.when(often, F.col("best")["near"]).alias("form"), "n",
                                      F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                      F.when(often, form_n).alias("form_n")), "spelling-forms")
    roots = _roots(known.where("form IS NOT NULL")).withColumnRenamed("word", "_word")
    return known.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
