"""Hard negatives: for each anchor and positive, the closest rows of other labels that are still further away.

Anchors are taken in groups of a bounded size, and each group meets every row
where the row lies, so the vectors are never shuffled. Vectors are scaled to
whole numbers; a tile of anchors times rows is multiplied by Strassen's recursion
in 64-bit integers, so scores are exact. Each task keeps small heaps of its best
rows. Only the heaps travel, and merging them gives the same rows in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import materialized
from salesmart.storage import fresh_folder

SCALE = 256
KEPT = 5
MARGIN = 5  # a negative scores at most a fifth below the positive
ANCHORS_AT_ONCE = 32_768

_ANCHOR_TILE, _ROW_TILE = 1024, 2048
_LEAF = 32
_NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices with seven products in place of eight per halving.

    Odd sides are padded with zeros. Integers wrap around at 64 bits, so every
    entry that fits is exact whatever the sums on the way to it.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = (size // 2 for size in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c], out[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    out[r:, :c], out[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


class Heaps:
    """The ``size`` best (score, id) of each of many slots: highest score first, then lowest id, each pair once."""

    def __init__(self, slots: int, size: int):
        self.score = np.full((slots, size), _NONE)
        self.id = np.full((slots, size), np.iinfo(np.int64).max)
        self.held = np.zeros(slots, np.int64)

    def floor(self) -> np.ndarray:
        """The lowest score that can still enter each slot."""
        return self.score[:, -1]

    def add(self, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        if not len(slot):
            return
        size = self.score.shape[1]
        touched = np.unique(slot)
        own = np.arange(size) < self.held[touched, None]
        slot = np.concatenate((slot, np.repeat(touched, self.held[touched])))
        score = np.concatenate((score, self.score[touched][own]))
        row_id = np.concatenate((row_id, self.id[touched][own]))
        order = np.lexsort((row_id, ~score, slot))
        slot, score, row_id = slot[order], score[order], row_id[order]
        new = np.concatenate(([True], (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (row_id[1:] != row_id[:-1])))
        slot, score, row_id = slot[new], score[new], row_id[new]
        begin = np.searchsorted(slot, touched)
        place = np.arange(len(slot)) - np.repeat(begin, np.diff(np.append(begin, len(slot))))
        best = place < size
        self.score[slot[best], place[best]], self.id[slot[best], place[best]] = score[best], row_id[best]
        self.held[touched] = np.minimum(np.diff(np.append(begin, len(slot))), size)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(slot, score, id) of all entries."""
        slot, place = np.nonzero(np.arange(self.score.shape[1]) < self.held[:, None])
        return slot, self.score[slot, place], self.id[slot, place]


def _whole(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers; shorter ones end in zeros, longer ones are cut."""
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(len(sizes), width)
    out, here = np.zeros((len(sizes), width), np.int64), np.arange(max(width, sizes.max(initial=0)))
    owner, place = np.nonzero(here < sizes[:, None])
    inside = place < width
    out[owner[inside], place[inside]] = values[inside]
    return out


def _enter(heaps: Heaps, first: int, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, step: int, at: int) -> None:
    """Add the ``fits`` of a tile to the heaps of its anchors, leaving out what its own best rows shut out."""
    size = heaps.score.shape[1]
    # A repeated row takes one place in a heap, so it must not shut out others here.
    if fits.sum() > size * len(scores) and len(np.unique(ids)) == len(ids) > size:
        own = np.where(fits, scores, _NONE)
        fits &= own >= np.partition(own, -size, axis=1)[:, -size, None]
    anchor, row = np.nonzero(fits)
    heaps.add((first + anchor) * step + at, scores[anchor, row], ids[row])


def _search(rows: DataFrame, group: dict, scale: int, kept: int) -> DataFrame:
    """(slot, score, found): every task's heaps for one ``group`` of anchors.

    Without positives there is a slot per anchor for rows of its label. With them
    there is one per anchor and positive for rows of other labels in its window.
    """
    shared = rows.sparkSession.sparkContext.broadcast(group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        ids, labels, codes, positives = own["ids"], own["labels"], own["codes"], own.get("positives")
        windows = 0 if positives is None else positives.shape[1]
        heaps = Heaps(len(ids) * max(windows, 1), kept)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROW_TILE):
                part = batch.slice(at, _ROW_TILE)
                row_ids = part.column("vec_id").to_numpy()
                row_labels = part.column("label").to_numpy(zero_copy_only=False)
                row_codes = _whole(part.column("embedding"), codes.shape[1], scale).T
                for first in range(0, len(ids), _ANCHOR_TILE):
                    tile = slice(first, first + _ANCHOR_TILE)
                    scores = multiply(codes[tile], row_codes)
                    same = labels[tile, None] == row_labels
                    if positives is None:
                        fits = same & (ids[tile, None] != row_ids) & (scores >= heaps.floor()[tile, None])
                        _enter(heaps, first, scores, fits, row_ids, 1, 0)
                    for k in range(windows):
                        top, floor = positives[tile, k], heaps.floor()[k::windows][tile]
                        low = np.maximum(top - top // MARGIN, floor)  # 80 % of the positive, rounded up
                        fits = ~same & own["known"][tile, k, None] & (scores <= top[:, None]) & (scores >= low[:, None])
                        _enter(heaps, first, scores, fits, row_ids, windows, k)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, heaps.rows())), ["slot", "score", "found"])

    return rows.mapInArrow(run, "slot long, score long, found long")


def _merged(heaps: DataFrame, kept: int) -> DataFrame:
    """The best rows of each slot over all tasks, ranked from 1."""
    best = Window.partitionBy("slot").orderBy(F.desc("score"), "found")
    return heaps.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= kept).distinct()


def hard_negatives(vectors: DataFrame, anchors: Column, kept: int = KEPT, scale: int = SCALE,
                   anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` marks.

    ``vectors`` has (vec_id, label, embedding). Components become
    ``floor(scale * x)`` and scores are inner products. An anchor's positives are
    its ``kept`` best other rows of the same label. Each positive gets up to
    ``kept`` rows of other labels that score no higher, but at least 80 % as high.
    Ties go to the lower vec_id.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part; a shorter vector counts as ending in zeros. Repeated rows count
    once. Of anchors that share an id but differ, the one with the lowest label
    and vector is taken. Anchors without a positive, and positives without a
    negative, give no row. Scores must fit in 64 bits. Other columns are dropped.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    chosen = (rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own"))
              .select("vec_id", "own.*"))
    chosen = materialized(chosen, "anchors")
    groups = -(-chosen.count() // anchors_at_once)
    root = fresh_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{root}/group=-1")
    for number in range(groups):
        # One group of anchors at a time passes through the driver, on its way to every task.
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == number).orderBy("vec_id").toArrow()
        if not own.num_rows:
            continue
        embedding = own.column("embedding").combine_chunks()
        group = {"ids": own.column("vec_id").to_numpy(), "labels": own.column("label").to_numpy(),
                 "codes": _whole(embedding, int(embedding.value_lengths().to_numpy().max()), scale)}
        best = _merged(_search(rows, group, scale, kept), kept).toPandas()
        positives, positive_ids = np.zeros((2, len(group["ids"]), kept), np.int64)
        known = np.zeros(positives.shape, bool)
        at = best["slot"].to_numpy(), best["rank"].to_numpy() - 1
        positives[at], positive_ids[at], known[at] = best["score"], best["found"], True
        found = _merged(_search(rows, group | {"positives": positives, "known": known}, scale, kept), kept)
        slots = pa.table({"at": np.flatnonzero(known), "anchor_id": np.repeat(group["ids"], kept)[known.ravel()],
                          "positive_id": positive_ids[known], "positive_score": positives[known]})
        (found.join(spark.createDataFrame(slots), F.col("slot") == F.col("at"))
         .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{root}/group={number}"))
    return spark.read.parquet(root).drop("group")
