"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a chain of random bits, one per random
hyperplane, and the vectors are ordered by their chains. Vectors at a small angle
share most bits and often stand close together, so only a bounded window of
neighbours is compared. The pairs verified in all passes are united. The number of
passes follows from the wanted recall and from how often near vectors meet where a
sample stands densest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.tables import materialized, read_corpus
from salesmart.operators.positions import with_positions

MIN_COSINE = 0.9
RECALL = 0.99  # wanted for a pair just at the threshold
WINDOW = 256
BLOCK = 512

_BITS = 48
_COUNT_BLOCK = 1024
_SAMPLE, _TRIALS, _DENSEST = 8000, 64, 0.05


def _unit(vectors: pd.Series | pa.Array) -> np.ndarray:
    rows = np.stack([np.asarray(v, float) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bit_chains(unit: np.ndarray, turn: int) -> np.ndarray:
    """The random bits of each unit vector in one pass, as a number."""
    planes = np.random.default_rng((unit.shape[1], turn)).standard_normal((unit.shape[1], _BITS))
    return (unit @ planes > 0) @ (1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64))


def passes_needed(unit: np.ndarray, vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> int:
    """Passes after which a pair at ``min_cosine`` has met in a window with probability ``recall``.

    ``unit`` is a sample of ``vectors`` unit vectors. Each gets a partner at just
    ``min_cosine``. Half of the trial passes show which vectors meet theirs least,
    the other half how often those do. Linked vectors count once, as any of them
    may make the connection.
    """
    if vectors <= WINDOW or len(unit) < 2:
        return 1
    window = WINDOW * len(unit) / vectors  # in places of the sample
    linked = [(np.tril(unit[i:i + BLOCK] @ unit.T, i - 1) >= min_cosine).any(axis=1) for i in range(0, len(unit), BLOCK)]
    unit = unit[~np.concatenate(linked)]
    aside = np.random.default_rng(0).standard_normal(unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    partners = min_cosine * unit + math.sqrt(1 - min_cosine ** 2) * aside
    apart = np.empty((_TRIALS, len(unit)), np.int64)
    for turn in range(_TRIALS):
        own = bit_chains(unit, turn)
        order = np.sort(own)
        apart[turn] = np.abs(np.searchsorted(order, bit_chains(partners, turn)) - np.searchsorted(order, own))
    seen = max(window, 16.0)
    rare = np.argsort((apart[::2] <= seen).mean(axis=0), kind="stable")[:max(1, int(_DENSEST * len(unit)))]
    meet, wide = ((apart[1::2, rare] <= w).mean() + 1e-6 for w in (seen, 4 * seen))
    # Windows too small for the sample follow the power law of larger ones.
    meet *= (window / seen) ** (math.log(wide / meet) / math.log(4))
    # Evenly spread vectors meet if they agree on the bits that leave about a window; in any order some meet by chance.
    even = (1 - math.acos(min_cosine) / math.pi) ** (math.log2(vectors / WINDOW) + 1)
    meet = max(min(meet, even), WINDOW / vectors)
    return 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _passes(classes: DataFrame, min_cosine: float, recall: float) -> int:
    """Passes for ``classes`` (node, embedding), by a sample of each length of vectors."""
    vectors = classes.count()
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(_SAMPLE).select("embedding").toPandas()["embedding"]
    return max([passes_needed(_unit(own), vectors * len(own) // len(sample), min_cosine, recall)
                for _, own in sample.groupby(sample.map(len))], default=1)


def _with_chains(classes: DataFrame, passes: int) -> DataFrame:
    """(node, width, turn, chain): one random bit chain per vector and pass."""
    @F.pandas_udf("array<long>")
    def chains(vectors: pd.Series) -> pd.Series:
        out = [None] * len(vectors)
        widths = vectors.map(len).to_numpy()
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            unit = _unit(vectors.iloc[at])
            for row, values in zip(at, np.stack([bit_chains(unit, turn) for turn in range(passes)], axis=1)):
                out[row] = values
        return pd.Series(out)

    return classes.select("node", F.size("embedding").alias("width"),
                          F.posexplode(chains("embedding")).alias("turn", "chain"))


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of equal ``key`` together, from batches sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if rest and len(keys) and rest[0].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        at = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*rest, batch.slice(at, cut - at)])
            rest, at = [], cut
        if len(keys):
            rest.append(batch.slice(at))
    if rest:
        yield pa.Table.from_batches(rest)


def _spanning_pairs(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the matrix ``near`` connects, one less than each group has members."""
    np.fill_diagonal(near, False)
    left, a, b = near.any(axis=1), [], []
    while left.any():
        first = int(left.argmax())
        left[first], frontier = False, [first]
        while frontier:
            at = frontier.pop()
            hit = np.flatnonzero(near[at] & left)
            left[hit] = False
            a += [at] * len(hit)
            b += hit.tolist()
            frontier += hit.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def vector_links(classes: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """(a, b): verified pairs of ``classes`` (node, embedding) that keep the connections found in all passes."""
    chains = _with_chains(classes, _passes(classes, min_cosine, recall))
    placed = with_positions(chains, [F.col("turn"), F.col("width"), F.col("chain"), F.col("node")])
    at = F.col("_position") - 1
    block = F.floor(at / BLOCK)
    # The end of each block is compared with the next block too, so every vector meets a whole window after it.
    blocks = F.when(at % BLOCK >= BLOCK - WINDOW, F.array(block, block + 1)).otherwise(F.array(block))
    dealt = (placed.select(F.col("node").alias("member"), "turn", "width", F.explode(blocks).alias("block"))
             .join(classes, F.col("member") == F.col("node")).select("block", "turn", "width", "node", "embedding"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "block"):
            kinds = rows.column("turn").to_numpy().astype(np.int64) * (1 << 32) + rows.column("width").to_numpy()
            nodes = rows.column("node").to_numpy()
            for kind in np.unique(kinds):
                own = np.flatnonzero(kinds == kind)
                unit = _unit(rows.column("embedding").take(pa.array(own)).to_numpy())
                a, b = _spanning_pairs(unit @ unit.T >= min_cosine)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[own[a]]), pa.array(nodes[own[b]])], ["a", "b"])

    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long")


def _link_counts(members: DataFrame, min_cosine: float) -> DataFrame:
    """(node, links): rows near each vector within its component, counted block against block.

    ``members`` has (node, component, embedding, copies). A large component is
    dealt to many blocks; only counts leave a task, never pairs.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / _COUNT_BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (members.join(sizes.withColumnRenamed("component", "_of"), F.col("component") == F.col("_of"))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                     "component", "own", "node", "embedding", "copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "key"):
            nodes, copies, component, own, width = (
                rows.column(c).to_numpy() for c in ("node", "copies", "component", "own", "width"))
            for kind in np.unique(np.stack((component, width), axis=1), axis=0):
                at = np.flatnonzero((component == kind[0]) & (width == kind[1]))
                unit = _unit(rows.column("embedding").take(pa.array(at)).to_numpy())
                sides = np.unique(own[at])
                one, two = own[at] == sides[0], own[at] == sides[-1]
                near = (unit[one] @ unit[two].T >= min_cosine)
                if len(sides) == 1:
                    np.fill_diagonal(near, False)
                found = [(nodes[at[one]], near @ copies[at[two]])]
                if len(sides) == 2:
                    found.append((nodes[at[two]], near.T @ copies[at[one]]))
                for node, links in found:
                    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links.astype(np.int64))],
                                                     ["node", "links"])

    return (dealt.withColumn("width", F.size("embedding")).repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows at a cosine of at least ``min_cosine``,
    ``component_id`` is the smallest vec_id that links lead to and ``kept`` marks
    the row that bears it. Equal vectors are compared once. Vectors that are null,
    empty, zero or hold null or non-finite numbers link with nothing, as do
    vectors of different lengths and rows without a vec_id. Other columns are
    dropped and repeated rows stay.
    """
    infinite = float("inf")
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding")
    usable = F.coalesce(sound & F.col("vec_id").isNotNull(), F.lit(False))
    classes = materialized(rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")), "vector-classes")
    joined = connected_components(vector_links(classes.select("node", "embedding"), min_cosine, recall))
    linked = materialized(joined.withColumnRenamed("node", "_member"), "vector-components")
    members = classes.join(linked, F.col("node") == F.col("_member")).drop("_member")
    counts = _link_counts(members, min_cosine).withColumnRenamed("node", "_counted")
    known = (classes.join(linked, F.col("node") == F.col("_member"), "left")
             .join(counts, F.col("node") == F.col("_counted"), "left")
             .select(F.col("embedding").alias("_vector"), F.coalesce("component", "node").alias("_component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links")))
    found = rows.join(known, usable & (F.col("embedding") == F.col("_vector")), "left")
    component = F.coalesce("_component", F.col("vec_id").cast("long"))
    return found.select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings in ``folder``."""
    return near_vectors(read_corpus(spark, folder, "embeddings", "vec_id", "embedding"))
