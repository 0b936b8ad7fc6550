"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two fingerprints at most three bits apart agree, in
one of their two halves, up to one bit. So each half is indexed as it is and with
each single bit left out; fingerprints that meet under an equal key are verified
bit by bit. Copies share a fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.tables import materialized, read_corpus, without_ids

SHINGLE_WORDS = 3
MAX_BITS = 3

_HALF = 32
_VARIANTS = _HALF + 1  # each bit left out, or none
_SEED = 42
_SHINGLES_AT_ONCE = 1 << 14
_SMALL_RUN = 8
_COMPARED_AT_ONCE = 1 << 21


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 ``text``: a bit is set if it is in over half the shingle hashes.

    Only A-Z are lower-cased and only ASCII white space separates words. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    span = min(words_per_shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - span + 1].tolist()
    stops = ends[span - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        hashes = np.array([digest(line[a:b], _SEED) for a, b in
                           zip(starts[at:at + _SHINGLES_AT_ONCE], stops[at:at + _SHINGLES_AT_ONCE])], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    chosen = np.packbits(2 * set_bits > len(starts), bitorder="little")
    return int(chosen.view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) with the fingerprint of each whole text as a signed 64-bit number."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, words_per_shingle)
                      for t in batch.column("text").cast(pa.large_binary())]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, bits long")


def _half_keys(prints: DataFrame) -> DataFrame:
    """One row per fingerprint, half and left-out bit, with the key they are joined on."""
    half = F.floor(F.col("slot") / _VARIANTS).cast("int")
    bit = (F.col("slot") % _VARIANTS).cast("int")
    value = F.expr(f"if(half = 0, bits & {2 ** _HALF - 1}L, shiftrightunsigned(bits, {_HALF}))")
    left_out = F.expr(f"if(bit = {_HALF}, value, value & ~shiftleft(1L, bit))")
    return (prints.select("bits", F.explode(F.sequence(F.lit(0), F.lit(2 * _VARIANTS - 1))).alias("slot"))
            .withColumn("half", half).withColumn("bit", bit).withColumn("value", value)
            .select((left_out + F.expr(f"shiftleft(cast(slot as long), {_HALF})")).alias("key"), "bits"))


def _near(a: np.ndarray, b: np.ndarray, key: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether pairs that share ``key`` are close; a left-out bit must be one they differ in.

    That last condition leaves each pair to one key of a half instead of 33.
    """
    slot = key.astype(np.uint64) >> np.uint64(_HALF)
    bit = slot % np.uint64(_VARIANTS)
    place = np.where(bit < _HALF, bit + np.uint64(_HALF) * (slot // np.uint64(_VARIANTS)), np.uint64(0))
    differ = a ^ b
    return (np.bitwise_count(differ) <= max_bits) & ((bit == _HALF) | ((differ >> place) & np.uint64(1) == 1))


def _spanning_links(prints: np.ndarray, key: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among many fingerprints under one key.

    Breadth first: a fingerprint once reached is not compared with others
    reached before, so a dense group gives one link per member, not all pairs.
    """
    found, rest = [], prints
    key = np.array([key])
    while len(rest) > 1:
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            take = max(1, _COMPARED_AT_ONCE // len(rest))
            block, frontier = frontier[:take], frontier[take:]
            close = _near(block[:, None], rest[None, :], key, max_bits)
            hit = close.any(axis=0)
            found.append((block[close.argmax(axis=0)[hit]], rest[hit]))
            frontier, rest = np.concatenate((frontier, rest[hit])), rest[~hit]
    return found


def _run_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links within runs of equal ``keys``."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(keys)])))
    found = []
    small = np.repeat(sizes <= _SMALL_RUN, sizes)
    at = np.flatnonzero(small)
    for step in range(1, _SMALL_RUN):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        a, b = prints[at], prints[at + step]
        close = _near(a, b, keys[at], max_bits)
        found.append((a[close], b[close]))
    for start, size in zip(starts[sizes > _SMALL_RUN], sizes[sizes > _SMALL_RUN]):
        found += _spanning_links(prints[start:start + size], keys[start], max_bits)
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints that keep every connection at ``max_bits``.

    ``prints`` has distinct values in ``bits``. ``max_bits`` is at most 3, as
    one half may then differ in one bit only.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            a, b = _run_links(keys[:upto], values[:upto], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate((keys, batch.column("key").to_numpy()))
            values = np.concatenate((values, batch.column("bits").to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(keys, keys[-1]))  # the last run may go on in the next batch
            if whole:
                yield links(whole)
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield links(len(keys))

    return (_half_keys(prints).repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest
    doc_id that a chain of near fingerprints leads to, the row's own included.
    Null and blank texts have fingerprint zero and are linked like any other.
    Rows without a doc_id connect texts but never name a component. Other
    columns of ``docs`` are not looked at; repeated rows stay.
    """
    prints = materialized(fingerprints(docs, words_per_shingle), "fingerprints")
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(classes.select("bits"), max_bits))
    classes = classes.join(linked, classes["bits"] == linked["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = classes.join(named, "component").select(F.col("bits").alias("class_bits"), "component_id")
    return prints.join(ids, prints["bits"] == ids["class_bits"]).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of the documents in ``folder``."""
    return near_duplicates(read_corpus(spark, folder, "documents", "doc_id", "text"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each group of near copies.

    Of rows that repeat a doc_id one is kept; rows without an id all stay.
    """
    groups = materialized(near_duplicates(docs).select("doc_id", "component_id"), "near-duplicates")
    kept = without_ids(docs, groups.where("doc_id <> component_id"))
    again = materialized(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
                         .select(F.col("doc_id").alias("_again")), "repeated-ids")
    if again.isEmpty():
        return kept
    repeated = kept.join(again, kept["doc_id"] == again["_again"], "left_semi").dropDuplicates(["doc_id"])
    return without_ids(kept, again.withColumnRenamed("_again", "doc_id")).unionByName(repeated)
