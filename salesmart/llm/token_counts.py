"""Token counts of a SentencePiece BPE model, by merging whole batches at once.

Byte-pair encoding joins the adjacent pair of best rank again and again. Here the
chunks of a batch of texts lie in one flat array, cut into ragged rows, and every
step joins the best pair of every row at the same time. What is left is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.pieces import parts, piece_chunks, piece_ranks, tokenizer_file
from salesmart.llm.tables import read_corpus

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

_REMEMBERED_CHUNKS = 500_000
_NEVER = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """A model's merges as sorted arrays; a symbol is the number of its piece."""

    symbols: dict[str, int]
    pairs: np.ndarray  # left x symbols + right, ascending
    joined: np.ndarray  # the symbol each pair becomes
    ranks: np.ndarray  # of that symbol
    adjacent: np.ndarray  # pairs of characters that stand side by side in some piece
    alone: np.ndarray  # per symbol, whether joining it may open a pair that goes first

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, joined symbol) of each pair; rank ``_NEVER`` where no piece joins it."""
        known = (left < len(self.symbols)) & (right < len(self.symbols))
        pair = np.where(known, left.astype(np.int64) * len(self.symbols) + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        hit = self.pairs[at] == pair
        return np.where(hit, self.ranks[at], _NEVER), self.joined[at]


@cache
def merges(model_file: str) -> Merges:
    ranks = piece_ranks(model_file)
    symbols = {piece: i for i, piece in enumerate(ranks)}
    size, found, adjacent, alone = len(symbols), {}, set(), np.zeros(len(symbols), bool)
    for piece, rank in ranks.items():
        adjacent.update(symbols.get(a, -1) * size + symbols.get(b, -1) for a, b in zip(piece, piece[1:]))
        for cut in range(1, len(piece)):
            left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
            if left is not None and right is not None:
                found[left * size + right] = (symbols[piece], rank)
                for part in (piece[:cut], piece[cut:]):
                    alone[symbols[part]] |= ranks[part] >= rank
    pairs = np.array(sorted(found), np.int64)
    joined, rank = (np.array([found[p][i] for p in pairs.tolist()], np.int32) for i in (0, 1))
    return Merges(symbols, pairs, joined, rank, np.array(sorted(adjacent), np.int64), alone)


def merged_counts(chunks: list[str], table: Merges) -> np.ndarray:
    """Tokens left of each chunk after all merges.

    A character without a piece counts its UTF-8 bytes. Where joining a pair
    may open a better one, only the first place in a row is joined per step, so
    the result is that of joining one pair at a time.
    """
    size = len(table.symbols)
    text = "".join(chunks)
    points, place = np.unique(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), return_inverse=True)
    known = np.array([table.symbols.get(chr(c), size + len(chr(c).encode("utf-8", "surrogatepass"))) for c in points],
                     np.int32)
    symbol = known[place] if len(points) else np.empty(0, np.int32)
    chunk = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
    # Characters that no piece has side by side never join: a row ends between them.
    pair = symbol[:-1].astype(np.int64) * size + symbol[1:]
    at = np.minimum(np.searchsorted(table.adjacent, pair), len(table.adjacent) - 1)
    cut = (chunk[1:] != chunk[:-1]) | (table.adjacent[at] != pair) | (symbol[:-1] >= size) | (symbol[1:] >= size)
    row = np.concatenate((np.zeros(min(1, len(symbol)), np.int64), np.cumsum(cut)))
    owner = chunk[np.flatnonzero(np.concatenate((np.ones(min(1, len(symbol)), bool), cut)))]
    tokens = np.bincount(owner, np.ones(len(owner)), len(chunks)).astype(np.int64)
    extra = np.where(symbol > size, symbol - size - 1, 0)
    tokens += np.bincount(chunk, extra, len(chunks)).astype(np.int64)

    rank, joined = np.full(len(symbol), _NEVER, np.int32), np.zeros(len(symbol), np.int32)
    if len(symbol) > 1:
        inside = np.flatnonzero(~cut)
        rank[inside], joined[inside] = table.find(symbol[inside], symbol[inside + 1])
    while len(symbol):
        starts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        lengths = np.diff(np.concatenate((starts, [len(row)])))
        best = np.minimum.reduceat(rank, starts)
        done = best == _NEVER
        if done.any():  # these rows are complete: count what is left of them beyond the one counted above
            np.add.at(tokens, owner[row[starts[done]]], lengths[done] - 1)
            keep = ~np.repeat(done, lengths)
            symbol, row, rank, joined = symbol[keep], row[keep], rank[keep], joined[keep]
            lengths, best = lengths[~done], best[~done]
            if not len(symbol):
                break
        hit = np.flatnonzero(rank == np.repeat(best, lengths))
        first = np.concatenate(([True], row[hit[1:]] != row[hit[:-1]]))
        run = np.concatenate(([True], hit[1:] != hit[:-1] + 1))  # of a a a, the first two are joined
        odd = (np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))) % 2
        hit = hit[first | ((odd == 0) & ~table.alone[joined[hit]])]
        symbol[hit] = joined[hit]
        keep = np.ones(len(symbol), bool)
        keep[hit + 1] = False
        moved = hit - np.arange(len(hit))  # where the joined symbols are after the gaps close
        symbol, row, rank, joined = symbol[keep], row[keep], rank[keep], joined[keep]
        for left in (moved, moved[moved > 0] - 1):
            last = left + 1 >= len(symbol)
            right = np.minimum(left + 1, len(symbol) - 1)
            rank[left], joined[left] = table.find(symbol[left], symbol[right])
            rank[left[last | (row[left] != row[right])]] = _NEVER
    return tokens


_counts: dict[str, dict[str, int]] = {}


def count_tokens(texts: list[str | None], model_file: str) -> list[int]:
    """Tokens of each text. Chunks seen before in this process are remembered, up to a bound."""
    counts = _counts.setdefault(model_file, {})
    if len(counts) > _REMEMBERED_CHUNKS:
        counts.clear()
    cut = [piece_chunks(t) for t in texts]
    new = list(set().union(*cut).difference(counts))
    if new:
        counts.update(zip(new, merged_counts(["▁" + c.replace(" ", "▁") for c in new],
                                             merges(model_file)).tolist()))
    return [sum(map(counts.__getitem__, chunks)) for chunks in cut]


def token_counts(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each whole text of ``docs``; null counts as empty.

    The counts are those of the SentencePiece library for a BPE model with byte
    fallback that keeps spaces as they are, without begin and end tokens.
    Repeated rows stay, other columns are not looked at.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 2_000_000):
                size = part.column("text").cast(pa.large_binary())
                n_bytes = [len(t.as_buffer()) if t.is_valid else 0 for t in size]
                n_tokens = count_tokens(part.column("text").to_pylist(), model_file)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                     pa.array([n > limit for n in n_tokens], pa.bool_())],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents in ``folder``."""
    return token_counts(read_corpus(spark, folder, "documents", "doc_id", "text"), tokenizer_file(MODEL))
