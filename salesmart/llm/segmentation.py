"""Sampled SentencePiece segmentations, distinct and with inclusion scores, and their decoding.

All ways to write a text in pieces form a lattice; pieces are weighted by a Zipf
law over the model's ranking. Gumbel noise added to the log probability of every
way turns the k best into a sample without replacement. The noisy best are found
by A* search: a set of ways is known by the best noisy value in it, drawn top
down, and is split only when it comes first. The best way of a set is a random
walk, so a text costs one walk per sample, and walks of a batch run together.

The noise depends on the row's id alone: a row gets the same samples in any run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.pieces import SPACE, parts, piece_chunks, piece_ranks, processor, tokenizer_file
from salesmart.llm.tables import read_corpus

MODEL = "piece_bpe_32k.model"
SAMPLES = 2

_REMEMBERED_STEPS = 2_000_000  # about 25 bytes each
_COMMON_LETTERS = 32
_FAR, _FAR_NOISE = 100.0, 45.0


class _Column:
    """An array that grows at its end."""

    def __init__(self, kind: str):
        self.data, self.size = np.empty(1 << 16, kind), 0

    def __len__(self) -> int:
        return self.size

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            self.data = np.concatenate((self.data[:self.size], np.empty(max(end, len(self.data) * 3 // 2) - self.size,
                                                                        self.data.dtype)))
        self.data[self.size:end] = values
        self.size = end

    def values(self) -> np.ndarray:
        return self.data[:self.size]


class Lattice:
    """Piece lattices of text chunks, kept as flat arrays and grown as chunks appear.

    A node is a place in a chunk, a step a piece from it to a later node. Steps
    carry the probability of being taken, given the node, among all ways on.
    """

    def __init__(self, model_file: str):
        sp = processor(model_file)
        ranks = piece_ranks(model_file)
        self.rare = -math.log(len(ranks) + 2)
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.letters = np.array(sorted({ord(c) for piece in ranks for c in piece}), np.uint32)
        letter = {chr(c): i for i, c in enumerate(self.letters.tolist())}
        self.number = np.full(int(self.letters.max(initial=0)) + 2, -1, np.int32)  # of each letter, by code point
        self.number[self.letters] = np.arange(len(self.letters))
        # The pieces as a tree: branch (node, letter) leads to a node, which may end a piece.
        branches: dict[int, int] = {}
        ends = {}
        for piece, rank in ranks.items():
            node = 0
            for c in piece:
                node = branches.setdefault(node * len(letter) + letter[c], len(branches) + 1)
            ends[node] = (sp.piece_to_id(piece), -math.log(rank + 2))
        self.branch = np.array(sorted(branches), np.int64)
        self.child = np.array([branches[k] for k in self.branch.tolist()], np.int64)
        # Branches by the commonest letters are looked up in a table, others are searched for.
        of_letter = self.branch % len(self.letters)
        common = np.argsort(-np.bincount(of_letter, minlength=len(self.letters)), kind="stable")[:_COMMON_LETTERS]
        self.column = np.full(len(self.letters) + 1, -1, np.int32)  # the last one is for unknown letters
        self.column[common] = np.arange(len(common))
        self.table = np.full((len(branches) + 1, len(common)), -1, np.int32)
        tabled = self.column[of_letter] >= 0
        self.table[self.branch[tabled] // len(self.letters), self.column[of_letter[tabled]]] = self.child[tabled]
        self.end_piece, self.weight = np.full(len(branches) + 1, -1, np.int32), np.zeros(len(branches) + 1)
        self.end_piece[list(ends)] = [number for number, _ in ends.values()]
        self.weight[list(ends)] = [weight for _, weight in ends.values()]
        self.reset()

    def reset(self) -> None:
        self.start: dict[str, int] = {}
        self.first = _Column("i4")  # node -> its first step; one more than nodes
        self.first.extend(np.zeros(1, np.int32))
        self.share, self.log_share = _Column("f4"), _Column("f8")
        self.to, self.piece, self.fan = _Column("i4"), _Column("i4"), _Column("i2")  # fan: steps from the same node
        self.unwritten: list[list[int]] = []  # byte pieces of characters the model has no piece for

    def _child(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Where each branch leads, or -1."""
        column = self.column.take(letter)
        child = self.table.take(node * np.int64(self.table.shape[1]) + column)  # of a rare letter, replaced below
        rare = np.flatnonzero(column < 0)
        if len(rare):
            way = node[rare].astype(np.int64) * len(self.letters) + letter[rare]
            at = np.minimum(np.searchsorted(self.branch, way), len(self.branch) - 1)
            child[rare] = np.where((self.branch[at] == way) & (letter[rare] >= 0), self.child[at], -1)
        return child

    def _steps(self, text: str, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every piece at every place of ``text``: (place, length, piece, weight); ``stop`` is where its chunk ends."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        letter = self.number.take(np.minimum(points, len(self.number) - 1))
        alive = np.flatnonzero(letter >= 0)
        node, length, found = np.zeros(len(alive), np.int32), 0, []
        while len(alive):
            child = self._child(node, letter.take(alive + length))
            hit = np.flatnonzero(child >= 0)
            alive, node, length = alive.take(hit), child.take(hit), length + 1
            piece = self.end_piece.take(node)
            whole = np.flatnonzero(piece >= 0)
            found.append((alive.take(whole), np.full(len(whole), length), piece.take(whole), self.weight.take(node.take(whole))))
            more = np.flatnonzero(alive + length < stop.take(alive))
            alive, node = alive.take(more), node.take(more)
        single = np.zeros(len(points), bool)
        if found:
            single[found[0][0]] = True
        missing = np.flatnonzero(~single)
        own = [text[i].encode("utf-8", "surrogatepass") for i in missing.tolist()]
        names = -1 - len(self.unwritten) - np.arange(len(own), dtype=np.int32)
        self.unwritten += [[self.byte_ids[b] for b in c] for c in own]
        found.append((missing, np.ones(len(own), np.int64), names, np.array([len(c) * self.rare for c in own])))
        # Long pieces first: they are the likeliest to be taken.
        return tuple(np.concatenate([f[i] for f in reversed(found)]) for i in range(4))

    def add(self, chunks: list[str]) -> None:
        if not chunks:
            return
        sizes = np.array([len(c) + 1 for c in chunks])
        ends = np.cumsum(sizes)
        stop = np.repeat(ends, sizes)
        place, length, piece, weight = self._steps(SPACE + SPACE.join(chunks).replace(" ", SPACE), stop)
        order = np.argsort(place, kind="stable")
        place, length, piece, weight = (x[order] for x in (place, length, piece, weight))
        to, fan = place + length, np.bincount(place, minlength=len(stop))
        first = np.cumsum(fan) - fan
        # Probability mass of all ways from a place on, from the chunks' ends backwards.
        mass, value = np.zeros(len(stop) + 1), np.empty(len(place))
        left = stop - np.arange(len(stop))
        last = to == stop[place]
        short = left.astype(np.uint16) if len(left) and left.max() < 2 ** 16 else left
        by_left = np.argsort(short, kind="stable")
        counts = np.bincount(left)
        for level in np.split(by_left, np.cumsum(counts[counts > 0])[:-1]):
            own = _ranges(first[level], fan[level])
            value[own] = weight[own] + np.where(last[own], 0.0, mass[to[own]])
            mass[level] = np.logaddexp.reduceat(value[own], np.cumsum(fan[level]) - fan[level])
        log_share = value - mass[place]
        base, steps = len(self.first) - 1, len(self.to)
        for store, values in ((self.first, steps + first + fan), (self.share, np.exp(log_share)),
                              (self.log_share, log_share), (self.to, np.where(last, -1, base + to)),
                              (self.piece, piece), (self.fan, fan[place])):
            store.extend(values)
        self.start.update(zip(chunks, (base + ends - sizes).tolist()))

    def nodes(self, chunks: list[list[str]]) -> np.ndarray:
        """First node of every chunk, text after text."""
        if len(self.to) > _REMEMBERED_STEPS:
            self.reset()
        texts = list(chain.from_iterable(chunks))
        found = np.fromiter(map(self.start.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(found < 0)
        if len(new):
            missing = list(map(texts.__getitem__, new.tolist()))
            self.add(list(dict.fromkeys(missing)))
            found[new] = np.fromiter(map(self.start.__getitem__, missing), np.int64, len(new))
        return found

    def written(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with byte pieces for characters the model has no piece for, and how many ids each became."""
        counts, bare = np.ones(len(ids), np.int64), np.flatnonzero(ids < 0)
        if len(bare):
            own = [self.unwritten[-i - 1] for i in ids[bare].tolist()]
            counts[bare] = [len(o) for o in own]
            ids = np.repeat(ids, counts)
            ids[_ranges((np.cumsum(counts) - counts)[bare], counts[bare])] = list(chain.from_iterable(own))
        return ids, counts


@cache
def lattice(model_file: str) -> Lattice:
    return Lattice(model_file)


def _mixed(state: np.ndarray, *counters: np.ndarray | int) -> np.ndarray:
    """Random 64-bit numbers, a function of state and counters (SplitMix64)."""
    with np.errstate(over="ignore"):
        x = state.astype(np.uint64)
        for c in counters:
            x = (x + np.asarray(c).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            x ^= x >> np.uint64(31)
    return x


def _uniform(state: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from random 64-bit ones."""
    return ((state >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


def _noise(seed: np.ndarray, *counters: np.ndarray | int) -> np.ndarray:
    """Uniform numbers between 0 and 1, a function of seed and counters."""
    return _uniform(_mixed(seed, *counters))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class _Sampler:
    """Distinct segmentations of a batch of texts; one round adds one way per text."""

    def __init__(self, lat: Lattice, seeds: np.ndarray, chunks: list[list[str]], samples: int):
        self.nodes = lat.nodes(chunks)
        self.first, self.to, self.fan, self.share, self.log_share = (
            x.values() for x in (lat.first, lat.to, lat.fan, lat.share, lat.log_share))
        self.seeds, self.samples = seeds, samples
        self.chunks = np.array([len(c) for c in chunks])
        self.chunk_start = np.cumsum(self.chunks) - self.chunks
        self.rounds: list[dict] = []

    def _walk(self, node: np.ndarray, seed: np.ndarray, chunk: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """Random steps from each node to the end of its chunk: (steps, number per node)."""
        alive, taken, count = np.flatnonzero(node >= 0), [], np.zeros(len(node), np.int64)
        at, state = node[alive], _mixed(seed, chunk, turn)[alive]
        while len(alive):
            left = _uniform(_mixed(state, len(taken)))
            step = self.first.take(at).astype(np.int64)
            last = self.first.take(at + 1) - 1
            left -= self.share.take(step)
            open_ = np.flatnonzero((left > 0) & (step < last))
            while len(open_):
                step[open_] += 1
                left[open_] -= self.share[step[open_]]
                open_ = open_[(left[open_] > 0) & (step[open_] < last[open_])]
            taken.append((alive, step))
            count[alive] += 1
            at = self.to.take(step).astype(np.int64)
            on = np.flatnonzero(at >= 0)
            alive, at, state = alive.take(on), at.take(on), state.take(on)
        steps, offset = np.empty(count.sum(), np.int64), np.cumsum(count) - count
        for turn_at, (who, step) in enumerate(taken):
            steps[offset.take(who) + turn_at] = step
        return steps, count

    def _record(self, docs: np.ndarray, steps: np.ndarray, chunk: np.ndarray, lengths: np.ndarray, fork: np.ndarray,
                used: list[list[int]], value: np.ndarray) -> None:
        """Keep one way per text and draw the best noisy value of each set that splits off it.

        Such a set shares the way up to a step and leaves it there. ``fork`` is
        the step from which the way is its own, ``used`` the steps taken there before.
        """
        start = np.cumsum(lengths) - lengths
        total = np.concatenate(([0.0], np.cumsum(self.log_share[steps])))
        row = np.repeat(np.arange(len(docs)), lengths)
        before = total[:-1] - total[start][row]
        # Noise is under 37. Sets further down the way than that below enough others never come first.
        near = before > -_FAR
        while True:
            at = np.flatnonzero(near)
            own = row[at]
            place = at - start[own]
            rest, taken = -np.expm1(self.log_share[steps[at]]), np.ones(len(at), np.int64)
            for i in [i for i, gone in enumerate(used) if gone]:
                here = np.searchsorted(at, start[i] + fork[i])
                if here < len(at) and at[here] == start[i] + fork[i]:
                    rest[here] -= self.share[used[i]].sum()
                    taken[here] += len(used[i])
            real = (self.fan[steps[at]] > taken) & (place >= fork[own])
            mass = before[at] + np.log(np.maximum(rest, 1e-300))
            enough = np.bincount(own[real & (mass > _FAR_NOISE - _FAR)], minlength=len(docs)) > self.samples
            if near[~enough[row]].all():
                break
            near |= ~enough[row]
        at, own, place, mass = at[real], own[real], place[real], mass[real]
        u = _noise(self.seeds[docs[own]], place, 7, len(self.rounds))
        with np.errstate(over="ignore"):
            noisy = mass - np.log(np.exp(mass - value[own]) - np.log(u))
        self.rounds.append({"docs": docs, "steps": steps, "chunk": chunk, "start": start, "lengths": lengths,
                            "noisy": noisy, "place": at, "owner": own, "fork": fork, "used": used,
                            "log_p": total[start + lengths] - total[start]})

    def first_round(self) -> None:
        docs = np.arange(len(self.chunks))
        owner = np.repeat(docs, self.chunks)
        chunk = np.arange(len(self.nodes)) - self.chunk_start[owner]
        steps, count = self._walk(self.nodes, self.seeds[owner], chunk, 0)
        lengths = np.bincount(owner, count, len(docs)).astype(np.int64)
        value = -np.log(-np.log(_noise(self.seeds, 11)))
        self._record(docs, steps, np.repeat(chunk, count), lengths, np.zeros(len(docs), np.int64),
                     [[] for _ in docs], value)

    def best_sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the set that comes next: (noisy value, round, place among the round's sets)."""
        size = len(self.chunks)
        value, where, place = np.full(size, -np.inf), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for number, r in enumerate(self.rounds):
            if not len(r["owner"]):
                continue
            begin = np.flatnonzero(np.concatenate(([True], r["owner"][1:] != r["owner"][:-1])))
            best = np.repeat(np.maximum.reduceat(r["noisy"], begin), np.diff(np.append(begin, len(r["owner"]))))
            top = np.flatnonzero(r["noisy"] == best)
            owner, first = np.unique(r["owner"][top], return_index=True)
            docs, top = r["docs"][owner], top[first]
            better = r["noisy"][top] > value[docs]
            docs, top = docs[better], top[better]
            value[docs], where[docs], place[docs] = r["noisy"][top], number, top
        return value, where, place

    def next_round(self) -> None:
        """Split the best set of each text and walk its best way."""
        value, where, place = self.best_sets()
        docs = np.flatnonzero(value > -np.inf)
        row, start, at, old = (np.zeros(len(docs), np.int64) for _ in range(4))
        for number in np.unique(where[docs]).tolist():
            own, r = np.flatnonzero(where[docs] == number), self.rounds[number]
            row[own] = np.searchsorted(r["docs"], docs[own])
            start[own], at[own] = r["start"][row[own]], r["place"][place[docs[own]]]
            old[own] = r["steps"][at[own]]
            r["noisy"][place[docs[own]]] = -np.inf
        node = np.searchsorted(self.first, old, "right") - 1
        noise = _noise(self.seeds[docs], at - start, 13, len(self.rounds))
        heads, chunks, forks, used, after = [], [], [], [], []
        for number, i, begin, fork, step, low, high, u in zip(*(x.tolist() for x in (
                where[docs], row, start, at, old, self.first[node], self.first[node + 1], noise))):
            r = self.rounds[number]
            gone = [step, *(r["used"][i] if fork - begin == r["fork"][i] else [])]
            open_ = [s for s in range(low, high) if s not in gone]
            u *= sum(self.share[s] for s in open_)
            for new in open_:
                u -= self.share[new]
                if u <= 0:
                    break
            heads.append(np.append(r["steps"][begin:fork], new))
            chunks.append(r["chunk"][begin:fork + 1])
            forks.append(fork - begin)
            used.append(gone)
            after.append(int(self.to[new]))
        if not heads:
            return
        # Walk on from the new step, then through the chunks that follow.
        current = np.array([c[-1] for c in chunks])
        follow = self.chunks[docs] - current - 1
        owner = np.repeat(np.arange(len(docs)), follow + 1)
        begin = np.cumsum(follow + 1) - follow - 1
        node = np.empty(len(owner), np.int64)
        node[begin] = after
        later = np.ones(len(owner), bool)
        later[begin] = False
        node[later] = self.nodes[_ranges(self.chunk_start[docs] + current + 1, follow)]
        chunk = current[owner] + np.arange(len(owner)) - begin[owner]
        steps, count = self._walk(node, self.seeds[docs][owner], chunk, len(self.rounds))
        tail = np.bincount(owner, count, len(docs)).astype(np.int64)
        head = np.array([len(h) for h in heads])
        lengths = head + tail
        start = np.cumsum(lengths) - lengths
        all_steps, all_chunks = np.empty(lengths.sum(), np.int64), np.empty(lengths.sum(), np.int64)
        for into, first, rest in ((all_steps, heads, steps), (all_chunks, chunks, np.repeat(chunk, count))):
            into[_ranges(start, head)] = np.concatenate(first)
            into[_ranges(start + head, tail)] = rest
        self._record(docs, all_steps, all_chunks, lengths, np.array(forks), used, value[docs])


def sample_segmentations(texts: list[str | None], seeds: np.ndarray, model_file: str, samples: int = SAMPLES
                         ) -> list[tuple[int, int, np.ndarray, float, float]]:
    """(text, sample, ids, log_probability, log_inclusion) of up to ``samples`` ways per text, best noise first."""
    lat = lattice(model_file)
    run = _Sampler(lat, seeds, [piece_chunks(t) for t in texts], samples)
    run.first_round()
    for _ in range(samples - 1):
        run.next_round()
    bar = run.best_sets()[0]  # the noisy value just below the sample
    piece, out = lat.piece.values(), []
    for number, r in enumerate(run.rounds):
        ids, counts = lat.written(piece[r["steps"]])
        ends = np.concatenate(([0], np.cumsum(counts)))
        # Probability that Gumbel noise lifts the way over the bar; for tiny ones its logarithm is linear.
        over = r["log_p"] - bar[r["docs"]]
        with np.errstate(over="ignore", divide="ignore"):
            inclusion = np.where(over < -30, over, np.log(-np.expm1(-np.exp(np.minimum(over, 50)))))
        start, end = ends[r["start"]], ends[r["start"] + r["lengths"]]
        out += [(doc, number, ids[a:b], log_p, score) for doc, a, b, log_p, score in zip(
            *(x.tolist() for x in (r["docs"], start, end, r["log_p"], inclusion)))]
    return out


@cache
def _piece_bytes(model_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts of all pieces in one array, and where each starts and how long it is."""
    sp = processor(model_file)
    texts = [bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
             else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(sp.get_piece_size())]
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


def decoded(ids: np.ndarray, bounds: np.ndarray, model_file: str) -> pa.Array:
    """The texts that piece ids stand for, row after row; any segmentation of a text gives it back.

    Row i has the ids from ``bounds[i]`` to ``bounds[i + 1]``. The space that the
    model puts in front of a text is taken off.
    """
    letters, start, sizes = _piece_bytes(model_file)
    sizes = sizes[ids]
    text = letters[_ranges(start[ids], sizes)]
    at = np.concatenate(([0], np.cumsum(sizes)))[bounds]
    filled = at[1:] > at[:-1]
    text = np.delete(text, at[:-1][filled])
    offsets = (at - np.concatenate(([0], np.cumsum(filled)))).astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(text))


def segmentations(docs: DataFrame, model_file: str, samples: int = SAMPLES, with_text: bool = False) -> DataFrame:
    """(doc_id, sample, ids, log_probability, log_inclusion): sampled ways to write each whole text of ``docs``.

    Up to ``samples`` rows per document, all different, numbered from 0 in the
    order they were drawn; short texts may have fewer ways, and a null or empty
    text has the empty one. ``log_inclusion`` is the log of the chance that a way
    is among the sample. The model's pieces have spaces only in front. Noise is
    seeded by doc_id, so equal rows get equal samples; other columns are dropped.
    With ``with_text`` each way comes with the ``text`` that its ids decode to.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                seeds = part.column("seed").to_numpy().view(np.uint64)
                row, number, ids, log_p, score = zip(*sample_segmentations(
                    part.column("text").to_pylist(), seeds, model_file, samples))
                ends, ids = np.concatenate(([0], np.cumsum([len(i) for i in ids]))), np.concatenate(ids)
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(row)), "sample": pa.array(number, pa.int32()),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                    pa.array(ids, pa.int32())),
                    "log_probability": pa.array(log_p), "log_inclusion": pa.array(score)}
                if with_text:
                    columns["text"] = decoded(ids, ends, model_file)
                yield pa.RecordBatch.from_pydict(columns)
        lattice(model_file).reset()  # an idle worker holds no lattices

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("seed")).mapInArrow(
        run, f"doc_id {id_type}, sample int, ids array<int>, log_probability double, log_inclusion double"
             + ", text string" * with_text)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of the documents in ``folder``, each with the text it decodes to."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    return segmentations(docs, tokenizer_file(MODEL), with_text=True)
