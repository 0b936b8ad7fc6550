"""Token ids of a corpus as flat binary files that training jobs map into memory.

A store is a folder of shards in ascending doc_id order and a ``manifest``
table. A shard has three little-endian files: ``.ids`` with the token ids of all
its documents in one row (two bytes each where the vocabulary allows it, else
four), ``.ends`` with the 64-bit place after each document's last id, and
``.docs`` with the 64-bit doc_ids. The manifest names the files of each shard and
the number of ids before it, a prefix sum over the shards.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.pieces import parts, tokenizer_file
from salesmart.llm.tables import read_corpus
from salesmart.storage import fresh_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
NULL_DOC = np.iinfo(np.int64).min  # stands for a null doc_id in the files

_REMEMBERED_CHUNKS = 1_500_000  # about 200 bytes each
_DOCS_AT_ONCE = 1000
_INNER_SPACE = re.compile(r"(?<=[!-~\w]) (?=[!-~\w])")
_SOLID = re.compile(r" ?[!-~\w](?:.*[!-~\w])?", re.DOTALL)


class TextEncoder:
    """Token ids of texts as bytes, asking the tokenizer once for each chunk of text.

    A byte-level BPE tokenizer joins a single space between two visible
    characters to what follows, so a text can be cut before such spaces. Texts
    that hold an added token, and all texts of other tokenizers, stay whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        before = self.tokenizer.pre_tokenizer
        self.cuts = (type(before).__name__ == "ByteLevel" and not before.add_prefix_space
                     and self.tokenizer.normalizer is None)
        self.known: dict[str, bytes] = {}
        # A byte-level vocabulary writes each byte as one character.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = len(token)

    def _chunks(self, text: str) -> tuple[list[str], set[str]]:
        """The text in chunks, and those of them that are new."""
        if not self.cuts or any(t in text for t in self.added):
            return [text], {text}.difference(self.known)
        if "\0" not in text:
            chunks = text.replace(" ", "\0 ").split("\0")
            new = set(chunks).difference(self.known)
            if all(map(_SOLID.fullmatch, new)):
                return chunks, new
        first, *rest = _INNER_SPACE.split(text)
        chunks = [first, *[" " + part for part in rest]]
        return chunks, set(chunks).difference(self.known)

    def _encode_new(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks.

        Chunks that start with their space are encoded as one text; the bytes
        that each token stands for tell where a chunk ends.
        """
        joint = [c for c in chunks if self.cuts and c[:1] == " " and _SOLID.fullmatch(c)
                 and not any(t in c for t in self.added)]
        alone = list(set(chunks).difference(joint))
        fresh = self.tokenizer.encode_batch_fast(["".join(joint), *alone], add_special_tokens=False)
        ids = np.array(fresh[0].ids, self.width)
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(c.encode()) for c in joint])) + 1
        data, size = ids.tobytes(), ids.itemsize
        places = (stops * size).tolist()
        self.known.update((c, data[i:j]) for c, i, j in zip(joint, [0, *places], places))
        self.known.update((c, np.array(e.ids, self.width).tobytes()) for c, e in zip(alone, fresh[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > _REMEMBERED_CHUNKS:
            self.known.clear()
        cut = [self._chunks(t or "") for t in texts]
        self._encode_new(list(set().union(*[new for _, new in cut])))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks, _ in cut]


@cache
def encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode the whole texts of ``docs`` (doc_id, text) into a store at ``folder``; returns its manifest.

    ``end_id`` follows each document; a null text is that id alone. Every task
    attempt writes files of its own name and the manifest lists those of the
    attempts that counted, so a lost executor leaves unused files at worst.
    ``folder`` must be reachable from every executor.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        end = np.array([end_id], encode.width).tobytes()
        system, path = _open(folder)
        shard, name, total, count = TaskContext.get().partitionId(), uuid.uuid4().hex, 0, 0
        streams = []
        for batch in batches:
            for part in parts(batch, 2_000_000):
                if not streams:
                    system.create_dir(path, recursive=True)
                    streams = [system.open_output_stream(f"{path}/{name}.{part}") for part in ("ids", "ends", "docs")]
                ids = [b + end for b in encode.encode(part.column("text").to_pylist())]
                ends = total + np.cumsum([len(b) // len(end) for b in ids], dtype="<i8")
                doc_ids = part.column("doc_id").fill_null(int(NULL_DOC)).to_numpy().astype("<i8")
                for stream, data in zip(streams, (b"".join(ids), ends.tobytes(), doc_ids.tobytes())):
                    stream.write(data)
                total, count = int(ends[-1]), count + part.num_rows
        for stream in streams:
            stream.close()
        if streams:
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "name": name, "width": encode.width, "n_docs": count, "n_ids": total}])

    shards = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
              .sortWithinPartitions("doc_id")
              .mapInArrow(run, "shard long, name string, width string, n_docs long, n_ids long")
              .toPandas().sort_values("shard"))  # one small row per shard
    shards["start"] = shards["n_ids"].cumsum() - shards["n_ids"]
    manifest = spark.createDataFrame(shards, "shard long, name string, width string, n_docs long, n_ids long, start long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document of the store at ``folder``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as unsigned 32-bit numbers. Files are mapped, not loaded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)

        def mapped(name: str, kind: str) -> np.ndarray:
            with system.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read_buffer(), kind)

        for batch in batches:
            for shard in batch.to_pylist():
                ids = mapped(shard["name"] + ".ids", shard["width"])
                ends = mapped(shard["name"] + ".ends", "<i8")
                doc_ids = mapped(shard["name"] + ".docs", "<i8")
                starts = np.concatenate((ends[:0], [0], ends[:-1]))
                for at in range(0, len(ends), _DOCS_AT_ONCE):
                    a, b, d = (x[at:at + _DOCS_AT_ONCE] for x in (starts, ends, doc_ids))
                    sums = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(a.tolist(), b.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(d, mask=d == NULL_DOC), pa.array(a + shard["start"]), pa.array(b - a),
                         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    return (manifest.repartition(max(1, manifest.count()))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents of ``folder`` as token files under the checkpoint folder and read them back."""
    store = fresh_folder(spark, "token-files")
    write_token_files(read_corpus(spark, folder, "documents", "doc_id", "text"), store, tokenizer_file(TOKENIZER))
    return read_token_files(spark, store)
