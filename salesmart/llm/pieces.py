"""What the tokenizer jobs share: files, and texts cut where tokens always end."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

SPACE = "▁"  # how SentencePiece writes a space

BYTES_AT_ONCE = 300_000

_PIECE_CHUNK = re.compile(" *[^ ]+| +$")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def parts(batch: pa.RecordBatch, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of ``text``, so that long texts don't pile up in memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths.astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


@cache
def processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@cache
def piece_ranks(model_file: str) -> dict[str, int]:
    """Ordinary pieces of a model, best score first; equal scores share a rank."""
    sp = processor(model_file)
    ids = [i for i in range(sp.get_piece_size())
           if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    order = {score: rank for rank, score in enumerate(sorted({sp.get_score(i) for i in ids}, reverse=True))}
    return {sp.id_to_piece(i): order[sp.get_score(i)] for i in ids}


def piece_chunks(text: str | None) -> list[str]:
    """The text cut before each run of spaces, the first space of each chunk taken off.

    A model whose pieces have spaces only in front never joins two chunks. The
    text counts as starting with a space, which such a model puts there itself.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    chunks = text.split(" ")
    return [c[1:] for c in _PIECE_CHUNK.findall(" " + text)] if "" in chunks else chunks
