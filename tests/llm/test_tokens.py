"""Token counts and token files against the tokenizer libraries and an exact round trip."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesmart.llm import token_counts, token_files
from salesmart.llm.pieces import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")
BYTES = tokenizer_file("byte_bpe_50k.json")

_rng = random.Random(3)
TEXTS = [None, "", " ", "  ", "one", " a  b\n c\t ", "▁x ▁", "<s> hi</s> <|endoftext|> end <|endoftext|>", "x ﬁ Å é",
         "😀 漢字仮名 it's they'll", "a" * 3000, " " * 300, "the" * 400, "    x\x1c \x1d y", "one two " * 20_000,
         "line one. \nline two.\n\n  line three", "0123456789 12,5%"]
TEXTS += ["".join(_rng.choice("abthe ▁\n'.1é") for _ in range(_rng.randint(1, 80))) for _ in range(400)]


def rows(spark):
    data = [(i, t, i) for i, t in enumerate(TEXTS)] + [(1, "", 1), (None, "null id", None)]
    return spark.createDataFrame(data, "doc_id long, text string, n_tokens long")


def test_counts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = token_counts.token_counts(rows(spark), MODEL, limit=1000).collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        text = "null id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 1000), text[:80]


def test_files_hold_the_library_ids_in_order(spark, tmp_path):
    library = Tokenizer.from_file(BYTES)
    want, start = [], 0
    for doc_id, text in [(None, "null id"), *sorted([*enumerate(TEXTS), (1, "")], key=lambda r: r[0])]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    token_files.write_token_files(rows(spark), str(tmp_path / "store"), BYTES)
    got = sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "store")).collect()), key=lambda r: r[1])
    assert got == want


@pytest.mark.parametrize("make", [lambda d, p: token_counts.token_counts(d, MODEL),
                                  lambda d, p: (token_files.write_token_files(d, p, BYTES),
                                                token_files.read_token_files(d.sparkSession, p))[1]])
def test_empty_table(spark, tmp_path, make):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert make(docs, str(tmp_path / "store")).collect() == []
