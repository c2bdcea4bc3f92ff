"""Byte-level BPE against the tokenizer library, and back to the same text."""

import os
import random
from array import array

import pytest
import tiktoken

from amplicount.llm import byte_bpe, queries

RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def encoder(ranks):
    with open(ranks, "rb") as f:
        return byte_bpe.TextEncoder(f.read())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=encoder.pairs.ids, special_tokens={})


def texts():
    pick = random.Random(3).choice
    parts = ["the", " ", "  ", "\n", "\t", "\r\n", "12345", "don't", "'S", "é", "ß", "漢字", "🙂", " ", " ", "x́", "%%", "\x00", "\x1c"]
    return ["".join(pick(parts) for _ in range(n % 40)) for n in range(2000)] + [None, " " * 5000, "ab" * 20_000, "<|endoftext|>"]


def test_texts_like_the_library(encoder, library):
    rows = texts()
    got = encoder.ids(rows)
    assert got == [array("I", library.encode_ordinary(t or "")).tobytes() for t in rows]
    assert [encoder.text(ids) for ids in got] == [(t or "").encode() for t in rows]


def test_appends_and_edits(encoder):
    pick = random.Random(5)
    for _ in range(500):
        text = bytes(pick.choices(b"aabb cthe in", k=pick.randint(0, 400)))
        at = pick.randint(0, len(text))
        cut, new = pick.randint(0, len(text) - at), bytes(pick.choices(b"the ", k=pick.randint(0, 9)))
        edited, whole = byte_bpe.Piece(encoder.pairs), byte_bpe.Piece(encoder.pairs)
        edited.append(text[:at])
        edited.append(text[at:])
        edited.edit(at, cut, new)
        whole.append(text[:at] + new + text[at + cut:])
        assert (edited.data, edited.last, edited.begun) == (whole.data, whole.last, whole.begun)


def test_documents(spark, sf001, ranks, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(None, t, i) for i, t in enumerate(texts())], "doc_id long, text string, ids long")
    for rows in (docs, odd, odd.limit(0)):
        out = byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks).select("row.text", "ids", "bytes").collect()
        assert len(out) == rows.count()
        for text, ids, back in out:
            assert array("I", bytes(ids)).tolist() == library.encode_ordinary(text or "")
            assert bytes(back) == (text or "").encode()
    assert queries.encode_texts(spark, sf001).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
