"""Pack tokenised documents into few sequences of a fixed length.

Each document becomes its token ids and an end mark; only a longer one is cut,
into full pieces and a rest. Packing is best-fit in rounds: every task packs
its own pieces, each into the fullest open sequence that still holds it,
longest first. Nearly full sequences are done. The others are the items of the
next round, which merges the work of several tasks, until one task has the few
that are left. So no task sees more than a bounded number of items.

Null and empty texts are documents of the end mark alone. Repeated rows are
packed once each.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.session import materialize

#: Encoded words in each of the two generations that a worker process keeps.
MAX_WORDS = 75_000
#: Items that a task packs at a time.
MAX_ITEMS = 100_000
#: A letter with a mark after it.
_LAST_LETTER = re.compile(rb"[A-Za-z](?=[!-/:-@\[-`{-~])")
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Letters(dict):
    """What the tokenizer's model reads for each letter, or NUL where it isn't one letter there."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        self[code] = parts[0][0] if len(parts) == 1 else "\0"
        return self[code]


class WordEncoder:
    """Token ids of whole texts, from the ids of their blank-separated words.

    Right for tokenizers that drop white space, never join a word with what
    stands beside it, and take a run of letters as one word; so a blank between
    a letter and the mark after it changes nothing. Each word is encoded once
    and then looked up. Two generations of words are kept: a full one becomes
    the old one, from which words that still occur are taken over.

    The tokenizer's added tokens, such as <|endoftext|>, have an id of their own
    and are found before words are; a text that holds one is encoded in full.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _Letters(self.tokenizer)
        # The same for ASCII letters alone, as a table for bytes.
        self.ascii = bytes(ord(self.letters[b]) if chr(b).isalpha() else b for b in range(128)) + bytes(range(128, 256))
        self.words: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def _read(self, word: bytes) -> str:
        """What the model reads for a run of letters; NUL in it if the word must be encoded in full."""
        if word.isalpha():
            return word.decode()
        text = word.decode()
        return text.translate(self.letters) if text.isalpha() and is_normalized("NFC", text) else "\0"

    def _learn(self, new: set[bytes]) -> None:
        """Encode new words: runs of letters by the model alone, others in full."""
        tokenize, words, old, others = self.tokenizer.model.tokenize, self.words, self.old, []
        for w in new:
            if (ids := old.get(w)) is None:
                if "\0" in (read := self._read(w)):
                    others.append(w)
                    continue
                ids = array("I", [t.id for t in tokenize(read)]).tobytes()
            words[w] = ids
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        words.update((w, array("I", c.ids).tobytes()) for w, c in zip(others, coded, strict=True))

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        text = text or ""
        if any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        plain = text.encode("utf-8", "replace").translate(self.ascii)
        words = _LAST_LETTER.sub(rb"\g<0> ", plain).split()
        if new := set(words).difference(self.words):
            if len(self.words) > MAX_WORDS:
                self.old, self.words = self.words, {}
                new = set(words)
            self._learn(new)
        return b"".join(map(self.words.__getitem__, words))


@functools.lru_cache(1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """A worker process keeps its encoder from task to task."""
    return WordEncoder(tokenizer_json)


def pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``length`` ids: doc_id, piece, start, length, ids_crc32.

    ``tokenizer`` is the path of a tokenizer file, which the session reads once
    and sends to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    mark, step = np.array([end_id], "<u4").tobytes(), 4 * length

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(sent.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.ids(text) + mark
                doc = None if pd.isna(doc) else int(doc)
                rows += [(doc, at // step, at // 4, min(len(ids) - at, step) // 4, zlib.crc32(ids[at:at + step]))
                         for at in range(0, len(ids), step)]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, _PIECE)


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The bin of each item, longest first, each into the fullest bin that holds it."""
    bins = np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(length + 1)]
    spaces = n = 0  # bit s is set while a bin with s free places is open
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if fitting := spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            to = open_bins[space].pop()
            if not open_bins[space]:
                spaces ^= 1 << space
        else:
            space, to, n = length, n, n + 1
        bins[i] = to
        if rest := space - size:
            open_bins[rest].append(to)
            spaces |= 1 << rest
    return bins


def pack(items: DataFrame, length: int = 4096, slack: int = 8, merge: int = 8) -> DataFrame:
    """The pieces with their sequence_id and offset in it.

    A sequence with at most ``slack`` free places is done; ``merge`` tasks' open
    sequences go to one task in the next round.
    """
    names = [f.name for f in items.schema]
    inside = "array<struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in items.schema) + ",offset:long>>"

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            rows = pd.concat(held, ignore_index=True)
            bins = best_fit(rows["used"].to_numpy(), length)
            order = np.argsort(bins, kind="stable")
            used, of = rows["used"].to_numpy()[order], bins[order]
            begins = np.flatnonzero(np.diff(of, prepend=-1))
            total = np.add.reduceat(used, begins)
            shift = np.cumsum(used) - used
            shift -= np.repeat(shift[begins], np.diff(np.append(begins, len(of))))
            content, out = rows["content"].to_numpy()[order], []
            for a, b in zip(begins, np.append(begins[1:], len(of)), strict=True):
                out.append([x | {"offset": x["offset"] + int(s)} for own, s in zip(content[a:b], shift[a:b], strict=True) for x in own])
            held.clear()
            return pd.DataFrame({"used": total, "content": out})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= MAX_ITEMS:
                yield packed()
        if sum(map(len, held)):
            yield packed()

    schema = f"used long, content {inside}"
    one = F.array(F.struct(*names, F.lit(0).cast("long").alias("offset")))
    left = items.select(F.col("length").alias("used"), one.alias("content"))
    done, before = None, None
    while True:
        now = materialize(left.mapInPandas(fit, schema))
        full = now.where(F.col("used") >= length - slack)
        left = now.where(F.col("used") < length - slack)
        tasks, rest = now.rdd.getNumPartitions(), left.count()
        if rest <= 1 or tasks == 1 or before is not None and rest > 0.99 * before and tasks <= rest // MAX_ITEMS + 1:
            done = now if done is None else done.union(now)
            break
        done = full if done is None else done.union(full)
        left, before = left.repartition(max(1, min(tasks // merge, 1 + rest // 1000))), rest
    # Numbered in a step of its own: beside explode, each piece would get a number.
    return (done.select(F.monotonically_increasing_id().alias("sequence_id"), "content")
            .select("sequence_id", F.explode("content").alias("c"))
            .select("c.*", "sequence_id").select(*names, "sequence_id", "offset"))
