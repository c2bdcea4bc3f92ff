"""The word-by-word encoder gives the tokenizer's own ids."""

import os
from array import array

from amplicount.llm import packing

# Made-up texts: case, accents, marks, digits, contractions, unusual letters and blanks, added tokens.
TEXTS = ["", None, "Don't stop. I'LL go, you'RE late!!", "a,b .. x., (y), 12,5 $$$word###", "ΑΣ ΟΔΟΣ İstanbul ﬁn",
         "été Été ß ½ ª", "日本語。 テスト", "tab\tline\nfeed blank wide k\x1cb", "x" * 5000,
         "one<|endoftext|>Two, <|startoftext|> three", "<|endoftext|>", "<|ENDOFTEXT|> <|endoftext |>"]


def test_ids_equal_the_tokenizers(monkeypatch):
    monkeypatch.setattr(packing, "MAX_WORDS", 5)  # so that both generations are used
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    for text in TEXTS * 3:
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.ids(text) == array("I", want).tobytes()


def test_packing_keeps_every_piece_within_the_length(spark):
    sizes = [1, 1, 4096, 4000, 96, 3000, 1000, 97, 2048, 2048] * 30
    items = spark.createDataFrame(list(enumerate(sizes)), "id long, length long").repartition(7)
    rows = packing.pack(items).collect()
    assert sorted((r.id, r.length) for r in rows) == list(enumerate(sizes))
    held = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 4096 and len(held) <= 1.05 * sum(sizes) / 4096 + 1
