"""Ids of texts encoded in parts, against those of the tokenizer itself."""

import os
import random

from tokenizers import Tokenizer

from tidyrent.llm import byte_pairs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Bits of text at whose borders the splitting rules matter.
BITS = ["a", "the", " and", "s", "'s", "'re", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", chr(0x3000), "é", "漢", "🎉", "1", "23",
        "!", "<|endoftext|>", "<|", "aaaa", "----"]


def texts():
    rng = random.Random(5)
    for _ in range(60):
        weights = [rng.random() ** 4 for _ in BITS]
        yield "".join(rng.choices(BITS, weights, k=rng.randrange(200)))
    yield from ("a" * 3000, "漢字" * 900, " " * 2000, "x1" * 1000)


def test_joined_halves_have_the_ids_of_the_whole():
    with open(FILE, encoding="utf-8") as file:
        codec = byte_pairs.Codec(file.read())
    plain = Tokenizer.from_file(FILE)
    for text in texts():
        parts = byte_pairs.halves(text, 40)
        assert "".join(parts) == text
        ids = codec.join_all(codec.encode(parts))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids[1:]) == plain.decode(ids[1:].tolist(), skip_special_tokens=False)


def test_rows_stay_and_decode_to_their_text(spark):
    rows = [(i % 70, text, "kept") for i, text in enumerate([*texts(), None, "", *texts()])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_pairs.encode_texts(docs, FILE, piece=100)
    assert encoded.columns == ["doc_id", "text", "ids"]
    found = byte_pairs.decode_ids(encoded, FILE).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, t or "") for i, t, _ in rows)
    plain = Tokenizer.from_file(FILE)
    assert all(r.decoded == (r.text or "") and r.ids == plain.encode(r.text or "", add_special_tokens=False).ids for r in found)
    assert byte_pairs.encode_texts(docs.limit(0), FILE).count() == 0
