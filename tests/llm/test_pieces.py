"""SentencePiece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from genefold.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def random_texts(n: int) -> list[str]:
    """Made-up strings of words, white space runs, marks of the vocabulary itself and characters without a piece."""
    pick = random.Random(7)
    parts = ["the", "ing", " ", "  ", "   ", " " * 17, "▁", "▁▁", "\t", "\n", "\r\n", "\xa0", "\x00", "<s>", "</s>", "<unk>", "<0x0A>", "é", "é",
             "東京", "한글", "🙂", "👩‍🔬", "𒀀", "½", "1234", "...", "!?", "_", "=====", "aaaaaaaa", "’s", "don't", "ИГРА", "(x)", "�"]
    mixed = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 30))) for _ in range(n)]
    return mixed + ["".join(pick.choice("abcdeinorst ") for _ in range(pick.randrange(1, 80))) for _ in range(n)]


def test_ids_equal_the_library(library):
    with open(PATH, "rb") as file:
        encoder = pieces.MergePieces(file.read())
    texts = random_texts(4000)
    for text, found in zip(texts, encoder.encode(texts)):
        ids = library.encode(text)
        assert found == ids, text
        assert encoder.decode(ids) == library.decode(ids), text
    pick = random.Random(8)
    for _ in range(2000):
        ids = [pick.choice([pick.randrange(3, 259), pick.randrange(3, 32000)]) for _ in range(pick.randrange(12))]
        if not any(a in encoder.byte_of for a in ids):
            assert encoder.decode(ids) == library.decode(ids), ids


def test_odd_documents(odd_docs, odd_texts, library):
    rows = pieces.piece_round_trip(odd_docs, PATH).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        ids = library.encode(odd_texts[r["doc_id"]] or "")
        listed = ",".join(map(str, ids)).encode()
        expected = (len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest())
        assert tuple(r)[1:] == expected, r["doc_id"]
    assert pieces.piece_round_trip(odd_docs.limit(0), PATH).count() == 0


def test_encoded_column_decodes(odd_docs, library):
    model = pieces.share_pieces(odd_docs.sparkSession, PATH)
    encoded = odd_docs.withColumn("ids", pieces.encode_pieces(odd_docs["text"], model))
    for r in encoded.select("text", "ids", pieces.decode_pieces(encoded["ids"], model).alias("read")).collect():
        assert r["ids"] == library.encode(r["text"] or "")
        assert r["read"] == library.decode(r["ids"])


def test_long_runs_without_a_border(library):
    with open(PATH, "rb") as file:
        encoder = pieces.MergePieces(file.read())
    texts = ["ab" * 50_000, " " * 30_001, "=" * 20_000, "e" * 40_001]
    assert list(encoder.encode(texts)) == library.encode(texts)
    assert max(map(len, encoder.new), default=0) <= pieces.LONGEST_REMEMBERED
