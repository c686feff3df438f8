"""BPE ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from genefold.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    plain = Tokenizer.from_file(PATH)
    plain.no_truncation()
    plain.no_padding()
    return plain


def random_texts(n: int) -> list[str]:
    """Made-up strings that mix scripts, marks, spaces of all kinds, digits, punctuation and special tokens."""
    pick = random.Random(3)
    parts = ["the", "ing", "AbC", "'s", "'LL", "’s", " ", "  ", "\t", "\n", "\x1c", "\x85", "\xa0", "​", "　", "é", "é", "İ", "ẞ", "ß", "ΣΑΣ", "Σ",
             "東京", "한글", "ﷺ", "½", "²", "٣", "Ⅷ", "1", "42", "!", "...", "<|", "<|endoftext|>", "<|startoftext|>", "_", "🙂", "👩‍🔬", "\x00", "﻿", "ǅ", "aaaaaaaaaa", "</w>", "w>"]
    found = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 30))) for _ in range(n)]
    return found + ["".join(pick.choice("abcdeinorst") for _ in range(pick.randrange(1, 60))) for _ in range(n)]


def test_ids_equal_the_library(library):
    with open(PATH, encoding="utf-8") as file:
        encoder = bpe.WordBpe(file.read())
    for text in random_texts(4000):
        ids = library.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text).tolist()
        assert got == ids, text
        assert encoder.decode(got) == library.decode(ids, skip_special_tokens=False), text


def test_odd_documents(odd_docs, odd_texts, library):
    rows = bpe.encode_round_trip(odd_docs, PATH).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        ids = library.encode(odd_texts[r["doc_id"]] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected = (len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert tuple(r)[1:] == expected, r["doc_id"]


def test_encoded_column_decodes(odd_docs, library):
    encoded = bpe.encode_documents(odd_docs, PATH)
    assert encoded.columns == [*odd_docs.columns, "token_ids"]
    back = encoded.select("text", "token_ids", bpe.decode_ids(encoded["token_ids"], bpe.share_vocabulary(odd_docs.sparkSession, PATH)).alias("read"))
    for r in back.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["read"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(odd_docs.limit(0), PATH).count() == 0
