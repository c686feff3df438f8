"""BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends in exactly one token.  A token can
be that last one if it ends there and is compatible with the last token of the
prefix before it: merging the two side by side would leave them as they are.
An automaton over the vocabulary yields the tokens ending at each place, one
pass stores the last token of each prefix, and the back-pointers from the end
of the word spell its ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import read_landed

WORD_END = "</w>"
#: Stands for the word end in the automaton, as one character that no byte maps to.
END = "\ue000"
#: White space as the vocabulary's pattern takes it.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECES = regex.compile("'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^" + WHITE + "\\p{L}\\p{N}]+")
#: Words whose ids, and token pairs whose compatibility, a Python worker remembers (under 100 MB);
#: older words are forgotten by halves.
REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordBpe:
    """An encoder for vocabularies with word ends: lower case, white space dropped."""

    def __init__(self, definition: str):
        """``definition``: the text of the vocabulary's JSON file."""
        whole = json.loads(definition)
        ids = whole["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.bytes = byte_characters()
        self.rank, self.born, self.halves = {}, {}, {}
        for rank, pair in enumerate(whole["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            made = ids[a + b]
            self.rank[ids[a], ids[b]] = rank
            self.born[made], self.halves[made] = rank, (ids[a], ids[b])
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            read = token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token
            self.automaton.add_word(read, (i, len(read)))
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """The tokens that stand at one edge while ``token`` is merged together, each with its first and last rank."""
        found, until = [], float("inf")
        while True:
            since = self.born.get(token, -1)
            found.append((token, since, until))
            if token not in self.halves:
                return found
            token, until = self.halves[token][side], since

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens side by side gives exactly these two tokens.

        It does unless some merge across the border comes first: both its parts
        must stand at the border at the same time.  Of equal merges the one
        further left comes first.
        """
        known = self.fits.get((left, right))
        if known is None:
            known = True
            for a, a_since, a_until in self._edge(left, 1):
                for b, b_since, b_until in self._edge(right, 0):
                    rank = self.rank.get((a, b))
                    if rank is not None:
                        at = max(rank, a_since, b_since)
                        if at < a_until and at <= b_until:
                            known = False
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word (without white space)."""
        read = "".join([self.bytes[b] for b in word.encode("utf-8", "surrogatepass")]) + END
        last: list[tuple[int, int] | None] = [None] * (len(read) + 1)
        for end, (token, length) in self.automaton.iter(read):
            start = end + 1 - length
            if last[end + 1] is None and (start == 0 or last[start] is not None and self.compatible(last[start][0], token)):
                last[end + 1] = (token, start)
        ids, at = [], len(read)
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]

    def _remember(self, word: str) -> bytes:
        found = self.old.get(word)
        if found is None:
            found = np.array(self.word_ids(word), dtype="<u4").tobytes()
        if len(self.new) >= REMEMBERED // 2:
            self.old, self.new = self.new, {}
        self.new[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit numbers; none for null."""
        out = []
        for i, part in enumerate(self.specials.split(text or "")):
            if i % 2:
                out.append(np.array([self.special[part]], dtype="<u4").tobytes())
                continue
            plain = unicodedata.normalize("NFC", part)
            # A sigma is lowered alike everywhere, also at the end of a word.
            plain = "σ".join(p.lower() for p in plain.split("Σ"))
            new, remember = self.new.get, self._remember
            out += [new(w) or remember(w) for w in PIECES.findall(plain)]
        return np.frombuffer(b"".join(out), dtype="<u4")

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` joined by spaces, as this vocabulary (which names no decoder) is read back."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _loaded(shared) -> WordBpe:
    """The encoder of this Python worker; the broadcast value keeps it from task to task."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = WordBpe(held["definition"])
    return held["encoder"]


def share_vocabulary(spark: SparkSession, path: str):
    """The vocabulary file at ``path``, sent once to every executor (a few MB, whatever the corpus)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def encode_texts(text: Column, vocabulary) -> Column:
    """The ids of a text column as an array; empty for null.  ``vocabulary`` comes from ``share_vocabulary``."""

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _loaded(vocabulary)
        for texts in batches:
            ids = [encoder.encode(t.as_py()).view(np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.zeros(0, dtype=np.int32))

    return F.arrow_udf(each, "array<int>")(text)


def decode_ids(ids: Column, vocabulary) -> Column:
    """The text that ids stand for; null for null."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _loaded(vocabulary)
        for rows in batches:
            yield pd.Series([None if r is None else encoder.decode(np.asarray(r).tolist()) for r in rows], dtype=object)

    return F.pandas_udf(each, "string")(ids)


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with a further column ``token_ids`` (replacing one of that name); every row stays."""
    return docs.withColumn("token_ids", encode_texts(F.col(text), share_vocabulary(docs.sparkSession, path)))


def encode_round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them.

    Encoding, decoding and hashing run in one pass, so the ids do not travel
    between Python and the JVM.
    """
    vocabulary = share_vocabulary(docs.sparkSession, path)

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _loaded(vocabulary)
        for texts in batches:
            rows = []
            for t in texts:
                ids = encoder.encode(t)
                decoded = encoder.decode(ids.tolist()).encode("utf-8")
                rows.append((ids.size, hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = F.pandas_udf(each, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Token count and digests of every landed document; ``path`` defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    return encode_round_trip(read_landed(spark, folder, "documents"), path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
