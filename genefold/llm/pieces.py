"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text starts as its single characters.  An agenda holds every adjacent pair
that spells a piece of the vocabulary, best score first and leftmost first of
equal ones; the top pair is merged and its new neighbours join the agenda,
until none is left.  Characters without a piece become byte pieces.

No piece spans the border between a word and the white space after it, or
between characters that no piece holds together, such as letters and
punctuation.  So a text is merged part by part.  A Python worker remembers the
ids of the parts it has seen, and compares those of new parts with the
sentencepiece library's, many at a time within each Arrow batch.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import read_landed

SPACE = "▁"
#: Parts whose ids a worker remembers, and the longest part it does (together under 100 MB).
REMEMBERED = 400_000
LONGEST_REMEMBERED = 48
#: Characters of text that are split into parts at a time (a longer text is, alone).
CHARACTERS_AT_ONCE = 500_000


class MergePieces:
    """An encoder for one merge-type vocabulary.

    Vocabularies with unused pieces are refused, as their merges are undone again.
    """

    def __init__(self, model: bytes):
        """``model``: the content of the vocabulary's model file."""
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        if any(map(self.library.is_unused, range(size))):
            raise ValueError("vocabularies with unused pieces are not supported")
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        #: What the agenda sorts by: the lowest number has the best score.
        self.order = {self.pieces[i]: -self.library.get_score(i) for i in plain}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        ascii_bytes = {i: chr(b) for b, i in enumerate(self.byte_ids[:128]) if self.library.is_byte(i)}
        #: Bytes of longer characters, which only spell something together with their neighbours.
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids) if b >= 128 and self.library.is_byte(i)}
        self.spelled = [ascii_bytes.get(i, piece.replace(SPACE, " ")) for i, piece in enumerate(self.pieces)]
        self.parts = re.compile(self._part_pattern(), re.DOTALL)
        self.new: dict[str, list[int]] = {}
        self.old: dict[str, list[int]] = {}

    def _part_pattern(self) -> str:
        """Parts of a text that no piece reaches beyond: white space, then characters of one set.

        The sets are the largest one whose characters share pieces, the other
        characters of longer pieces, and the rest.
        """
        longer = [p.lstrip(SPACE) for p in self.ids if len(p) > 1]
        if any(SPACE in p for p in longer):
            return ".+"
        sets: dict[str, set[str]] = {}
        for piece in longer:
            shared = set(piece).union(*[sets.get(c, ()) for c in piece])
            if piece and len(shared) > len(sets.get(piece[0], ())):
                sets.update(dict.fromkeys(shared, shared))
        largest = max(sets.values(), key=len, default=set())
        one, other = ("".join(map(re.escape, sorted(s))) for s in (largest, sets.keys() - largest))
        classes = [f"{SPACE}*[{s}]+" for s in (one, other) if s]
        return "|".join([*classes, f"{SPACE}+", f"[^{SPACE}{one}{other}]+"])

    def merge(self, part: str) -> list[int]:
        """The ids of one part of a normalised text."""
        order, symbols, end = self.order, list(part), len(part)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(order[pair], at, pair) for at in range(end - 1) if (pair := part[at : at + 2]) in order]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # One of the two symbols may have been merged elsewhere since the pair was noted.
            if right == end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                longer = pair + symbols[following]
                if longer in order:
                    heappush(agenda, (order[longer], left, longer))
            previous = before[left]
            if previous >= 0:
                longer = symbols[previous] + pair
                if longer in order:
                    heappush(agenda, (order[longer], previous, longer))
        found = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += [self.byte_ids[b] for b in symbol.encode("utf-8")]
        return found

    def _learn(self, parts: list[str]) -> dict[str, list[int]]:
        """The ids of parts, merged here and compared with the library's.

        A line break, which no piece holds, keeps the library's leading space
        away from the part.
        """
        found = {part: self.merge(part) for part in parts}
        lead = len(self.library.encode("\n"))
        for part, ids in zip(parts, self.library.encode(["\n" + part for part in parts])):
            if ids[lead:] != found[part]:
                raise ValueError(f"the sentencepiece library encodes {part[:80]!r} in another way")
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """The ids of each text in turn, without begin or end; none for null."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text or "")
            if size >= CHARACTERS_AT_ONCE:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        yield from self._encode_together(waiting)

    def _encode_together(self, texts: list[str | None]) -> Iterator[list[int]]:
        split = [self.parts.findall(self.library.normalize(text or "")) for text in texts]
        needed = set().union(*split)
        known = {part: ids for part in needed if (ids := self.new.get(part) or self.old.get(part))}
        known |= self._learn([part for part in needed if part not in known])
        if len(self.new) >= REMEMBERED // 2:
            self.old, self.new = self.new, {}
        self.new.update((part, ids) for part, ids in known.items() if len(part) <= LONGEST_REMEMBERED)
        for parts in split:
            yield list(chain.from_iterable(map(known.__getitem__, parts)))

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space that encoding puts before the first word."""
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join(map(self.spelled.__getitem__, ids))
        else:
            spelled = [bytes([self.byte_of[i]]) if i in self.byte_of else self.spelled[i].encode("utf-8") for i in ids]
            text = b"".join(spelled).decode("utf-8", "replace")
        return text[1:] if ids and self.pieces[ids[0]].startswith(SPACE) else text


def share_pieces(spark: SparkSession, path: str):
    """The model file at ``path``, sent once to every executor (under 1 MB, whatever the corpus)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast({"model": file.read()})


def _loaded(shared) -> MergePieces:
    """The encoder of this Python worker; the broadcast value keeps it from task to task."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = MergePieces(held["model"])
    return held["encoder"]


def encode_pieces(text: Column, model) -> Column:
    """The ids of a text column as an array; empty for null.  ``model`` comes from ``share_pieces``."""

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _loaded(model)
        for texts in batches:
            ids = [np.array(i, dtype=np.int32) for i in encoder.encode(t.as_py() for t in texts)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.zeros(0, dtype=np.int32))

    return F.arrow_udf(each, "array<int>")(text)


def decode_pieces(ids: Column, model) -> Column:
    """The text that an array of ids stands for; null for null."""

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _loaded(model)
        for rows in batches:
            yield pa.array([None if r is None else encoder.decode(r) for r in rows.to_pylist()], pa.string())

    return F.arrow_udf(each, "string")(ids)


def piece_round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them.

    One row per row of ``docs`` (repeated ones too), with doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by commas) and decoded_sha256.  Null
    and empty texts have no ids and an empty decoded text; texts of any length
    are encoded whole; an empty table gives an empty result.  Other columns of
    ``docs`` are not read.
    """
    model = share_pieces(docs.sparkSession, path)

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _loaded(model)
        for texts in batches:
            rows = []
            for ids in encoder.encode(texts):
                listed, decoded = ",".join(map(str, ids)), encoder.decode(ids)
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = F.pandas_udf(each, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_pieces(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Piece count and digests of every landed document; ``path`` defaults to ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    return piece_round_trip(read_landed(spark, folder, "documents"), path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
