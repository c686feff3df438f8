"""Substring de-duplication: drop word windows that occur more than once in the corpus.

Counting every window exactly would move the whole corpus through a shuffle.  A
first pass therefore fills a count-min sketch: each window is represented by the
smallest hash among its word runs of ``GRAM`` words, and neighbouring windows
share it, so few cells are touched.  A window occurs at most as often as its
smallest run, and a cell counts at least as high, so an estimate of one proves
that the window is unique.  The second pass groups only the windows estimated
as repeated, exactly: by two independent hashes of all their words, 128 bits
together.  Long shared passages are grouped in stretches of several windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genefold.llm.common import read_landed, short_batches, stored

WINDOW = 35
#: Words in the runs that stand for a window in the sketch.
GRAM = 20
DEPTH = 2
#: Each row of the sketch has a power of two of cells between these exponents, about one for
#: every six characters of text.  The largest sketch is 2 x 128 MB of bits.
CELL_BITS = (16, 30)
#: Cells (2 to this power) that are packed into one bitmap on the way to Spark's driver.
BLOCK_BITS = 16
#: Rows that a task gathers before it hands them to Spark.
ROWS_AT_ONCE = 100_000
#: Bytes of remaining text that a task hands to Spark together (a longer text goes alone).
BYTES_AT_ONCE = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _mixed(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _weighted_sums(hashes: np.ndarray) -> np.ndarray:
    sums = np.zeros(hashes.size + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_BASE, hashes.size), out=sums[1:])
    return sums


def _first_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` neighbouring values the place of the smallest, the first of equal ones."""
    low, places, reach = values, np.arange(values.size), 1
    while reach < width:
        by = min(reach, width - reach)
        later = low[by:] < low[:-by]
        low, places = np.where(later, low[by:], low[:-by]), np.where(later, places[by:], places[:-by])
        reach += by
    return places


class Windows:
    """Two independent hashes of all word windows of a text, from sums of word hashes weighted by place."""

    def __init__(self, text: bytes, window: int):
        words = text.split()
        n = self.n_words = len(words)
        self.size = max(0, n - window + 1)
        if self.size:
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), dtype=np.uint64).reshape(n, 2)
            self.sums = _weighted_sums(hashes[:, 0])
            self.others = hashes[:, 1]
            self.back = _powers(_INVERSE, n)
            self.window = window

    def hashes(self, width: int) -> np.ndarray:
        sums = self.sums[width:] - self.sums[: -width]
        return _mixed(sums * self.back[: sums.size], 0xBF58476D1CE4E5B9)

    def spans(self, first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """Both hashes of the words from each place in ``first`` up to the one before ``end``."""
        return [_mixed((sums[end] - sums[first]) * self.back[first], 0xBF58476D1CE4E5B9).view(np.int64)
                for sums in (self.sums, _weighted_sums(self.others))]

    def smallest_runs(self) -> np.ndarray:
        """For each window the place of the run with the smallest hash, the first of equal ones."""
        gram = min(GRAM, self.window)
        self.runs = self.hashes(gram)
        return _first_minima(self.runs, self.window - gram + 1)


def _cells(runs: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each run in every row of the sketch; rows lie one behind the other."""
    factors = (0x94D049BB133111EB, 0xD6E8FEB86659FD93)
    return [(_mixed(runs, factors[row]) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits) for row in range(DEPTH)]


def _bitmap(cells: DataFrame, size: int) -> np.ndarray:
    """One bit for each of ``size`` cells, set for those in column ``cell``; Spark packs them block by block."""

    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for blocks in batches:
            packed = []
            for offsets in blocks:
                marks = np.zeros(1 << BLOCK_BITS, dtype=bool)
                marks[np.asarray(offsets)] = True
                packed.append(np.packbits(marks, bitorder="little").tobytes())
            yield pd.Series(packed, dtype=object)

    blocks = (
        cells.select(F.shiftright("cell", BLOCK_BITS).alias("block"), (F.col("cell") % (1 << BLOCK_BITS)).cast("int").alias("offset"))
        .groupBy("block").agg(F.collect_set("offset").alias("offsets"))
        .select("block", F.pandas_udf(pack, "binary")("offsets").alias("bitmap"))
    )
    bitmap = np.zeros(size // 8, dtype=np.uint8)
    step = (1 << BLOCK_BITS) // 8
    for row in blocks.toLocalIterator():
        bitmap[row["block"] * step : (row["block"] + 1) * step] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return bitmap


def _in_bitmap(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


class KeyFilter:
    """A bitmap that holds for the columns of all rows of a table and for few others.

    Rows that it does not hold for need no join with the table, so their texts
    need not be shuffled.
    """

    def __init__(self, keys: DataFrame):
        bits = min(CELL_BITS[1], max(CELL_BITS[0], (16 * keys.count()).bit_length()))
        self.cell = F.shiftrightunsigned(F.xxhash64(*keys.columns), 64 - bits)
        self.shared = keys.sparkSession.sparkContext.broadcast(_bitmap(keys.select(self.cell.alias("cell")), 1 << bits))

    def holds(self) -> Column:
        shared = self.shared

        def test(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for cells in batches:
                yield pd.Series(_in_bitmap(shared.value, cells.to_numpy()))

        return F.pandas_udf(test, "boolean")(self.cell)


def _unmarked(batch: pa.RecordBatch, bitmap: np.ndarray) -> list[int]:
    """Places of the rows that have no ``cell``, or one that is not set in ``bitmap``."""
    cells = batch.column("cell")
    marked = _in_bitmap(bitmap, cells.fill_null(0).to_numpy()) & cells.is_valid().to_numpy(zero_copy_only=False)
    return np.nonzero(~marked)[0].tolist()


def _each_once(batch: pa.RecordBatch, chosen: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Key and text of the rows whose ``cell`` is set in the bitmap ``chosen``."""
    for i in np.nonzero(_in_bitmap(chosen, batch.column("cell").to_numpy()))[0].tolist():
        yield batch.column("key")[i].as_py(), batch.column("text")[i].as_py()


def repeated_cells(texts: DataFrame, once: Broadcast, window: int = WINDOW) -> tuple[int, np.ndarray]:
    """The merged sketch of column ``text``: its cell bits, and a bitmap of the cells that count two or more."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(CELL_BITS[1], max(CELL_BITS[0], int(size // 8).bit_length()))

    def merged(found: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_pydict({"cell": cells, "seen": np.minimum(counts, 2).astype(np.int32)})

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            for _, text in _each_once(batch, once.value):
                w = Windows(text, window)
                if w.size:
                    places = np.unique(w.smallest_runs())
                    found += _cells(w.runs[places], bits)
                    n += DEPTH * places.size
                if n >= ROWS_AT_ONCE:
                    yield merged(found)
                    found, n = [], 0
        if found:
            yield merged(found)

    high = (
        texts.mapInArrow(sketch, "cell long, seen int")
        .groupBy("cell").agg(F.sum("seen").alias("seen")).filter("seen > 1")
    )
    return bits, _bitmap(high, DEPTH << bits)


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First start and length of each stretch of neighbouring windows that share their smallest run."""
    first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    return first, np.diff(np.append(first, places.size))


def _spots(key: bytes, starts: np.ndarray) -> np.ndarray:
    """A number for each place in the text ``key``."""
    return _mixed(np.uint64(int.from_bytes(key[:8], "little")) + starts.astype(np.uint64) * np.uint64(_BASE), 0x94D049BB133111EB)


def repeated_windows(texts: DataFrame, once: Broadcast, window: int = WINDOW) -> DataFrame:
    """``key`` and ``starts``, the sorted word places where repeated windows start, for the texts that hold any.

    ``texts`` has ``key`` and ``text`` (both binary), and ``cell``: only rows whose cell is set in the bitmap
    ``once`` count.  They hold each different text once; further copies of a text that has some do no harm.

    Neighbouring windows with the same smallest run form a stretch.  A passage that texts share consists of
    equal stretches but for its ends, so stretches are grouped first: all windows of a repeated one are repeated.
    Single windows are then grouped for one text of each different stretch, which finds the rest.
    """
    spark = texts.sparkSession
    bits, bitmap = repeated_cells(texts, once, window)
    shared = spark.sparkContext.broadcast(bitmap)

    def suspects(chosen: Callable[[bytes, Windows, np.ndarray, np.ndarray], list[np.ndarray]], columns: list[str]):
        """A pass over the texts: ``chosen`` turns the stretches estimated as repeated into columns."""

        def gathered(found: list[tuple[bytes, list[np.ndarray]]]) -> pa.RecordBatch:
            keys = [key for key, parts in found for _ in range(parts[0].size)]
            rows = [np.concatenate(part) for part in zip(*(parts for _, parts in found))]
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *map(pa.array, rows)], ["key", *columns])

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            high, found, n = shared.value, [], 0
            for batch in batches:
                for key, text in _each_once(batch, once.value):
                    w = Windows(text, window)
                    if not w.size:
                        continue
                    places = w.smallest_runs()
                    first, length = _stretches(places)
                    runs = w.runs[places[first]]
                    twice = np.ones(runs.size, dtype=bool)
                    for cells in _cells(runs, bits):
                        twice &= _in_bitmap(high, cells)
                    if not twice.any():
                        continue
                    del w.runs, places, runs
                    parts = chosen(key, w, first[twice], length[twice])
                    if parts[0].size:
                        found.append((key, parts))
                        n += parts[0].size
                    if n >= ROWS_AT_ONCE:
                        yield gathered(found)
                        found, n = [], 0
            if found:
                yield gathered(found)

        return each

    def whole(key: bytes, w: Windows, first: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
        end = first + length + (window - 1)
        return [*w.spans(first, end), _spots(key, first).view(np.int64), first.astype(np.int32), length.astype(np.int32)]

    stretches = stored(texts.mapInArrow(suspects(whole, ["hash", "other", "spot", "start", "length"]),
                                        "key binary, hash long, other long, spot long, start int, length int"), "stretches")
    different = stored(stretches.groupBy("hash", "other").agg(F.count("*").alias("n"), F.min("spot").alias("spot")), "different-stretches")
    spot_bits = min(CELL_BITS[1], max(CELL_BITS[0], (16 * different.count()).bit_length()))
    # Holds for one place of each different stretch and for few others, which do no harm.
    spots = spark.sparkContext.broadcast(
        _bitmap(different.select(F.shiftrightunsigned("spot", 64 - spot_bits).alias("cell")), 1 << spot_bits))

    def single(key: bytes, w: Windows, first: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
        held = _in_bitmap(spots.value, (_spots(key, first) >> np.uint64(64 - spot_bits)).astype(np.int64))
        first, length = first[held], length[held]
        starts = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        if not starts.size:
            return [starts]
        return [*w.spans(starts, starts + window), starts.astype(np.int32)]

    windows = stored(texts.mapInArrow(suspects(single, ["hash", "other", "start"]), "key binary, hash long, other long, start int"), "repeated-windows")
    # From a written table, the joins can deal the places of one frequent window or stretch out to several tasks.
    twice = stored(windows.groupBy("hash", "other").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "frequent-windows")
    found = windows.join(twice, ["hash", "other"], "left_semi").select("key", "start", F.lit(1).alias("length")).union(
        stretches.join(different.filter("n > 1"), ["hash", "other"], "left_semi").select("key", "start", "length"))
    starts = F.flatten(F.transform(F.collect_list(F.struct("start", "length")), lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return found.groupBy("key").agg(F.sort_array(F.array_distinct(starts)).alias("starts"))


def _kept_words(window: int, losing: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From doc_id, text, starts and copied to doc_id, n_words, n_removed and the words left.

    Rows whose ``cell`` is set in the bitmap ``losing`` are left out.
    """

    def one(text: bytes, starts: np.ndarray | None, copied: bool) -> tuple[int, int, bytes]:
        words = text.split()
        n = len(words)
        if copied and n >= window:
            return n, n, b""
        if starts is None or not len(starts):
            return n, 0, b" ".join(words)
        edges = np.zeros(n + 1, dtype=np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + window, -1)
        kept = np.nonzero(np.cumsum(edges[:n]) == 0)[0].tolist()
        return n, n - len(kept), b" ".join([words[i] for i in kept])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, places, copies, _ = batch.columns
            chosen = _unmarked(batch, losing.value)
            rows, size = [], 0
            for done, i in enumerate(chosen, 1):
                starts = places[i].values.to_numpy() if places[i].is_valid else None
                rows.append(one(texts[i].as_py(), starts, copies[i].as_py()))
                size += len(rows[-1][2])
                if size >= BYTES_AT_ONCE or done == len(chosen):
                    parts = [pa.array(part, kind) for part, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(chosen[done - len(rows):done])), *parts], ["doc_id", "n_words", "n_removed", "kept"])
                    rows, size = [], 0

    return each


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) of every document.

    A word goes if any window of ``window`` words over it also starts anywhere
    else in the corpus, in the same document or another; all windows are judged
    on the texts as they came.  Null and short texts lose nothing; repeated rows
    are copies, so they lose every word.  Further columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("key"))
    different = stored(rows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")), "different-texts")
    copies = different.filter("n > 1").select("key", F.lit(True).alias("copied"))
    # One copy of each text is enough to find its windows elsewhere.  The bitmap may hold for a few more copies: their
    # windows are repeated anyway.
    first = KeyFilter(different.select("key", "doc_id"))
    content = F.col("text").cast("binary").alias("text")
    once = rows.select("key", content, first.cell.alias("cell"))
    # From a written table, the join can deal the copies of one text out to several tasks.
    with short_batches(docs.sparkSession):
        found = stored(repeated_windows(once, first.shared, window).join(copies, "key", "full"), "removals")
    # Texts that lose nothing stay where they were read; only the others are shuffled to meet their places.
    losing = KeyFilter(found.select("key"))
    marked = rows.filter(losing.holds()).join(found, "key", "left").select(
        "doc_id", content, "starts", F.coalesce("copied", F.lit(False)).alias("copied"), F.lit(None).cast("long").alias("cell"))
    # The step that writes their words picks them, so that a task holds them in one Python worker, not in two.
    whole = rows.select(
        "doc_id", content, F.lit(None).cast("array<int>").alias("starts"), F.lit(False).alias("copied"), losing.cell.alias("cell"))
    result = marked.union(whole)
    columns = StructType([result.schema["doc_id"]]).add("n_words", "long").add("n_removed", "long").add("kept", "binary")
    return result.mapInArrow(_kept_words(window, losing.shared), columns).withColumn("kept", F.col("kept").cast("string"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of what is left of every landed document."""
    return remove_repeats(read_landed(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
