"""Finding benchmark passages in documents with Wu-Manber search over words.

A window is a run of ``window`` words of a benchmark item; an item of fewer
words is one window. All windows of one length are searched for together:

    * A shift table tells for each block of two words how far it stands, at
      least, from the end of any window. Places that no window can end at are
      skipped, so ordinary text is looked at once in ``window - 1`` words.
    * Where a window may end, the hash of the words before selects the window.
    * Its text is compared with the document's, byte by byte.

Many stretches of text are searched at the same time, each with its own place.

Windows go to the tasks in parts of bounded size, with a pass over the
documents for each part, so a benchmark of any size can be searched for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import RunHasher, byte_class, byte_symbols, covered, text_pieces, word_spans
from quarry.session import fresh_dir, read_table

WINDOW = 10
#: Letters and digits of ASCII, and all other characters, form words; A-Z count as small letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words of the benchmark that are sent to the tasks at once, and in one stretch of an item.
PART_WORDS = 500_000
STRETCH = 4096
#: Words searched from one place, and occurrences compared at once.
LANE = 256
COMPARED_AT_ONCE = 1 << 16
SHIFT_BITS = 20


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts``, one run after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Words:
    """The words of some texts: hashes, rows, and their bytes with one blank between them."""

    def __init__(self) -> None:
        self.hasher, self.symbols = RunHasher(), byte_symbols()
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def read(self, data: np.ndarray, offsets: np.ndarray) -> None:
        data = self.lower[data]
        starts, ends, self.row = word_spans(data, offsets, BETWEEN_WORDS)
        self.sums = self.hasher.sums(self.hasher.spans(self.hasher.sums(self.symbols[data]), starts, ends))
        self.at = np.concatenate(([0], np.cumsum(ends - starts + 1)))
        self.text = np.full(self.at[-1], 32, dtype=np.uint8)
        inside = np.ones(self.at[-1], dtype=bool)
        inside[self.at[1:] - 1] = False
        self.text[inside] = data[~BETWEEN_WORDS[data]]
        self.bounds = np.searchsorted(self.row, np.arange(len(offsets)))

    def hashes(self, first: np.ndarray, length: int) -> np.ndarray:
        return self.hasher.spans(self.sums, first, first + length)


class Windows:
    """Windows of one length, ready to be searched for."""

    def __init__(self, words: Words, first: np.ndarray, length: int) -> None:
        """``first`` holds the place of each window's first word; the row there is its item."""
        self.length, self.block = length, min(2, length)
        self.shifts = np.full(1 << SHIFT_BITS, length - self.block + 1, dtype=np.int64)
        for before_end in range(length - self.block, -1, -1):
            self.shifts[self._slot(words, first + length - self.block - before_end)] = before_end
        hashes = words.hashes(first, length)
        order = np.lexsort((words.row[first], hashes))
        first, hashes = first[order], hashes[order]
        self.hashes, at = np.unique(hashes, return_index=True)
        self.items, self.item_bounds = words.row[first], np.append(at, len(first))
        self.sizes = words.at[first[at] + length] - words.at[first[at]]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = words.text[_ranges(words.at[first[at]], self.sizes)]

    def _slot(self, words: Words, first: np.ndarray) -> np.ndarray:
        return (words.hashes(first, self.block) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of every window that occurs in ``words``."""
        size = np.diff(words.bounds) - self.length + 1
        lanes = np.maximum(0, -(-size // LANE))
        begin = np.repeat(words.bounds[:-1] + self.length - 1, lanes) + LANE * _ranges(np.zeros(len(lanes), dtype=np.int64), lanes)
        end = np.minimum(begin + LANE, np.repeat(words.bounds[1:], lanes))
        last = [np.zeros(0, dtype=np.int64)]
        while len(begin):
            shift = self.shifts[self._slot(words, begin - self.block + 1)]
            last.append(begin[shift == 0])
            begin = begin + np.maximum(shift, 1)
            begin, end = begin[begin < end], end[begin < end]
        first = np.concatenate(last) - self.length + 1
        hashes = words.hashes(first, self.length)
        window = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        same = self.hashes[window] == hashes
        first, window = first[same], window[same]
        equal = [np.zeros(0, dtype=bool)]
        for lo in range(0, len(first), COMPARED_AT_ONCE):
            equal.append(self._equal(words, first[lo : lo + COMPARED_AT_ONCE], window[lo : lo + COMPARED_AT_ONCE]))
        equal = np.concatenate(equal)
        return first[equal], window[equal]

    def _equal(self, words: Words, first: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Whether the words from ``first`` are spelt as the window is."""
        sizes = words.at[first + self.length] - words.at[first]
        equal = sizes == self.sizes[window]
        some = np.flatnonzero(equal)
        here, there = _ranges(words.at[first[some]], sizes[some]), _ranges(self.starts[window[some]], sizes[some])
        differ = np.concatenate(([0], np.cumsum(words.text[here] != self.text[there])))
        ends = np.cumsum(sizes[some])
        equal[some] = differ[ends] == differ[ends - sizes[some]]
        return equal


def compile_windows(stretches: pa.Table, window: int) -> tuple[list[Windows], list[str]]:
    """Windows of stretches of items (item, text), by length, and each stretch's item."""
    lengths: list[Windows] = []
    words = Words()
    # One piece, so that a row's number is that of its stretch.
    for _, _, data, offsets in text_pieces(stretches.column("text").combine_chunks(), 1 << 60):
        words.read(data, offsets)
        size = np.diff(words.bounds)
        for length in np.unique(np.minimum(size[size > 0], window)).tolist():
            chosen = np.flatnonzero(size >= window if length == window else size == length)
            first = _ranges(words.bounds[chosen], size[chosen] - length + 1)
            lengths.append(Windows(words, first, length))
    return lengths, stretches.column("item").to_pylist()


FOUND = "doc_id long, text_hash long, places array<struct<start:int,end:int>>, items array<string>"
PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _search(lengths: list[Windows], names: list[str]):
    """Hit words and items of every document that holds a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            for lo, _, data, offsets in text_pieces(batch.column("text")):
                words.read(data, offsets)
                hit = np.zeros(len(words.row), dtype=bool)
                rows, items = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
                for windows in lengths:
                    first, window = windows.find(words)
                    hit |= covered(first, windows.length, len(hit))
                    pairs = np.unique(np.stack((words.row[first], window)), axis=1)
                    count = np.diff(windows.item_bounds)[pairs[1]]
                    rows.append(np.repeat(pairs[0], count))
                    items.append(windows.items[_ranges(windows.item_bounds[pairs[1]], count)])
                row, item = np.unique(np.stack((np.concatenate(rows), np.concatenate(items))), axis=1)
                with_hits = np.unique(row)
                edges = np.searchsorted(row, [*with_hits, len(offsets)])
                places = []
                for k in with_hits.tolist():
                    change = np.flatnonzero(np.diff(hit[words.bounds[k] : words.bounds[k + 1]], prepend=False, append=False))
                    places.append([{"start": a, "end": b} for a, b in change.reshape(-1, 2).tolist()])
                named = [sorted({names[i] for i in item[a:b].tolist()}) for a, b in zip(edges, edges[1:])]
                keep = [batch.column(c).take(pa.array(lo + with_hits)) for c in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays(
                    [*keep, pa.array(places, PLACES), pa.array(named, pa.list_(pa.string()))], ["doc_id", "text_hash", "places", "items"]
                )

    return run


def _stretches(benchmark: DataFrame, window: int) -> DataFrame:
    """Items as (item, text, size) of bounded size, which overlap so that no window is cut."""
    words = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - window), F.lit(STRETCH))
    some = items.select("item", "words", F.explode(starts).alias("start")).withColumn("words", F.slice("words", F.col("start") + 1, STRETCH + window - 1))
    return some.select("item", F.array_join("words", " ").alias("text"), F.size("words").alias("size")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where each document repeats the benchmark.

    Returns a row for each input row: doc_id; n_words; places, the runs of
    words (start, end; from 0, end exclusive) inside occurrences of windows;
    n_hit, the words in them; and items, the ids of the items found, in order
    of their text. NULL text has no words; items without words are never
    found; repeated items count once, and those with a NULL id as one item with
    an empty name. Other columns are ignored.
    """
    spark = docs.sparkSession
    _stretches(benchmark, window).write.parquet(path := fresh_dir(spark, "windows"))
    stretches = spark.read.parquet(path)
    parts = max(1, -(-(stretches.agg(F.sum("size")).first()[0] or 0) // PART_WORDS))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    found = None
    for part in range(parts):
        some = stretches.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).select("item", "text").toArrow()
        hits = texts.mapInArrow(_search(*compile_windows(some, window)), FOUND)
        found = hits if found is None else found.union(hits)
    # Equal rows have equal findings, which the sets keep once.
    found = found.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.flatten(F.collect_set("places"))).alias("places"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    rows = texts.select("doc_id", "text_hash", F.coalesce(F.regexp_count(F.translate("text", CAPITALS, SMALL), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    on = rows.doc_id.eqNullSafe(found.doc_id) & (rows.text_hash == found.text_hash)
    joined = rows.join(found, on, "left").select(rows.doc_id, "n_words", "places", "items")
    # Places of different parts may overlap: each counts from where those before it end.
    end = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    add = lambda sofar, p: F.struct(
        (sofar["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["start"], sofar["end"]))).alias("n"), F.greatest(sofar["end"], p["end"]).alias("end")
    )
    n_hit = F.coalesce(F.aggregate("places", end, add)["n"], F.lit(0)).cast("long")
    none = F.array().cast("array<string>")
    return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), "places", F.coalesce("items", none).alias("items"))


def documents_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats the benchmark, and a digest of the items it repeats."""
    found = find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
