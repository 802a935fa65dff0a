"""Removal of byte strings that occur more than once in a corpus.

A string of ``length`` bytes of one document that also starts anywhere else, in
the same document or another, is repeated, and every byte that a repeated
string covers is removed. Strings are judged on the input.

How it works
    1. Every string picks a short anchor inside itself, the one of smallest
       hash, so equal strings pick equal anchors. Neighbouring strings with the
       same anchor form a snippet.
    2. Snippets whose anchor occurs once are unique. The others are fetched,
       equal ones only once, and dealt to shards by their anchor, so that all
       places of a string meet in one shard.
    3. Each shard sorts the suffixes of its snippets by external induced
       sorting, which finds the strings in common.
    4. An anchor in very many different snippets, such as one inside a common
       line, would fill its shard. Strings around it are told apart by their own
       hashes instead, which are counted over all chunks of the corpus.
    5. Repeated strings are marked in the documents and removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.arrays import LARGEST, RunHasher, byte_symbols, contains, covered, mix, sliding, text_pieces
from quarry.llm.chunks import into_chunks, recurring
from quarry.llm.induced import Suffixes
from quarry.session import fresh_dir, read_table

#: Bytes of a string that must not recur, and of its anchor.
LENGTH = 200
ANCHOR = 48
#: Snippets that one shard sorts, about, as bytes of the corpus.
SHARD_BYTES = 2 << 20
#: Different snippets with one anchor that are sorted together, at most.
MOST_SNIPPETS = 4096

#: A byte that no UTF-8 text holds; it stands between snippets.
BETWEEN = b"\xff"
PLACE_BITS = np.uint64((1 << 24) - 1)


class Snippets:
    """The snippets of one piece of text after another: where their strings start, and their hashes."""

    def __init__(self, length: int, anchor: int) -> None:
        self.length, self.anchor = length, anchor
        self.hasher, self.symbols = RunHasher(), byte_symbols()

    def read(self, data: np.ndarray, offsets: np.ndarray) -> None:
        sums = self.hasher.sums(self.symbols[data])
        runs = self.hasher.runs(sums, self.anchor)
        # Of equal hashes the first counts, so the place stands in the low bits.
        runs = runs & ~PLACE_BITS | np.arange(len(runs), dtype=np.uint64) & PLACE_BITS
        low = sliding(runs, self.length - self.anchor + 1, np.minimum)
        starts = np.arange(len(low))
        inside = np.ones(len(low), dtype=bool)
        for end in offsets[1:-1]:
            inside[max(0, end - self.length + 1) : end] = False
        new = inside & np.concatenate(([True], (low[1:] != low[:-1]) | ~inside[:-1]))[: len(low)]
        last = inside & np.concatenate(((low[1:] != low[:-1]) | ~inside[1:], [True]))[: len(low)]
        self.first, self.last = starts[new], starts[last]
        self.key = mix(low[self.first] & ~PLACE_BITS).view(np.int64)
        self.hash = self.hasher.spans(sums, self.first, self.last + self.length).view(np.int64)


def _listed(length: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        snippets = Snippets(length, anchor)
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            for lo, _, data, offsets in text_pieces(batch.column("text")):
                snippets.read(data, offsets)
                chunk = chunks[lo + np.searchsorted(offsets, snippets.first, side="right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(chunk), pa.array(snippets.key), pa.array(snippets.hash)], ["chunk", "anchor", "snippet"])

    return run


def _fetched(length: int, anchor: int):
    """Bytes of the snippets that a chunk is asked for, each once."""

    def run(docs: pa.Table, asked: pa.Table) -> pa.Table:
        snippets = Snippets(length, anchor)
        asked = asked.sort_by("snippet")
        wanted = asked.column("snippet").to_numpy()
        got, content = [np.zeros(0, dtype=np.int64)], []
        open_ = np.ones(len(wanted), dtype=bool)
        for _, _, data, offsets in text_pieces(docs.column("text")) if len(wanted) else ():
            snippets.read(data, offsets)
            hashes, at = np.unique(snippets.hash, return_index=True)
            at = at[contains(wanted, hashes)]
            place = np.searchsorted(wanted, snippets.hash[at])
            at, place = at[open_[place]], place[open_[place]]
            open_[place] = False
            got.append(place)
            content += [data[a:b].tobytes() for a, b in zip(snippets.first[at], snippets.last[at] + length)]
        rows = asked.take(pa.array(np.concatenate(got)))
        return rows.append_column("content", pa.array(content, pa.binary()))

    return run


def _sorted(length: int):
    """Where repeated strings start in each snippet of a shard, as starts and ends of runs."""

    def run(shard: pa.Table) -> pa.Table:
        content = shard.column("content").to_pylist()
        text = np.frombuffer(BETWEEN.join([*content, b""]), dtype=np.uint8)
        repeated = np.append(Suffixes(text, length).repeated(), False)
        bounds = np.concatenate(([0], np.cumsum([len(c) + 1 for c in content])))
        for k in np.flatnonzero(shard.column("copies").to_numpy() > 1):
            repeated[bounds[k] : bounds[k + 1] - length] = True
        # Strings that reach past their snippet hold the byte between snippets; they are no strings of a text.
        size = np.diff(bounds)
        inner = np.arange(len(text)) - np.repeat(bounds[:-1], size) < np.repeat(size - length, size)
        change = np.flatnonzero(np.diff(np.concatenate(([False], repeated[:-1] & inner, [False])).astype(np.int8)))
        owner = np.searchsorted(bounds, change[::2], side="right") - 1
        hashes = shard.column("snippet").to_numpy()
        return pa.table({"snippet": hashes[owner], "begin": change[::2] - bounds[owner], "end": change[1::2] - bounds[owner]})

    return run


def _strings(length: int, column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of one piece of snippets after another: the hash at each place, whether a string starts there, its row, and its place in the row."""
    hasher, symbols = RunHasher(), byte_symbols()
    for lo, _, data, offsets in text_pieces(column):
        hashes = hasher.runs(hasher.sums(symbols[data]), length)
        size = np.diff(offsets)
        row = np.repeat(np.arange(len(size)), size)[: len(hashes)]
        place = np.arange(len(hashes)) - offsets[row]
        yield hashes.view(np.int64), place + length <= size[row], lo + row, place


def _counted(length: int):
    """Hashes of the strings in snippets, each with the copies of its snippet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, copies = (batch.column(c).to_numpy() for c in ("chunk", "copies"))
            for hashes, starts, row, _ in _strings(length, batch.column("content")):
                row = row[starts]
                yield pa.RecordBatch.from_arrays([pa.array(chunks[row]), pa.array(hashes[starts]), pa.array(copies[row])], ["chunk", "hash", "n"])

    return run


def _recognised(length: int):
    """Where strings of known hashes start in each snippet of a chunk, as starts and ends of runs."""

    def run(snippets: pa.Table, known: pa.Table) -> pa.Table:
        wanted = np.sort(known.column("hash").to_numpy())
        names = snippets.column("snippet").to_numpy()
        found = [(names[:0], names[:0], names[:0])]
        for hashes, starts, row, place in _strings(length, snippets.column("content")):
            hit = starts & contains(wanted, hashes)
            change = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
            first, last = change[::2], change[1::2] - 1
            found.append((names[row[first]], place[first], place[last] + 1))
        return pa.table(dict(zip(("snippet", "begin", "end"), map(np.concatenate, zip(*found)))))

    return run


def _without_strings(length: int, anchor: int):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        snippets = Snippets(length, anchor)
        found = found.sort_by("snippet")
        known, begin, end = (found.column(c).to_numpy() for c in ("snippet", "begin", "end"))
        kept, counts = [], []
        for lo, hi, data, offsets in text_pieces(docs.column("text")):
            gone = np.zeros(len(data), dtype=bool)
            if len(known):
                snippets.read(data, offsets)
                left, right = (np.searchsorted(known, snippets.hash, side=s) for s in ("left", "right"))
                times = right - left
                row = np.arange(times.sum()) + np.repeat(left - np.concatenate(([0], np.cumsum(times)[:-1])), times)
                first = np.repeat(snippets.first, times)
                change = np.bincount(first + begin[row], minlength=len(data) + 1) - np.bincount(first + end[row], minlength=len(data) + 1)
                gone = covered(np.flatnonzero(np.cumsum(change)[:-1] > 0), length, len(data))
            for a, b in zip(offsets, offsets[1:]):
                part = gone[a:b]
                spans = int(part[:1].sum() + (part[1:] & ~part[:-1]).sum())
                counts.append((b - a, int(part.sum()), spans))
                kept.append(data[a:b][~part].tobytes() if spans else data[a:b].tobytes())
        columns = np.array(counts, dtype=np.int64).reshape(-1, 3)
        names = ("n_bytes", "n_removed", "n_spans")
        return pa.table({"doc_id": docs.column("doc_id"), **dict(zip(names, columns.T.copy())), "kept": pa.array(kept, pa.binary())})

    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Each document without the bytes of repeated strings.

    Returns a row for each input row: doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes) and kept, the bytes left, which may cut characters. NULL
    text reads as empty; a repeated row counts as another place. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    rows = into_chunks(docs)
    listed = rows.select("chunk", "text").mapInArrow(_listed(length, anchor), "chunk int, anchor long, snippet long")
    by_anchor, by_snippet = Window.partitionBy("anchor"), Window.partitionBy("anchor", "snippet")
    # Repeats are counted where they are found, so a very common snippet or anchor is a row for each chunk.
    listed.groupBy("chunk", "anchor", "snippet").agg(F.count("*").alias("n")).write.parquet(path := fresh_dir(spark, "listed"))
    listed = spark.read.parquet(path)
    anchors = listed.groupBy("chunk", "anchor").agg(F.sum("n").alias("n")).withColumn("met", F.sum("n").over(by_anchor)).where("met > 1")
    met = listed.join(anchors.select("chunk", "anchor"), ["chunk", "anchor"])
    met = met.select("chunk", "anchor", "snippet", F.sum("n").over(by_snippet).alias("copies"), (F.min("chunk").over(by_snippet) == F.col("chunk")).alias("asked"))
    met.write.parquet(path := fresh_dir(spark, "snippets"))
    met = spark.read.parquet(path)

    by_chunk = rows.groupBy("chunk")
    asked = met.where("asked").drop("asked")
    different = asked.groupBy("chunk", "anchor").agg(F.count("*").alias("n")).withColumn("different", F.sum("n").over(by_anchor))
    common = different.where(F.col("different") > MOST_SNIPPETS).select("chunk", "anchor", F.lit(True).alias("common"))
    asked = asked.join(common, ["chunk", "anchor"], "left").select("chunk", "anchor", "snippet", "copies", F.coalesce("common", F.lit(False)).alias("common"))
    fields = "chunk int, anchor long, snippet long, copies long, common boolean, content binary"
    by_chunk.cogroup(asked.groupBy("chunk")).applyInArrow(_fetched(length, anchor), fields).write.parquet(path := fresh_dir(spark, "contents"))
    fetched = spark.read.parquet(path)
    shards = max(64, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)
    runs = "snippet long, begin long, end long"
    found = fetched.where("not common").groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInArrow(_sorted(length), runs)
    crowded = fetched.where("common").select("chunk", "snippet", "copies", "content")
    strings = crowded.mapInArrow(_counted(length), "chunk int, hash long, n long").groupBy("chunk", "hash").agg(F.sum("n").alias("n"))
    found = found.union(crowded.groupBy("chunk").cogroup(recurring(strings).groupBy("chunk")).applyInArrow(_recognised(length), runs))
    places = met.select("chunk", "snippet").join(found, "snippet")
    return by_chunk.cogroup(places.groupBy("chunk")).applyInArrow(
        _without_strings(length, anchor), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document once strings of 200 bytes that recur are removed."""
    left = remove_repeated_strings(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
