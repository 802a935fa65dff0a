"""Removal of word passages that occur more than once in a corpus.

A window is a run of ``window`` words of one document. A window whose words
also start anywhere else, in the same document or another, is repeated, and
every word that a repeated window covers is removed. Windows are judged on the
input, not on what is left.

How it works
    1. Every stretch of text chooses a few short phrases of its own as anchors
       (the smallest hash among neighbouring phrases), so a repeated window
       shares an anchor with each of its other places. Anchors that occur once
       are dropped: they confirm that nothing recurs around them.
    2. The recurring phrases of each chunk of documents are compiled into an
       Aho-Corasick automaton over words, and the chunk's documents are
       streamed through it, which locates every occurrence. Windows around an
       occurrence are counted over the corpus.
    3. Windows counted twice or more are sent back to their chunks, where the
       words they cover are removed.

    Automata are sharded by chunk, so each stays small whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import LARGEST, RunHasher, anchors, byte_symbols, contains, covered, sliding, text_pieces, word_spans
from quarry.llm.chunks import into_chunks, recurring
from quarry.session import read_table

#: Words in a window that must not recur, and in the phrases that lead to it.
WINDOW = 35
PHRASE = 8

HASHES = "chunk int, hash long, n long"


class _Words:
    """Word, phrase and window hashes of one piece of text after another."""

    def __init__(self, window: int, phrase: int) -> None:
        self.window, self.phrase = window, phrase
        self.hasher, self.symbols = RunHasher(), byte_symbols()

    def read(self, data: np.ndarray, offsets: np.ndarray) -> None:
        starts, ends, self.row = word_spans(data, offsets)
        self.hash = self.hasher.spans(self.hasher.sums(self.symbols[data]), starts, ends)
        self.sums = self.hasher.sums(self.hash)
        self.phrases = self.hasher.runs(self.sums, self.phrase)
        self.phrases[~self.within(self.phrase)] = LARGEST

    def within(self, length: int) -> np.ndarray:
        """For each run of ``length`` words, whether it lies in one document."""
        return self.row[length - 1 :] == self.row[: max(0, len(self.row) - length + 1)]

    def windows(self) -> np.ndarray:
        return self.hasher.runs(self.sums, self.window)


def _counted(chunks: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Rows (chunk, hash, n) with repeats counted."""
    pairs = np.zeros(sum(map(len, hashes)), dtype=[("chunk", np.int32), ("hash", np.int64)])
    pairs["chunk"], pairs["hash"] = np.concatenate(chunks), np.concatenate(hashes).view(np.int64)
    order = np.lexsort((pairs["chunk"], pairs["hash"]))
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))) if len(pairs) else np.zeros(0, dtype=np.int64)
    n = np.diff(np.append(first, len(pairs)))
    return pa.RecordBatch.from_arrays([pa.array(pairs["chunk"][first]), pa.array(pairs["hash"][first]), pa.array(n)], ["chunk", "hash", "n"])


def _phrase_anchors(window: int, phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(window, phrase)
        chunks, hashes, held = [], [], 0
        for batch in batches:
            numbers = batch.column("chunk").to_numpy()
            for lo, _, data, offsets in text_pieces(batch.column("text")):
                words.read(data, offsets)
                _, chosen = anchors(words.phrases, window - phrase + 1)
                at = np.flatnonzero(chosen & (words.phrases != LARGEST))
                chunks.append(numbers[lo + words.row[at]])
                hashes.append(words.phrases[at])
                held += len(at)
                if held > 1 << 21:
                    yield _counted(chunks, hashes)
                    chunks, hashes, held = [], [], 0
        if held:
            yield _counted(chunks, hashes)

    return run


def locate(words: np.ndarray, phrases: np.ndarray, length: int) -> np.ndarray:
    """Every place in ``words`` where one of ``phrases`` starts.

    Both hold 32-bit word numbers; ``phrases`` has a row for each phrase. The
    phrases are compiled into one automaton, which reads the words once.
    """
    if not len(phrases):
        return np.zeros(0, dtype=np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for phrase in phrases.tolist():
        automaton.add_word(tuple(phrase))
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(tuple(words.tolist()))), dtype=np.int64)
    return ends - length + 1


def _passage_windows(window: int, phrase: int):
    def run(key: tuple, docs: pa.Table, found: pa.Table) -> pa.Table:
        words = _Words(window, phrase)
        known = np.sort(found.column("hash").to_numpy().view(np.uint64))
        out = [np.zeros(0, dtype=np.uint64)]
        for _, _, data, offsets in text_pieces(docs.column("text")) if len(known) else ():
            words.read(data, offsets)
            low, chosen = anchors(words.phrases, window - phrase + 1)
            at = np.flatnonzero(chosen & contains(known, words.phrases))
            if not len(at):
                continue
            numbers = (words.hash >> np.uint64(32)).astype(np.int64)
            distinct = at[np.unique(words.phrases[at], return_index=True)[1]]
            places = locate(numbers, numbers[distinct[:, None] + np.arange(phrase)], phrase)
            here = np.full(len(words.phrases), LARGEST)
            here[places] = words.phrases[places]
            leads = (sliding(here, window - phrase + 1, np.minimum) == low) & words.within(window)
            out.append(words.windows()[leads])
        hashes = np.concatenate(out)
        return pa.Table.from_batches([_counted([np.full(len(hashes), key[0].as_py(), dtype=np.int32)], [hashes])])

    return run


def _without_passages(window: int, phrase: int):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        words = _Words(window, phrase)
        repeated = np.sort(found.column("hash").to_numpy().view(np.uint64))
        texts, n_words, n_removed = [], [], []
        column = docs.column("text")
        for lo, hi, data, offsets in text_pieces(column):
            words.read(data, offsets)
            at = np.flatnonzero(contains(repeated, words.windows()) & words.within(window)) if len(repeated) else np.zeros(0, dtype=np.int64)
            gone = covered(at, window, len(words.row))
            bounds = np.searchsorted(words.row, np.arange(hi - lo + 1))
            removed = np.concatenate(([0], np.cumsum(gone)))[bounds]
            for k in range(hi - lo):
                left = data[offsets[k] : offsets[k + 1]].tobytes().split()
                if removed[k + 1] > removed[k]:
                    left = compress(left, ~gone[bounds[k] : bounds[k + 1]])
                texts.append(b" ".join(left))
            n_words.append(np.diff(bounds))
            n_removed.append(np.diff(removed))
        none = [np.zeros(0, dtype=np.int64)]
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "n_words": np.concatenate(n_words or none),
                "n_removed": np.concatenate(n_removed or none),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Each document without the words of repeated windows.

    Words are separated by ASCII blanks and compared unchanged. Returns a row
    for each input row: doc_id, n_words, n_removed, and kept_text, the words
    left, joined by one space. NULL text has no words; a repeated row counts as
    another place, so its windows are repeated. Other columns are ignored.
    """
    rows = into_chunks(docs)
    by_chunk = rows.groupBy("chunk")
    phrases = recurring(rows.select("chunk", "text").mapInArrow(_phrase_anchors(window, phrase), HASHES))
    passages = by_chunk.cogroup(phrases.groupBy("chunk")).applyInArrow(_passage_windows(window, phrase), HASHES)
    return by_chunk.cogroup(recurring(passages).groupBy("chunk")).applyInArrow(
        _without_passages(window, phrase), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document once passages of 35 words that recur are removed."""
    left = remove_repeated_passages(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
