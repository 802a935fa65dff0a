"""Byte-pair encoding of documents into token ids, and back.

The vocabulary comes from a byte-level ``tokenizer.json`` file. A text is split
at special tokens, then into words by the usual byte-level pattern, and each
word's bytes are merged by rank. Short words keep their parts and the ranks of
neighbouring parts in contiguous arrays: the smallest rank is searched, its
boundary deleted, and the ranks beside it are looked up again, for many words
in one step. Long words, where that search would grow with the square, keep the
ranks in a heap. A task remembers the words it has merged, up to a bound.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.chunks import schema_with
from quarry.session import read_table

#: Contractions, then letters, digits or other signs with a blank before them, then blanks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes up to which a word's ranks are kept in an array.
SHORT_WORD = 96
#: Words after which a task forgets those it has merged, and words merged at once.
REMEMBERED = 300_000
MERGED_AT_ONCE = 1 << 14
#: Characters of text encoded at once.
TEXT_AT_ONCE = 1 << 21

NO_RANK = 1 << 60


def _letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, to that byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """Token ids by their bytes, merges in order of rank, and special tokens by their text."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _letters()
        spell = lambda token: bytes(letters[c] for c in token)
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        return cls(
            {spell(t): i for t, i in content["model"]["vocab"].items() if t not in special},
            [(spell(a), spell(b)) for a, b in merges],
            special,
        )


class ShortWords:
    """Merges many short words at once.

    Each word has a row of parts and a row of the ranks of neighbouring parts.
    One step finds the smallest rank of every row, deletes the boundary there,
    and looks up the two ranks beside it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in vocabulary.merges], dtype=np.int64)
        self.ranks = np.append(np.argsort(keys, kind="stable"), NO_RANK)
        self.keys = keys[self.ranks[:-1]]
        self.merged = np.array([ids[a + b] for a, b in vocabulary.merges], dtype=np.int64)

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of parts; parts past a word's end are -1 and have none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where((self.keys[at] == pair) & (right >= 0), self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            group = np.flatnonzero(widths == width)
            for lo in range(0, len(group), MERGED_AT_ONCE):
                some = group[lo : lo + MERGED_AT_ONCE]
                for i, packed in self._merge([words[i] for i in some], lengths[some], width):
                    out[some[i]] = packed
        return out

    def _merge(self, words: list[bytes], count: np.ndarray, width: int) -> Iterator[tuple[int, bytes]]:
        columns = np.arange(width)
        letters = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), dtype=np.uint8)
        parts = np.where(columns < count[:, None], self.bytes[letters.reshape(-1, width)], -1)
        near = np.full(parts.shape, NO_RANK)
        near[:, :-1] = self.near(parts[:, :-1], parts[:, 1:])
        row = np.arange(len(words))
        while len(row):
            at = near.argmin(axis=1)
            rank = near[np.arange(len(row)), at]
            done = rank == NO_RANK
            packed, size = parts[done].astype("<u4").tobytes(), 4 * width
            for k, (i, n) in enumerate(zip(row[done].tolist(), count[done].tolist())):
                yield i, packed[k * size : k * size + 4 * n]
            more = ~done
            row, count, parts, near, at, rank = (x[more] for x in (row, count - 1, parts, near, at, rank))
            here = np.arange(len(row))
            after = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts, near = np.take_along_axis(parts, after, 1), np.take_along_axis(near, after, 1)
            parts[:, -1], near[:, -1] = -1, NO_RANK
            parts[here, at] = self.merged[rank]
            near[here, at] = self.near(parts[here, at], parts[here, np.minimum(at + 1, width - 1)])
            inner = np.flatnonzero(at > 0)
            near[inner, at[inner] - 1] = self.near(parts[inner, at[inner] - 1], parts[inner, at[inner]])


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts of ``word`` after all merges, with the ranks in a heap and the boundaries linked to their neighbours."""
    n = len(word)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        if middle < 0 or middle >= n or after[middle] != end:
            continue
        after[start], before[end], after[middle] = end, start, -1
        for a in (before[start], start):
            if a >= 0 and after[a] < n:
                b = after[after[a]]
                if (rank := ranks.get(word[a:b])) is not None:
                    heapq.heappush(heap, (rank, a, b))
    parts, i = [], 0
    while i < n:
        parts.append(word[i : after[i]])
        i = after[i]
    return parts


class Encoder:
    """Encodes texts and remembers the words that it has merged."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        self.short = ShortWords(vocabulary)
        self.ranks = {a + b: rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.known: dict[str, bytes] = {}
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                split.append([w for k, p in enumerate(parts) for w in ([self._name(p)] if k % 2 else self.words.findall(p))])
            else:
                split.append(self.words.findall(text))
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn(set().union(*split) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _name(self, special: str) -> str:
        """The key under which a special token is known; no word has more than one leading blank."""
        self.known[key := "  " + special] = self.vocabulary.special[special].to_bytes(4, "little")
        return key

    def _learn(self, words: set[str]) -> None:
        content = {w: w.encode() for w in words}
        short = [w for w, b in content.items() if len(b) <= SHORT_WORD]
        self.known.update(zip(short, self.short.merge([content[w] for w in short])))
        for w, b in content.items():
            if len(b) > SHORT_WORD:
                self.known[w] = b"".join([self.vocabulary.ids[p].to_bytes(4, "little") for p in merge_long(b, self.ranks)])


class Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = {i: token for token, i in vocabulary.ids.items()} | {i: t.encode() for t, i in vocabulary.special.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def decode(self, ids: bytes) -> str:
        """Text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def _added(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, and tokens, packed as little-endian unsigned 32-bit integers.

    NULL and empty texts have no tokens. Special tokens that stand in a text
    are encoded as such. Each row is encoded by itself; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            packed: list[bytes] = []
            some: list[str] = []
            for text in batch.column("text").to_pylist():
                some.append(text)
                if sum(map(len, some[-64:])) > TEXT_AT_ONCE or len(some) >= 512:
                    packed += encoder.encode(some)
                    some = []
            tokens = pa.array(packed + encoder.encode(some), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens], ["doc_id", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    coded = texts.mapInArrow(run, "doc_id long, tokens binary")
    return coded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


def decode(coded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``coded`` with the column text, decoded from tokens; NULL tokens have NULL text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            ids = (x.as_py() for x in batch.column("tokens"))
            yield _added(batch, "text", pa.array([None if x is None else decoder.decode(x) for x in ids], pa.string()))

    rows = coded.drop("text")
    return rows.mapInArrow(run, schema_with(rows, "text", StringType()))


def default_vocabulary() -> Vocabulary:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def documents_encoded(spark: SparkSession, base: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    vocabulary = default_vocabulary()
    both = decode(encode(read_table(spark, base, "documents"), vocabulary), vocabulary)
    return both.select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
