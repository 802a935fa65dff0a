"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers cover a text without gaps, so tokens are intervals of bytes.
All intervals are sorted by start and the largest end so far is carried along;
where a start reaches it, tokens of both kinds end together and a new group
begins. Within groups, overlapping tokens are linked.

How it works
    1. Each text is encoded twice, and its token ids are stored.
    2. Every task counts in how many of its documents two ids are linked, and
       the counts are added up over the corpus. There are few such pairs: they
       grow with the vocabularies and not with the text.
    3. The documents are read again and their links weighed by these counts,
       which are sent to the tasks in parts of bounded size, one pass for each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import WORDS, Vocabulary
from quarry.session import fresh_dir, read_table

#: Linked pairs of ids, with their counts, that are sent to the tasks at once.
PAIRS_AT_ONCE = 4_000_000
#: Tokens of both kinds that are aligned at once; a longer document is aligned alone.
TOKENS_AT_ONCE = 1 << 19
#: Pairs that a task holds before it adds up their counts.
PAIRS_HELD = 1 << 22

IDS = np.dtype("<u4")
SHORT_IDS = np.dtype("<u2")


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level vocabulary (A) and a model of word pieces (B), which puts a blank before a text by itself."""

    bytes: Vocabulary
    pieces: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """Both from the folder that TOKENIZER_DIR names, unless another is given."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
            return cls(Vocabulary.read(os.path.join(folder, "byte_bpe_50k.json")), file.read())


class TokenTexts:
    """The bytes of every token of both kinds, and the encoders."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        ids = tokenizers.bytes.ids
        # Without special tokens, so that their names in a text are ordinary text.
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
        self.a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece(i) for i in range(self.b.vocab_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x], dtype=np.int64) for x in (self.a_bytes, self.b_bytes))
        self.ids = SHORT_IDS if max(len(self.a_bytes), len(self.b_bytes)) <= 1 << 16 else IDS

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of both kinds; none if either kind's tokens do not spell the text after a blank."""
        if not text:
            return b"", b""
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        whole = b" " + text.encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole or b"".join(map(self.a_bytes.__getitem__, a)) != whole:
            return b"", b""
        return np.array(a, dtype=self.ids).tobytes(), np.array(b, dtype=self.ids).tobytes()


@dataclass
class Aligned:
    """Tokens of some documents in order of their first byte, and the links between them."""

    kind: np.ndarray
    token: np.ndarray
    group: np.ndarray
    row: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_row: np.ndarray


def align(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, a_bounds: np.ndarray) -> Aligned:
    """Align token ids ``a`` and ``b`` of documents that stand one after the other.

    ``a_bounds`` says where each document begins in ``a``. Both kinds cover the
    same bytes of each document, so no group reaches over its end.
    """
    a_end, b_end = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    a_start, b_start = a_end - a_sizes[a], b_end - b_sizes[b]
    start, end = np.concatenate((a_start, b_start)), np.concatenate((a_end, b_end))
    kind = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((kind, start))
    reach = np.maximum.accumulate(end[order])
    new = np.ones(len(order), dtype=bool)
    new[1:] = start[order][1:] >= reach[:-1]
    group = np.cumsum(new) - 1
    row = np.searchsorted(a_bounds, np.arange(len(a)), side="right") - 1
    # Tokens do not overlap others of their kind, so those of B under a token of A are neighbours.
    first, last = np.searchsorted(b_end, a_start, side="right"), np.searchsorted(b_start, a_end, side="left")
    count = last - first
    i = np.repeat(np.arange(len(a)), count)
    j = np.arange(len(i)) - np.repeat(np.cumsum(count) - count - first, count)
    # A group takes its document from its first token of A.
    of_a = np.flatnonzero(kind[order] == 0)
    group_row = np.zeros(int(new.sum()), dtype=np.int64)
    group_row[group[of_a]] = row
    return Aligned(kind[order], np.concatenate((a, b))[order], group, group_row[group], a[i], b[j], row[i])


def _slices(batch: pa.RecordBatch, ids: np.dtype) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with their tokens of both kinds, and where each row begins in A."""
    a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
    lo = 0
    while lo < len(a):
        hi, held = lo, 0
        while hi < len(a) and (hi == lo or held + len(a[hi]) + len(b[hi]) <= TOKENS_AT_ONCE * ids.itemsize):
            held += len(a[hi]) + len(b[hi])
            hi += 1
        read = lambda some: np.frombuffer(b"".join(some), dtype=ids).astype(np.int64)
        bounds = np.cumsum([0, *(len(x) // ids.itemsize for x in a[lo:hi])])
        yield lo, hi, read(a[lo:hi]), read(b[lo:hi]), bounds
        lo = hi


def _encode(tokenizers: Tokenizers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = TokenTexts(tokenizers)
        for batch in batches:
            coded = [texts.encode(t.as_py()) for t in batch.column("text")]
            a, b = (pa.array([c[k] for c in coded], pa.binary()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), a, b], ["row", "doc_id", "a", "b"])

    return run


def _count_pairs(tokenizers: Tokenizers):
    """In how many documents two ids are linked, as (pair, n), added up as far as a task can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = TokenTexts(tokenizers)
        width = len(texts.b_bytes)
        pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for lo, hi, a, b, bounds in _slices(batch, texts.ids):
                found = align(a, b, texts.a_sizes, texts.b_sizes, bounds)
                each = found.link_row * (len(texts.a_bytes) * width) + found.link_a * width + found.link_b
                some, n = np.unique(np.unique(each) % (len(texts.a_bytes) * width), return_counts=True)
                pairs, at = np.unique(np.concatenate((pairs, some)), return_inverse=True)
                counts = np.bincount(at, np.concatenate((counts, n)), len(pairs)).astype(np.int64)
                if len(pairs) > PAIRS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return run


SUMS = "row long, n_best long, count_sum long"
GROUPS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"


def _weigh(tokenizers: Tokenizers, sent, with_groups: bool):
    """Links of each document weighed by the counts ``sent``, and its groups written out if wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = TokenTexts(tokenizers)
        width = len(texts.b_bytes)
        pairs, totals, best = sent.value
        # A token is written with the sign that follows it: the next of its kind, the other kind, or the next group.
        names = np.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(max(len(texts.a_bytes), width))], dtype=object).reshape(4, -1)
        for batch in batches:
            for lo, hi, a, b, bounds in _slices(batch, texts.ids):
                found = align(a, b, texts.a_sizes, texts.b_sizes, bounds)
                pair = found.link_a * width + found.link_b
                at = np.minimum(np.searchsorted(pairs, pair), max(0, len(pairs) - 1))
                known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
                links = found.link_row[known]
                # Sums over whole numbers: differences of a running sum keep them exact.
                cut = np.searchsorted(links, np.arange(hi - lo + 1))
                total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x[at[known]], dtype=np.int64)))[cut]) if len(pairs) else np.zeros(hi - lo, dtype=np.int64)
                columns = {"row": batch.column("row").slice(lo, hi - lo), "n_best": total(best), "count_sum": total(totals)}
                if with_groups:
                    columns |= {"doc_id": batch.column("doc_id").slice(lo, hi - lo), **_written(found, names, hi - lo)}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _written(found: Aligned, names: np.ndarray, rows: int) -> dict[str, np.ndarray | pa.Array]:
    """Counts of tokens, groups and links of each row, and its groups as text."""
    order = np.lexsort((found.kind, found.group))
    kind, token, group, row = (x[order] for x in (found.kind, found.token, found.group, found.row))
    sign = np.full(len(token), 3)
    sign[:-1] = np.where(row[1:] != row[:-1], 3, np.where(group[1:] != group[:-1], 2, np.where(kind[1:] != kind[:-1], 1, 0)))
    words, cut = names[sign, token].tolist(), np.searchsorted(row, np.arange(rows + 1)).tolist()
    first = np.concatenate(([True], group[1:] != group[:-1])) if len(group) else np.zeros(0, dtype=bool)
    count = lambda of: np.bincount(of, minlength=rows).astype(np.int64)
    return {
        "n_a": count(row[kind == 0]),
        "n_b": count(row[kind == 1]),
        "n_groups": count(row[first]),
        "n_links": count(found.link_row),
        "groups": pa.array(["".join(words[x:y]) for x, y in zip(cut, cut[1:])], pa.string()),
    }


def align_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How the tokens of both kinds meet in each text.

    Returns a row for each input row: doc_id; n_a, n_b, n_groups and n_links;
    n_best, the links to the partner that an id of A is linked with in most
    documents (all of them if several tie); count_sum, the sum over links of
    the number of documents that hold the pair; and groups, written as
    ``a1,a2|b1;a3|b2,b3``. A text that is NULL or empty, or that the tokens of
    either kind do not spell exactly, has no tokens. Repeated rows count as
    documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    coded = rows.mapInArrow(_encode(tokenizers), "row long, doc_id long, a binary, b binary")
    coded.write.option("compression", "zstd").parquet(path := fresh_dir(spark, "tokens"))
    coded = spark.read.parquet(path)

    width = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces).vocab_size()
    totals = coded.mapInArrow(_count_pairs(tokenizers), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("total"))
    totals.withColumn("a", F.expr(f"pair div {width}")).write.parquet(path := fresh_dir(spark, "pairs"))
    totals = spark.read.parquet(path)
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    counts = totals.join(most, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    parts = max(1, -(-totals.count() // PAIRS_AT_ONCE))

    def weighed(part: int, schema: str, with_groups: bool) -> DataFrame:
        some = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow().sort_by("pair")
        sent = spark.sparkContext.broadcast(tuple(some.column(c).to_numpy() for c in ("pair", "total", "best")))
        return coded.mapInArrow(_weigh(tokenizers, sent, with_groups), schema)

    out = weighed(0, f"{SUMS}, {GROUPS}", True)
    if parts > 1:
        rest = weighed(1, SUMS, False)
        for part in range(2, parts):
            rest = rest.union(weighed(part, SUMS, False))
        rest = rest.groupBy("row").agg(F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_sum"))
        out = out.join(rest, "row").withColumns(
            {"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")}
        )
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def documents_aligned(spark: SparkSession, base: str) -> DataFrame:
    """How byte-level tokens and word pieces meet in each document, with a digest of its groups."""
    found = align_tokens(read_table(spark, base, "documents"), Tokenizers.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
