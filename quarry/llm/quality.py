"""A text quality classifier: a factorisation machine over words and structure.

Features are hashed words, levels of structure statistics (capitals, signs,
digits, repeats, word lengths) and the level of the text's length. The model
adds a weight for each feature and, for each pair, the product of two short
vectors; by the sum-of-squares identity all pairs cost no more than one pass
over the features.

The model is fitted on a bounded sample of labelled rows. Every row is scored
on its whole text, and on nothing but its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.arrays import RunHasher, byte_class, byte_symbols, text_pieces, word_spans
from quarry.llm.chunks import schema_with
from quarry.session import read_table

WORD_FEATURES = 1 << 14
LEVELS = 16
STATISTICS = 9
FEATURES = WORD_FEATURES + STATISTICS * LEVELS
FACTORS = 8

#: Labelled rows that the model is fitted on at most, taken by a hash of their id.
FIT_ROWS = 10_000
#: Least score of a document that is kept.
KEEP = 0.3


@dataclass
class Features:
    """Sparse rows: the features of row k are those from bounds[k] to before bounds[k + 1]."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray


class Reader:
    def __init__(self) -> None:
        self.hasher, self.symbols = RunHasher(), byte_symbols()
        self.capital, self.digit = byte_class((65, 90)), byte_class((48, 57))
        self.sign = byte_class((33, 47), (58, 64), (91, 96), (123, 126))

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Features:
        rows = len(offsets) - 1
        starts, ends, row = word_spans(data, offsets)
        words = self.hasher.spans(self.hasher.sums(self.symbols[data]), starts, ends)
        n_words = np.bincount(row, minlength=rows)
        per_word = np.maximum(n_words, 1)
        size = np.maximum(np.diff(offsets), 1)
        share = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets]) / size
        again = np.concatenate(([False], (words[1:] == words[:-1]) & (row[1:] == row[:-1]))) if len(row) else np.zeros(0, dtype=bool)

        order = np.lexsort((words, row))
        word, at = words[order], row[order]
        new = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (at[1:] != at[:-1])))) if len(row) else order
        times = np.diff(np.append(new, len(row)))
        distinct = np.bincount(at[new], minlength=rows)
        most = np.zeros(rows)
        np.maximum.at(most, at[new], times)
        statistics = [
            np.sqrt(share(self.capital[data])),
            np.sqrt(share(self.sign[data])),
            np.sqrt(share(self.digit[data])),
            np.sqrt(np.bincount(row, weights=again, minlength=rows) / per_word),
            distinct / per_word,
            np.sqrt(most / per_word),
            np.bincount(row, weights=self.sign[data[ends - 1]], minlength=rows) / per_word,
            np.bincount(row, weights=ends - starts, minlength=rows) / per_word / 20,
            np.log1p(n_words) / 16,
        ]
        levels = np.minimum((np.stack(statistics, 1) * LEVELS).astype(np.int64), LEVELS - 1)
        levels += WORD_FEATURES + np.arange(STATISTICS) * LEVELS

        owner = np.concatenate((at[new], np.repeat(np.arange(rows), STATISTICS)))
        index = np.concatenate(((word[new] >> np.uint64(50)).astype(np.int64), levels.ravel()))
        norm = np.sqrt(np.bincount(at[new], weights=np.log1p(times) ** 2, minlength=rows))
        value = np.concatenate((np.log1p(times) / norm[at[new]], np.ones(rows * STATISTICS)))
        order = np.argsort(owner, kind="stable")
        return Features(np.searchsorted(owner[order], np.arange(rows + 1)), index[order], value[order])


@dataclass
class Machine:
    """Bias, weight of each feature, and its vector."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, x: Features) -> np.ndarray:
        """Probability of each row to be of good quality."""
        if len(x.bounds) < 2:
            return np.zeros(0)
        return 1 / (1 + np.exp(-self._sum(x)[0]))

    def _sum(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.vectors[x.index] * x.value[:, None]
        add = lambda a: np.add.reduceat(a, x.bounds[:-1], axis=0)
        total = add(scaled)
        pairs = 0.5 * (total**2 - add(scaled**2)).sum(1)
        return np.clip(self.bias + add(self.weights[x.index] * x.value) + pairs, -30, 30), total


def fit(x: Features, good: np.ndarray, passes: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-5) -> Machine:
    """Least logistic loss by adaptive gradient steps, in an order that a fixed seed gives."""
    chance = np.random.default_rng(7)
    share = min(max(float(good.mean()), 0.01), 0.99)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(FEATURES), chance.normal(0, 0.02, (FEATURES, FACTORS)))
    seen_w, seen_v = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)
    for _ in range(passes):
        order = chance.permutation(len(good))
        for lo in range(0, len(order), batch):
            some = order[lo : lo + batch]
            sizes = x.bounds[some + 1] - x.bounds[some]
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - x.bounds[some], sizes)
            part = Features(bounds, x.index[at], x.value[at])
            raw, total = machine._sum(part)
            error = np.repeat((1 / (1 + np.exp(-raw)) - good[some]) / len(some), sizes)
            value = part.value[:, None]
            used, where = np.unique(part.index, return_inverse=True)
            slope_w = np.bincount(where, weights=error * part.value) + decay * machine.weights[used]
            each = error[:, None] * value * (np.repeat(total, sizes, axis=0) - machine.vectors[part.index] * value)
            slope_v = np.stack([np.bincount(where, weights=each[:, k]) for k in range(FACTORS)], 1) + decay * machine.vectors[used]
            seen_w[used] += slope_w**2
            seen_v[used] += slope_v**2
            machine.weights[used] -= rate * 4 * slope_w / np.sqrt(seen_w[used])
            machine.vectors[used] -= rate * slope_v / np.sqrt(seen_v[used])
    return machine


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Machine:
    """Fit a machine on at most ``fit_rows`` of the ``labels`` (doc_id, quality), taken by a hash of doc_id.

    Labels that are NULL or have no document don't count. Without any, every
    text scores one half.
    """
    marked = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            for lo, hi, data, offsets in text_pieces(batch.column("text")):
                x = reader.read(data, offsets)
                lists = [pa.ListArray.from_arrays(x.bounds.astype(np.int32), v) for v in (x.index.astype(np.int32), x.value.astype(np.float32))]
                columns = [batch.column("doc_id").slice(lo, hi - lo), batch.column("quality").slice(lo, hi - lo), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "index", "value"])

    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
    table = rows.mapInArrow(run, "doc_id long, quality int, index array<int>, value array<float>").toArrow()
    if not table.num_rows:
        return Machine(0.0, np.zeros(FEATURES), np.zeros((FEATURES, FACTORS)))
    table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")]).combine_chunks()
    index = table["index"].combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(index.value_lengths().to_numpy(zero_copy_only=False))))
    value = table["value"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return fit(Features(bounds, index.flatten().to_numpy().astype(np.int64), value), table["quality"].to_numpy().astype(np.float64))


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with the column score, from 0 to 1, for each row's text; a column score of its own gives way.

    NULL and empty texts are scored on the structure of an empty text.
    """
    rows = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            scores = [machine.score(reader.read(data, offsets)) for _, _, data, offsets in text_pieces(batch.column("text"))]
            column = pa.array(np.concatenate([np.zeros(0), *scores]))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "score"])

    return rows.mapInArrow(run, schema_with(rows, "score", DoubleType()))


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from learning: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def documents_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of each document, learnt on labels of four fifths of the ids; the rest measure it."""
    docs = read_table(spark, base, "documents")
    machine = learn(docs, read_table(spark, base, "labels").where(~held_out()))
    scored = score(docs.select("doc_id", "text"), machine)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
