"""Groups of documents whose sets of word shingles are alike (Jaccard similarity).

Documents with equal sets form a class, of which one member is compared.
Classes meet where both min-hashes of a pair agree: two sets of similarity ``s``
miss each other on all of ``m`` pairs with probability (1 - s**2)**m, and ``m``
is chosen to bring that below LOST for the least similarity that links.

Where classes meet, signature trees find the links. A leaf holds a few sets of
similar size with a bitmap of each; a node holds its size range and the bitmaps
of its members combined by OR. Two trees are walked together, and a pair of
nodes is passed over if their sizes, or the tokens that one side must lack,
leave no room for enough overlap, or if all their members are in one group
already. What is left is compared exactly.

The first pair links most copies; the others are only used where they bring
together classes of different groups, and once for each set of classes. The
texts of all classes that meet any other are fetched once and kept for both.

Where very many classes meet, they are first compared in blocks, and a few
guides among them join every block, so that a large group of near copies comes
together without comparing all its blocks. Then only blocks of different groups
meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import RunHasher, byte_symbols, mix, text_pieces, word_spans
from quarry.llm.components import connected_components
from quarry.session import fresh_dir, read_table

SHINGLE = 4
#: Two documents link when 100 * overlap >= PERCENT * union.
PERCENT = 85
#: Chance for a link of the least similarity to be lost.
LOST = 1e-11
#: 64-bit words of a bitmap, sets in a leaf, and classes that one task compares with each other, with their text.
BITMAP_WORDS = 32
LEAF = 64
BLOCK = 4096
BLOCK_BYTES = 32 << 20
#: Classes that join every block of a crowded meeting, about.
GUIDES = 64
#: Text that is compared in one task, about.
SHARD_BYTES = 8 << 20


class Shingles:
    """The distinct shingles of each document of one piece of text after another."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.hasher, self.symbols = RunHasher(), byte_symbols()
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes in ascending order for each row, and where each row begins."""
        data = self.lower[data]
        starts, ends, row = word_spans(data, offsets)
        sums = self.hasher.sums(self.hasher.spans(self.hasher.sums(self.symbols[data]), starts, ends))
        whole = self.hasher.runs(sums, self.length)
        inside = row[self.length - 1 :] == row[: len(whole)]
        bounds = np.searchsorted(row, np.arange(len(offsets)))
        short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < self.length))
        hashes = np.concatenate((whole[inside], self.hasher.spans(sums, bounds[short], bounds[short + 1])))
        rows = np.concatenate((row[: len(whole)][inside], short))
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        if len(rows):
            new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])))
            hashes, rows = hashes[new], rows[new]
        return hashes, np.searchsorted(rows, np.arange(len(offsets)))


def _signatures(length: int, hashes: int):
    """Set size, set digest and pairs of min-hashes of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(length)
        seeds = mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64)).reshape(-1, 2)
        for batch in batches:
            for lo, hi, data, offsets in text_pieces(batch.column("text")):
                sets, bounds = shingles.read(data, offsets)
                size = np.diff(bounds)
                some = size > 0
                fold = lambda how, x: np.zeros(0, dtype=np.uint64) if not some.any() else how.reduceat(x, bounds[:-1][some])
                columns = [np.zeros(len(size), dtype=np.uint64) for _ in range(2)]
                for column, seed in zip(columns, (1, 2)):
                    column[some] = fold(np.add, mix(sets + np.uint64(seed)))
                low = np.zeros((len(size), hashes), dtype=np.uint64)
                for k, (a, b) in enumerate(seeds):
                    # The sets hold evenly spread hashes, so a product with an odd number orders them anew.
                    one, two = (fold(np.minimum, sets * (seed | np.uint64(1))) for seed in (a, b))
                    low[some, k] = mix(one ^ mix(two))
                lows = pa.ListArray.from_arrays(np.arange(0, low.size + 1, hashes, dtype=np.int32), low.ravel().view(np.int64))
                keep = [batch.column(c).slice(lo, hi - lo) for c in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays(
                    [*keep, pa.array(np.diff(offsets)), pa.array(size), *(pa.array(c.view(np.int64)) for c in columns), lows], ["doc_id", "text_hash", "bytes", "size", "h1", "h2", "lows"]
                )

    return run


class Groups:
    """Which members are known to be connected (union-find)."""

    def __init__(self, first: np.ndarray) -> None:
        self.parent = np.unique(first, return_index=True)[1][np.unique(first, return_inverse=True)[1]]

    def of(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.of(i), self.of(j)
        self.parent[max(i, j)] = min(i, j)


class SignatureTree:
    """Sets in order of size: leaves of up to LEAF members, and nodes over pairs of nodes."""

    def __init__(self, sets: list[np.ndarray], first: np.ndarray, percent: int) -> None:
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets, self.percent, self.order = [sets[i] for i in order], percent, order
        self.sizes = np.array([len(s) for s in self.sets])
        self.groups = Groups(first[order])
        self.bits = np.zeros((len(sets), BITMAP_WORDS), dtype=np.uint64)
        for k, s in enumerate(self.sets):
            np.bitwise_or.at(self.bits[k], (s >> np.uint64(59)).astype(np.int64) % BITMAP_WORDS, np.uint64(1) << ((s >> np.uint64(50)) & np.uint64(63)))
        self.combined: dict[tuple[int, int], np.ndarray] = {}

    def _or(self, lo: int, hi: int) -> np.ndarray:
        if (lo, hi) not in self.combined:
            middle = (lo + hi) // 2
            self.combined[lo, hi] = np.bitwise_or.reduce(self.bits[lo:hi]) if hi - lo <= LEAF else self._or(lo, middle) | self._or(middle, hi)
        return self.combined[lo, hi]

    def _fits(self, overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (a + b - overlap)

    def _apart(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """Whether no link between the nodes can matter; a's sizes are not above b's."""
        most, least = self.sizes[a[1] - 1], self.sizes[b[0]]
        if a != b and not self._fits(min(most, least), most, max(most, least)):
            return True
        inner = {self.groups.of(i) for i in range(*a)} if a[1] - a[0] <= LEAF else None
        if inner is not None and len(inner) == 1 and all(self.groups.of(i) in inner for i in range(*b)):
            return True
        lacking = np.bitwise_count(self.bits[a[0] : a[1]] & ~self._or(*b)).sum(1)
        size = self.sizes[a[0] : a[1]]
        return not self._fits(size - lacking, size, np.maximum(size - lacking, least)).any()

    def _leaves(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        for i in range(*a):
            js = np.arange(max(b[0], i + 1), b[1])
            if not len(js):
                continue
            size, others = self.sizes[i], self.sizes[js]
            room = np.minimum(
                size - np.bitwise_count(self.bits[i] & ~self.bits[js]).sum(1, dtype=np.int64),
                others - np.bitwise_count(self.bits[js] & ~self.bits[i]).sum(1, dtype=np.int64),
            )
            for j in js[self._fits(room, size, others)].tolist():
                if self.groups.of(i) != self.groups.of(j):
                    small, large = self.sets[i], self.sets[j]
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    if self._fits(int((large[at] == small).sum()), len(small), len(large)):
                        self.groups.join(i, j)

    def link(self) -> np.ndarray:
        """For each set, the number of a set that stands for its group."""
        nodes = [((0, len(self.sets)), (0, len(self.sets)))]
        while nodes:
            a, b = nodes.pop()
            if self._apart(a, b):
                continue
            if a[1] - a[0] <= LEAF and b[1] - b[0] <= LEAF:
                self._leaves(a, b)
                continue
            cut = lambda n: [n] if n[1] - n[0] <= LEAF else [(n[0], sum(n) // 2), (sum(n) // 2, n[1])]
            nodes += [(x, y) for y in cut(b) for x in cut(a) if x <= y]
        stands = np.empty(len(self.sets), dtype=np.int64)
        stands[self.order] = self.order[[self.groups.of(i) for i in range(len(self.sets))]]
        return stands


def _links(length: int, percent: int):
    """Links that join the groups of each cell's members, from rows (cell, doc_id, component, text)."""

    def run(shard: pa.Table) -> pa.Table:
        shingles = Shingles(length)
        shard = shard.sort_by([("cell", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        cells, ids, components = (shard.column(c).to_numpy() for c in ("cell", "doc_id", "component"))
        sets: list[np.ndarray] = []
        for _, _, data, offsets in text_pieces(shard.column("text")):
            hashes, bounds = shingles.read(data, offsets)
            sets += [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
        u, v = [], []
        for lo, hi in zip(edges.tolist(), edges[1:].tolist()):
            stands = SignatureTree(sets[lo:hi], components[lo:hi], percent).link()
            u.append(ids[lo:hi])
            v.append(ids[lo:hi][stands])
        u, v = np.concatenate(u), np.concatenate(v)
        return pa.table({"u": u[u != v], "v": v[u != v]})

    return run


MEMBER = ("doc_id", "text_hash", "bytes", "component")


def _size() -> Column:
    """Number of members, with those of very long texts counted several times."""
    return F.ceil(F.sum(F.greatest(F.lit(1.0), F.col("bytes") * BLOCK / BLOCK_BYTES)))


def _of_different_groups(keys: DataFrame) -> DataFrame:
    """Rows (key, MEMBER, members) of keys that classes of different groups share, one key for each set of classes."""
    who = [F.bit_xor(F.xxhash64("doc_id", F.lit(k))).alias(f"who{k}") for k in (1, 2)]
    met = keys.groupBy("key").agg(_size().alias("members"), F.min("component").alias("a"), F.max("component").alias("b"), *who).where("a <> b")
    return keys.join(met.groupBy("members", "who1", "who2").agg(F.min("key").alias("key")).select("key", "members"), "key")


def _meetings(classes: DataFrame, hashes: int) -> DataFrame:
    """(key, early, MEMBER): classes that share a pair of min-hashes with another; the first pair is early."""
    pairs = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col("lows")[k].alias("low")) for k in range(hashes))))
    keys = classes.select(*MEMBER, pairs.alias("pair")).select(F.xxhash64("pair").alias("key"), (F.col("pair.k") == 0).alias("early"), *MEMBER)
    return keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key", "left_semi")


def _within_blocks(met: DataFrame) -> DataFrame:
    """(cell, MEMBER): each class in one block of its key, and guides in all; known groups of a crowded key send few."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    guide = F.pmod(F.xxhash64("doc_id", F.lit("guide")), "members") < GUIDES
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    block = F.explode(F.when(guide, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own)))
    sent = met.where((F.col("members") <= BLOCK) | (F.col("component") == F.col("doc_id")) | guide)
    return sent.select("key", *MEMBER, block.alias("block")).select(F.xxhash64("key", "block").alias("cell"), *MEMBER)


def _between_blocks(met: DataFrame) -> DataFrame:
    """(cell, MEMBER): every two blocks of a key that hold different groups. Large groups have blocks of their own."""
    sizes = met.groupBy("key", "component").agg(_size().alias("size")).withColumn("group", F.when(F.col("size") > BLOCK, F.col("component")))
    counts = sizes.groupBy("key", F.col("group")).agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    blocks = counts.select("key", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    blocks = blocks.select("key", "group", F.xxhash64("group", "block").alias("own"))
    others = blocks.select("key", F.col("group").alias("other_group"), F.col("own").alias("other"))
    partners = blocks.join(others, "key").where("group is null or other_group is null or group <> other_group").select("key", "own", "other")
    named = counts.select(F.col("key").alias("_key"), F.col("group").alias("_group"), "blocks")
    sizes = sizes.join(named, (F.col("key") == F.col("_key")) & F.col("group").eqNullSafe(F.col("_group"))).select("key", "component", "group", "blocks")
    own = F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    rows = met.join(sizes, ["key", "component"]).withColumn("own", own).join(partners, ["key", "own"])
    return rows.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), *MEMBER)


def similar_groups(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of each document: doc_id, text_hash, n_shingles and component_id, the smallest id in the group.

    Two documents are linked when ``100 * overlap >= percent * union`` holds
    for their sets of ``length``-word shingles, with A-Z in lower case; fewer
    words make one shingle. A document without words is in no group but its
    own. Rows with the same id are one document to the groups; a NULL id has a
    NULL group. Other columns are ignored.
    """
    spark = docs.sparkSession
    n_hashes = math.ceil(math.log(LOST) / math.log(1 - (percent / 100) ** 2))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    fields = "doc_id long, text_hash long, bytes long, size long, h1 long, h2 long, lows array<long>"
    texts.mapInArrow(_signatures(length, n_hashes), fields).write.parquet(path := fresh_dir(spark, "signatures"))
    rows = spark.read.parquet(path)
    same = ["size", "h1", "h2"]
    one = F.min(F.struct("doc_id", "text_hash", "bytes", "lows")).alias("one")
    classes = rows.where("size > 0 and doc_id is not null").groupBy(*same).agg(one).select(*same, "one.*").withColumn("component", F.col("doc_id"))
    classes.write.parquet(path := fresh_dir(spark, "classes"))
    classes = spark.read.parquet(path)
    _meetings(classes, n_hashes).write.parquet(path := fresh_dir(spark, "meetings"))
    meetings = spark.read.parquet(path)
    texts.join(meetings.select("doc_id", "text_hash").distinct(), ["doc_id", "text_hash"], "left_semi").write.parquet(path := fresh_dir(spark, "texts"))
    texts = spark.read.parquet(path)
    links = groups = None

    def compare(cells: DataFrame) -> DataFrame:
        """Links among each cell's members and all before, as (doc_id, _group)."""
        nonlocal links
        shards = max(64, (cells.agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES)
        shard = F.pmod("cell", F.lit(shards)).alias("shard")
        members = texts.join(cells.drop("bytes"), ["doc_id", "text_hash"]).select(shard, "cell", "doc_id", "component", "text")
        found = members.groupBy("shard").applyInArrow(_links(length, percent), "u long, v long")
        found = connected_components(found if links is None else links.union(found))
        links = found.select(F.col("id").alias("u"), F.col("component").alias("v"))
        return found.select(F.col("id").alias("doc_id"), F.col("component").alias("_group"))

    def renamed(members: DataFrame) -> DataFrame:
        if groups is None:
            return members
        return members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("_group", "component")).drop("_group")

    for early in (True, False):
        _of_different_groups(renamed(meetings.where(F.col("early") == early).drop("early"))).write.parquet(path := fresh_dir(spark, "met"))
        met = spark.read.parquet(path)
        groups = compare(_within_blocks(met))
        crowded = met.where(F.col("members") > BLOCK).drop("members")
        if not crowded.isEmpty():
            _of_different_groups(renamed(crowded)).write.parquet(path := fresh_dir(spark, "crowded"))
            groups = compare(_between_blocks(spark.read.parquet(path)))
    classes = renamed(classes)
    grouped = rows.join(classes.select(*same, "component"), same, "left")
    return grouped.select("doc_id", "text_hash", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def documents_linked(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, base, "documents")).drop("text_hash")
