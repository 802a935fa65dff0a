"""A Merkle manifest of a dataset, with a proof for every document.

Each document is a leaf. The leaves of a source, in order of id, form a tree of
fanout 16; the roots of all sources form the tree above. A document's proof
holds its siblings on every level, so that anyone who knows the root can check
the document alone.

How it works
    1. Leaves are dealt out in aligned blocks of 4096, and each block hashes
       its own subtree.
    2. Blocks then swap the roots of their subtrees round by round (a butterfly
       exchange). In each round, a block hears from one block of every sibling
       subtree and hashes their common ancestor itself. After the last round
       each block has the root and all upper siblings, so nothing is passed
       down the tree.
    3. Each block completes the proofs of its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import global_row_number
from quarry.session import fresh_dir, read_table

FANOUT = 16
#: Levels of the tree inside a block.
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

#: Siblings on one level: the digests before and after the node, each joined to one text.
SIBLINGS = "struct<left:string,right:string>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each as ``-`` if NULL, else its length in bytes, a colon and its value."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _levels(leaves: list[str], alone: bool) -> list[list[str]]:
    """Digests of a block on each level. A block that is ``alone`` in its source ends where one node remains."""
    levels = [leaves]
    while len(levels[-1]) > 1 if alone else len(levels) <= BLOCK_LEVELS:
        nodes = levels[-1]
        levels.append([sha256("".join(nodes[k : k + FANOUT]).encode()).hexdigest() for k in range(0, len(nodes), FANOUT)])
    return levels


def _proofs(levels: list[list[str]], upper: list[dict]) -> list[list[dict]]:
    """Siblings of each leaf, from its own level up."""
    proofs = [upper]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[k : k + FANOUT] for k in range(0, len(nodes), FANOUT)]
        proofs = [
            [{"left": "".join(run[:k]), "right": "".join(run[k + 1 :])}, *proofs[parent]] for parent, run in enumerate(runs) for k in range(len(run))
        ]
    return proofs


def _blocks(leaves: pa.Table) -> Iterator[tuple[pa.Table, list[list[str]]]]:
    """The blocks of a shard in order, each with its levels."""
    leaves = leaves.sort_by([("tree", "ascending"), ("place", "ascending")])
    keys = list(zip(leaves.column("tree").to_pylist(), (p // BLOCK for p in leaves.column("place").to_pylist())))
    lo = 0
    for k in range(1, len(keys) + 1):
        if k == len(keys) or keys[k] != keys[lo]:
            block = leaves.slice(lo, k - lo)
            yield block, _levels([x.hex() for x in block.column("leaf").to_pylist()], block.column("size")[0].as_py() <= BLOCK)
            lo = k


def _hash_blocks(leaves: pa.Table) -> pa.Table:
    """The root of each block of a shard."""
    rows = [
        {"tree": block.column("tree")[0].as_py(), "block": block.column("place")[0].as_py() // BLOCK, "size": block.column("size")[0].as_py(), "digest": levels[-1][0]}
        for block, levels in _blocks(leaves)
    ]
    return pa.Table.from_pylist(rows, pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))


PROVED = f"doc_id long, leaf binary, found binary, subroot string, root string, proof array<{SIBLINGS}>"


def _complete(leaves: pa.Table, uppers: pa.Table) -> pa.Table:
    """The leaves of a shard with their whole proofs."""
    known = {(u["tree"], u["block"]): u for u in uppers.to_pylist()}
    proof = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    schema = pa.schema([("doc_id", pa.int64()), ("leaf", pa.binary()), ("found", pa.binary()), ("subroot", pa.string()), ("root", pa.string()), ("proof", proof)])
    tables = [schema.empty_table()]
    for block, levels in _blocks(leaves):
        upper = known[block.column("tree")[0].as_py(), block.column("place")[0].as_py() // BLOCK]
        n = len(block)
        columns = [*(block.column(c) for c in ("doc_id", "leaf", "found")), pa.repeat(upper["subroot"], n), pa.repeat(upper["root"], n)]
        tables.append(pa.table([*columns, pa.array(_proofs(levels, upper["proof"]), proof)], schema=schema))
    return pa.concat_tables(tables)


def _swap(blocks: DataFrame) -> DataFrame:
    """One round: every block hears one block of each sibling subtree and climbs to their parent.

    ``node`` is the ancestor that a block has reached among the ``width`` nodes
    of its level, and ``copy`` the block's number among the ``copies`` blocks
    below that node. Blocks of equal number meet; where a subtree has fewer
    blocks than its siblings, they speak again to those left over.
    """
    parent = F.expr(f"node div {FANOUT}")
    blocks = blocks.withColumn("parent", parent)
    most = blocks.groupBy("above", "parent").agg(F.max("copies").alias("meetings"))
    meeting = F.explode(F.sequence("copy", F.col("meetings") - 1, "copies")).alias("meeting")
    spoken = blocks.join(most, ["above", "parent"]).select("*", meeting)
    own = F.when(F.col("meeting") == F.col("copy"), F.struct("tree", "block", "size", "subroot", "proof"))
    heard = spoken.groupBy("above", "parent", "width", "meeting").agg(F.array_sort(F.collect_list(F.struct("node", "digest", "copies", own.alias("own")))).alias("met"))
    each = heard.select("*", F.explode("met").alias("me")).where("me.own is not null")
    digests = lambda some: F.array_join(F.transform(some, lambda m: m["digest"]), "")
    copies = lambda some: F.aggregate(some, F.lit(0).cast("long"), lambda n, m: n + m["copies"])
    before, after = (F.filter("met", how) for how in (lambda m: m["node"] < F.col("me.node"), lambda m: m["node"] > F.col("me.node")))
    return each.select(
        "me.own.tree", "me.own.block", "me.own.size", "me.own.subroot",
        "above",
        F.col("parent").alias("node"),
        F.ceil(F.col("width") / FANOUT).alias("width"),
        (F.col("meeting") + copies(before)).alias("copy"),
        copies(F.col("met")).alias("copies"),
        F.sha2(digests(F.col("met")), 256).alias("digest"),
        F.concat("me.own.proof", F.array(F.struct(digests(before).alias("left"), digests(after).alias("right")))).alias("proof"),
    )


def _climb(blocks: DataFrame) -> DataFrame:
    """Rounds until every block holds the root of its tree. Each round's blocks are stored."""
    spark = blocks.sparkSession
    while True:
        blocks.write.parquet(path := fresh_dir(spark, "blocks"))
        blocks = spark.read.parquet(path)
        if blocks.where("width > 1").isEmpty():
            return blocks
        blocks = _swap(blocks.where("width > 1")).unionByName(blocks.where("width = 1"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves as (tree, place, size, ...): the number of the source, the place in it, and its number of leaves."""
    spark = leaves.sparkSession
    order = ["name", "doc_id", "leaf"]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).write.parquet(path := fresh_dir(spark, "leaves"))
    ranged = spark.read.parquet(path)
    runs = ranged.groupBy("name", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("name").orderBy("part")) - F.col("n")
    sizes = runs.groupBy("name").agg(F.sum("n").alias("size"))
    trees = global_row_number(sizes, [F.col("name")], "tree").withColumn("tree", F.col("tree").cast("long") - 1)
    shifts = runs.select("name", "part", (before - F.col("first")).alias("shift")).join(trees, "name")
    return ranged.join(shifts, ["name", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "doc_id", "leaf", "found")


def build_manifest(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """Leaf, subroot, root and proof of each document.

    ``docs`` has the columns doc_id, source, lang, n_chars and text; others are
    ignored. ``found`` is the leaf digest of each document as it is found
    later (the same, unless given), and is returned to be checked with
    ``fold``. Sources are ordered by their bytes, NULL first; repeated rows are
    leaves of their own, and so are rows with a NULL id, which come first.
    """
    spark = docs.sparkSession
    leaf = leaf_digest()
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), name.alias("name"), F.unhex(leaf).alias("leaf"), F.unhex(leaf if found is None else found).alias("found"))
    leaves.write.parquet(path := fresh_dir(spark, "leaves"))
    _placed(spark.read.parquet(path)).write.parquet(path := fresh_dir(spark, "placed"))
    leaves = spark.read.parquet(path)
    shards = max(1, leaves.count() // BLOCK)
    shard = lambda block: F.pmod(F.xxhash64("tree", block), F.lit(shards)).alias("shard")
    leaves = leaves.select("*", shard(F.expr(f"place div {BLOCK}L")))

    blocks = leaves.groupBy("shard").applyInArrow(_hash_blocks, "tree long, block long, size long, digest string")
    number = lambda x: F.lit(x).cast("long")
    start = {"above": F.col("tree"), "node": F.col("block"), "width": F.ceil(F.col("size") / BLOCK), "copy": number(0), "copies": number(1)}
    none = F.array().cast(f"array<{SIBLINGS}>")
    blocks = _climb(blocks.withColumns({**start, "subroot": F.lit(None).cast("string"), "proof": none}))
    sources = number((blocks.agg(F.max("tree")).first()[0] or 0) + 1)
    start = {"above": number(0), "node": F.col("tree"), "width": sources, "copy": F.col("block"), "copies": F.ceil(F.col("size") / BLOCK)}
    blocks = _climb(blocks.withColumns({**start, "subroot": F.col("digest")}))

    uppers = blocks.select(shard(F.col("block")), "tree", "block", "subroot", F.col("digest").alias("root"), "proof")
    proved = leaves.groupBy("shard").cogroup(uppers.groupBy("shard")).applyInArrow(_complete, PROVED)
    text = lambda c: F.lower(F.hex(c)).alias(c)
    return proved.select("doc_id", text("leaf"), text("found"), "subroot", "root", "proof")


def documents_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Proofs of all documents, checked against copies of which one in five has lost its capitals."""
    docs = read_table(spark, base, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    proved = build_manifest(docs, leaf_digest(text=F.when(changed, small).otherwise(F.col("text"))))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    folded = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("found"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
