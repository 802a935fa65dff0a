"""Mixing documents of several sources to target weights.

Every source gets a target number of words. Its documents are dealt out to
blocks by a hash, and the blocks stand in a fixed random order. The target
becomes a quota of blocks: whole passes over the source, and for the rest the
first blocks of that order, so each document is taken zero to three times.

A splitting tree divides the quotas of all sources among output shards: each
node halves what it has at random, without replacement, which draws every
source's share of a half from the multivariate hypergeometric distribution. By
its quotas a shard then draws the next blocks of each source, so no two shards
get the same blocks of a pass, and shuffles their documents.

All steps are DataFrame operations; only one small row a document moves before
the texts are fetched.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import fresh_dir, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights that sources get in turn, and the most times that a document is taken.
WEIGHTS = (1, 2, 3)
MOST_TIMES = 3
#: Levels of the splitting tree (shards are two to this power), and the seed of all draws.
LEVELS = 6
SEED = 20240229
#: Blocks of a source at least, if it has so many documents. Large sources have a block for every BLOCK_WORDS words;
#: beyond MOST_BLOCKS blocks these grow instead, so that the tree stays small on any corpus.
LEAST_BLOCKS = 1000
BLOCK_WORDS = 200_000
MOST_BLOCKS = 100_000
#: Blocks that may be passed over because they are too long for what is left of a target, and the miss (as a share
#: of the source) that is let go.
PASSED_OVER = 5
LEAST_MISS = 0.0005
#: Blocks that are divided by one tree, about. With very many sources there are several trees.
TREE_BLOCKS = 500_000
#: Words of a shard that are shuffled and sorted in one task, about.
PIECE_WORDS = 10_000_000


def _order(*columns: str | Column) -> Column:
    return F.xxhash64(F.lit(SEED), *columns)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from rows (source, size).

    Sources share all words by weight; none gets more than three times its
    own, and what it can't take is shared among the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.encode("source", "utf-8").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    # Sources reach their limits in order of limit over weight; one is at its limit if the share left there allows it.
    rows = totals.withColumn("weight", weight).withColumn("limit", F.lit(MOST_TIMES) * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.encode("source", "utf-8").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    rows = rows.withColumn("share", left / F.sum("weight").over(after))
    full = F.col("limit") <= F.col("share") * F.col("weight")
    level = F.max(F.when(~full, F.col("share"))).over(Window.partitionBy())
    target = F.when(full | level.isNull(), F.col("limit")).otherwise(level * F.col("weight"))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def _same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Equal values in ``columns``, NULL being a value of its own."""
    return reduce(and_, (left[c].eqNullSafe(right[c]) for c in columns))


def block_quotas(blocks: DataFrame) -> DataFrame:
    """``blocks`` (source, block, words, source_size, target) with their place in the source's order, and its quota.

    A block at the end of the quota that is too long for the words left there
    goes to the end of the order, and the next one takes its place.
    """
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rows = blocks.withColumn("passes", F.least(passes, F.lit(MOST_TIMES))).withColumn("last", F.lit(False))
    rows = rows.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    of_source = Window.partitionBy("source")
    order = of_source.orderBy("last", _order("source", "block"), "block")
    start = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    for _ in range(PASSED_OVER):
        miss = F.least(F.col("rest") - F.col("start"), F.col("start") + F.col("words") - F.col("rest"))
        rows = rows.withColumn("start", start).withColumn("last", F.col("last") | (miss > LEAST_MISS * F.col("source_size")))
    rows = rows.withColumn("start", start).withColumn("place", F.row_number().over(order)).withColumn("n_blocks", F.count("*").over(of_source))
    inside = F.sum((F.col("start") + F.col("words") / 2 < F.col("rest")).cast("long")).over(of_source)
    return rows.withColumn("quota", F.col("passes") * F.col("n_blocks") + inside).drop("last", "start", "passes", "rest")


def split_quotas(quotas: DataFrame, levels: int = LEVELS, trees: int = 1) -> DataFrame:
    """Quotas (source, quota) divided among shards, as (source, shard, quota), by halving them ``levels`` times.

    A node's blocks have no names yet: they are put in random order and cut in
    the middle, which leaves each source a hypergeometric share of both halves.
    """
    rows = quotas.where("quota > 0").select("source", F.explode(F.sequence(F.lit(1), F.col("quota"))).alias("nth"))
    rows = rows.withColumn("tree", F.pmod(_order("source", "nth", F.lit("tree")), F.lit(trees))).withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("tree", "shard")
        drawn = F.row_number().over(node.orderBy(_order("source", "nth", F.lit(level)), "source", "nth"))
        # Of an odd number, the spare block goes to either side by chance.
        spare = F.pmod(_order("tree", "shard", F.lit(level)), F.lit(2))
        right = (drawn > F.floor((F.count("*").over(node) + spare) / 2)).cast("int")
        rows = rows.withColumn("right", right).withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
    return rows.groupBy("source", "shard").agg(F.count("*").alias("quota"))


def draw_blocks(blocks: DataFrame, quotas: DataFrame) -> DataFrame:
    """Blocks that each shard draws by its quotas, as (source, block, copy, shard).

    ``blocks`` has source, block, place and n_blocks. Shards draw one after the
    other, each going on in the source's order where the one before stopped; at
    its end the next pass begins.
    """
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("quota").over(before), F.lit(0))
    draws = quotas.withColumn("first", first).select("source", "shard", F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("quota"))).alias("draw"))
    copies = blocks.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(MOST_TIMES))))
    copies = copies.withColumn("draw", (F.col("copy") - 1) * F.col("n_blocks") + F.col("place"))
    return copies.join(draws, _same(copies, draws, "source", "draw")).select(copies.source, "block", "copy", "shard")


def plan_mix(docs: DataFrame, levels: int = LEVELS) -> tuple[DataFrame, DataFrame]:
    """What the mix takes, and the sizes behind it.

    The first frame has a row for each time that a document is taken: doc_id,
    text_hash, size, copy, shard, position, the order within the shard, and
    piece, the stretch of that order that one task can hold. The second has a
    row for each input row: doc_id, text_hash, source, size, source_size and
    target. Sizes are counted once and stored in the checkpoint folder, and so
    are the blocks.
    """
    spark = docs.sparkSession
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    counted.write.parquet(path := fresh_dir(spark, "document-sizes"))
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes).withColumn("all_words", F.sum("source_size").over(Window.partitionBy()))
    sized = sizes.join(targets, _same(sizes, targets, "source")).drop(targets.source)
    n_blocks = F.greatest(F.lit(LEAST_BLOCKS), F.col("source_size") / F.greatest(F.lit(BLOCK_WORDS), F.col("all_words") / MOST_BLOCKS))
    sized = sized.withColumn("block", F.pmod(_order("doc_id", "text_hash", F.lit("block")), F.ceil(n_blocks)))

    blocks = sized.groupBy("source", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    block_quotas(blocks).write.parquet(path := fresh_dir(spark, "blocks"))
    blocks = spark.read.parquet(path)
    trees = 1 + MOST_TIMES * blocks.count() // TREE_BLOCKS
    dealt = draw_blocks(blocks, split_quotas(blocks.where("place = 1").select("source", "quota"), levels, trees))

    pieces = F.ceil(F.col("all_words") / (PIECE_WORDS << levels))
    position = F.shiftrightunsigned(_order("doc_id", "copy", F.lit("shuffle")), 1)
    mix = sized.join(dealt, _same(sized, dealt, "source", "block")).withColumn("position", position)
    mix = mix.withColumn("piece", F.floor(F.col("position") / F.lit(float(1 << 63)) * pieces))
    return mix.select("doc_id", "text_hash", "size", "copy", "shard", "piece", "position"), sized


def mix_sources(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The mixed documents, a row for each time that one is taken, shuffled within their shards.

    Columns are those of ``docs``. NULL is a source of its own. Rows that repeat
    an id and its text are taken together.
    """
    mix, _ = plan_mix(docs, levels)
    # Repeated rows are fetched together, so they need one key for each time they are taken.
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than any name of the table
    doc_id, text_hash, shard, piece, position = (free + c for c in ("doc_id", "text_hash", "shard", "piece", "position"))
    keys = mix.dropDuplicates(["doc_id", "text_hash", "copy"]).select("doc_id", "text_hash", "shard", "piece", "position").toDF(doc_id, text_hash, shard, piece, position)
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash))
    rows = docs.join(keys, same).repartition(shard, piece).sortWithinPartitions(shard, position)
    return rows.select(*docs.columns)


def documents_mixed(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix by source weights takes of each document, beside its source's size and target, and the shards they go to."""
    mix, sized = plan_mix(read_table(spark, base, "documents"))
    taken = mix.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        (F.max("copy") * F.max("size")).alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards")
    )
    rows = sized.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "shards")
