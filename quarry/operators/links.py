"""Distances and weights over the links of a large graph.

Both work in rounds. A round joins the links once and stores its result in the
checkpoint folder, so that lineage does not build up and a lost executor costs
no more than the round at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir

#: Share of weight that is passed on along links.
DAMPING = 0.85
#: Weights have settled once none changes by more than this share of itself.
SETTLED = 1e-5
#: Rounds that are planned together, with one stored result.
ROUNDS_AT_ONCE = 4
#: Links of a node that are kept in one row, about.
ENDS_AT_ONCE = 10_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    df.write.parquet(path := fresh_dir(df.sparkSession, name))
    return df.sparkSession.read.parquet(path)


def both_ways(links: DataFrame) -> DataFrame:
    """Each link (u, v) in both directions, once; links of a node to itself go."""
    other = links.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return links.select("u", "v").union(other).where("u <> v").distinct()


def distances(links: DataFrame, start: int) -> DataFrame:
    """Fewest links from ``start`` to each node that it leads to: node_id, distance.

    ``links`` holds every link in both directions. A round follows the links of
    the nodes found last. What it meets lies among these, the ones before them,
    or is new, so only two rounds are compared and not all that was found.
    """
    spark = links.sparkSession
    links = _stored(links, "links")
    last = _stored(spark.range(1).select(F.lit(start).cast("long").alias("node_id"), F.lit(0).alias("distance")), "found")
    found, before = last, last
    while not last.isEmpty():
        met = links.join(last, links.u == last.node_id).select(F.col("v").alias("node_id"), (F.col("distance") + 1).alias("distance")).distinct()
        known = last.union(before).select("node_id")
        before, last = last, _stored(met.join(known, "node_id", "left_anti"), "found")
        found = found.union(last)
    return found


def importance(nodes: DataFrame, links: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """PageRank of each node: node_id, weight. All weights sum to 1.

    ``nodes`` holds each node_id once, ``links`` every link in both directions.
    A node passes its weight on in equal shares; the weight of nodes without
    links goes to all nodes alike. Such nodes get no more than that, so their
    weight is known from the start and only linked nodes take part in rounds.
    Weights start in proportion to the number of links, close to where they
    settle.
    """
    degree = links.groupBy(F.col("u").alias("node_id")).agg(F.count("*").alias("degree"))
    degree = _stored(degree, "degrees")
    # Rounds join a few rows for each node, not one for each link; a hub's links fill several.
    part = F.pmod(F.xxhash64("v"), F.ceil(F.col("degree") / ENDS_AT_ONCE)).alias("part")
    ends = links.join(degree, links.u == degree.node_id).groupBy("u", "degree", part).agg(F.collect_list("v").alias("ends"))
    links = _stored(ends.select("u", "degree", "ends"), "links")
    n = nodes.count()
    linked, ends = degree.agg(F.count("*"), F.sum("degree")).first()
    least = (1 - damping) / (n - damping * (n - linked)) if n else 0.0
    weights = degree.select("node_id", (F.lit(least) + F.col("degree") * ((1 - n * least) / (ends or 1))).alias("weight"))
    change = 1.0 if linked else 0.0
    while change > settled:
        before = weights
        for _ in range(ROUNDS_AT_ONCE):
            shares = links.join(weights, links.u == weights.node_id).select(F.explode("ends").alias("node_id"), (F.col("weight") / F.col("degree")).alias("share"))
            passed = shares.groupBy("node_id").agg(F.sum("share").alias("got"))
            weights = passed.select("node_id", (F.lit(least) + F.lit(damping) * F.col("got")).alias("weight"))
        weights = _stored(weights, "weights")
        both = weights.join(before.withColumnRenamed("weight", "before"), "node_id")
        change = both.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("weight"))).first()[0]
    return nodes.join(weights, "node_id", "left").select("node_id", F.coalesce("weight", F.lit(least)).alias("weight"))
