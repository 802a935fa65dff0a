"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir


def _stored(df: DataFrame) -> tuple[DataFrame, tuple]:
    """``df`` written to the checkpoint folder and read again, with a digest of its rows."""
    spark = df.sparkSession
    df.write.parquet(path := fresh_dir(spark, "links"))
    rows = spark.read.parquet(path)
    return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (u, v); a component is named for its smallest id.

    Each round points the neighbours of every id to the smallest among them,
    first the larger neighbours, then the smaller ones, until nothing changes
    (the alternating star algorithm of Kiveris et al., SoCC 2014). Links stay
    in Spark, and each round's are stored, so that no lineage builds up.
    """
    links, before = _stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links, after = _stored(smaller.where("u <> v").distinct())
        if after == before:
            break
        before = after
    ends = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return ends.union(links.select("v", "v").distinct())
