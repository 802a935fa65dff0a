"""Relational building blocks shared by the jobs: lookups, ranks, top-k,
minimum rows and cogroup.

All of them are plain DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quarry.session import checkpoint_root

#: Rows that :func:`global_row_number` sorts in one task, about.
RANGE_ROWS = 1_000_000


def lookup_labels(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    label: str,
    *,
    on: str | None = None,
    alias: str | None = None,
) -> DataFrame:
    """Attach ``dim[label]`` to each row of ``df`` by equal key; NULL when missing.

    ``key`` names the column of ``dim``; ``on`` the column of ``df`` (same
    name by default). ``dim`` must hold at most one row per key. Every row of
    ``df`` is kept, including those with a NULL or unknown key. Spark
    broadcasts ``dim`` if its measured size allows.
    """
    on = on or key
    alias = alias or label
    lookup = dim.select(F.col(key).alias("_lk_key"), F.col(label).alias(alias))
    return df.join(lookup, F.col(on) == F.col("_lk_key"), "left").drop("_lk_key")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank``.

    ``order`` must be a total order (end it with a unique key). Spark plans a
    distributed take-ordered: each task keeps its own best ``k`` and only
    those reach the final merge, so the window below sees at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered in ``rank``.

    Spark plans this as a group limit before the shuffle, so hot groups are cut
    to ``k`` rows per task before they move.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Number every row 1..N in ``order`` without gathering rows in one task.

    Rows are range-partitioned and sorted on ``order`` (which must be total),
    each row takes its position inside its partition, and a per-partition
    offset (one row per partition, so of bounded size) is added to it. There is
    a partition for every :data:`RANGE_ROWS` rows unless ``partitions`` is given.
    The input is stored in the session's checkpoint folder before it is counted
    and divided, so it is computed only once, and again once it is in order, so
    that offsets and rows come from the same data.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    n = partitions or 1 + stored.count() // RANGE_ROWS
    ranged = (
        stored.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), 33))
        .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
        .drop("_rid", "_part", "_pos", "_offset")
    )


def rows_at_min(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the global minimum of ``col``.

    The minimum is a one-row aggregate; joining it back is a broadcast of a
    single row.
    """
    low = df.agg(F.min(col).alias("_min"))
    return df.join(F.broadcast(low), F.col(col) == F.col("_min")).drop("_min")


def cogroup(
    left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
    left_name: str, right_name: str,
) -> DataFrame:
    """For each key of either side, both sides' non-NULL values side by side.

    ``left`` values are pre-counted per (key, value) before the shuffle, so a
    key with many repeated values moves one row per distinct value; the array
    is expanded from those counts in ascending order. ``right`` values are
    collected as they are, sorted. A side without values gives an empty array.
    """
    lside = (
        left.where(F.col(key).isNotNull())
        .groupBy(key, left_value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(key)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(F.col(left_value).isNotNull(), F.struct(F.col(left_value).alias("v"), "_n"))
                )
            ).alias("_vc")
        )
        .select(
            key,
            F.flatten(
                F.transform("_vc", lambda s: F.array_repeat(s["v"], s["_n"].cast("int")))
            ).alias(left_name),
        )
    )
    rside = (
        right.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(right_value)).alias(right_name))
    )
    out = lside.join(rside, key, "full")
    empty_l = F.array().cast(ArrayType(left.schema[left_value].dataType))
    empty_r = F.array().cast(ArrayType(right.schema[right_value].dataType))
    return out.select(
        key,
        F.coalesce(F.col(left_name), empty_l).alias(left_name),
        F.coalesce(F.col(right_name), empty_r).alias(right_name),
    )
