"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import fresh_dir

#: Rows of a key that one task looks through, about.
STRETCH_ROWS = 1_000_000


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, value: str, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """``left`` with ``last_time`` and ``last_value``: time and value of the latest row of ``right`` before it.

    ``right`` holds each (key, time) once. Both tables are laid one after the
    other and each row takes the last value seen so far, so rows are sorted and
    never paired. A key with very many rows is cut into stretches of time, and
    a stretch begins with the last value of those before it. Rows of ``left``
    without an earlier row, or without a key or time, have NULLs.
    """
    spark = left.sparkSession
    names = left.columns
    row = F.struct(*names).alias("row")
    told = F.struct(F.col(time).alias("time"), F.col(value).alias("value"))
    # At equal times, rows of the left come first: only earlier values count.
    both = left.select(F.col(key).alias("key"), F.col(time).alias("time"), F.lit(0).alias("side"), row, F.lit(None).cast(right.select(told).schema[0].dataType).alias("told"))
    right = right.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    both = both.unionByName(right.select(F.col(key).alias("key"), F.col(time).alias("time"), F.lit(1).alias("side"), F.lit(None).cast(left.select(row).schema[0].dataType).alias("row"), told.alias("told")))
    order = ["key", "time", "side"]
    stretches = max(1, -(-both.count() // stretch_rows))
    both.repartitionByRange(stretches, *order).withColumn("stretch", F.spark_partition_id()).write.parquet(path := fresh_dir(spark, "laid-out"))
    both = spark.read.parquet(path)
    ends = both.groupBy("key", "stretch").agg(F.max_by("told", F.when(F.col("told").isNotNull(), F.col("time"))).alias("end"))
    before = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(F.col("key").alias("_key"), F.col("stretch").alias("_stretch"), F.last("end", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("key", "stretch").orderBy("time", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("seen", F.last("told", ignorenulls=True).over(so_far)).where("side = 0")
    joined = seen.join(ends, F.col("key").eqNullSafe(F.col("_key")) & (F.col("stretch") == F.col("_stretch")))
    found = F.when(F.col("key").isNotNull() & F.col("time").isNotNull(), F.coalesce("seen", "carried"))
    return joined.withColumn("found", found).select("row.*", F.col("found.time").alias("last_time"), F.col("found.value").alias("last_value"))
