"""Jobs over people profiles (``friend_profiles``)."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import mean_rounded
from quarry.functions.udfs import register_sql_function
from quarry.session import read_table, ship_by_value

# The squaring function runs in Python workers; ship it with the task.
ship_by_value(sys.modules[__name__])


def people_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Head count per age; NULL age is its own group and odd ages are kept."""
    return read_table(spark, base, "friend_profiles").groupBy("age").agg(F.count(F.lit(1)).alias("n"))


PEOPLE_BY_AGE_SQL = "SELECT age, count(*) AS n FROM friend_profiles GROUP BY age"


def friends_by_age(spark: SparkSession, base: str, digits: int = 2) -> DataFrame:
    """Mean friend count per age, rounded half away from zero on the exact quotient."""
    p = read_table(spark, base, "friend_profiles")
    g = p.groupBy("age").agg(F.sum("friends").alias("_s"), F.count("friends").alias("_n"))
    return g.select("age", mean_rounded(F.col("_s"), F.col("_n"), digits).alias("avg_friends"))


FRIENDS_BY_AGE_SQL = """
SELECT age, CASE WHEN count(friends) = 0 THEN NULL
  ELSE CAST(sign(sum(friends)) * floor((abs(sum(friends)) * 200 + count(friends)) / (2 * count(friends))) AS DOUBLE) / 100
  END AS avg_friends
FROM friend_profiles GROUP BY age
"""


def _square(values: pd.Series) -> pd.Series:
    return values.astype("Int64") * values.astype("Int64")


def friends_squared_sql(spark: SparkSession, base: str, function_name: str = "square_int") -> DataFrame:
    """Friend counts squared by a user-registered function called from SQL text."""
    register_sql_function(spark, function_name, _square, "bigint")
    return spark.sql(
        f"SELECT user_id, {function_name}(friends) AS friends_squared FROM {{profiles}}",
        profiles=read_table(spark, base, "friend_profiles"),
    )


FRIENDS_SQUARED_SQL_SQL = """
SELECT user_id, CAST(friends AS BIGINT) * friends AS friends_squared FROM friend_profiles
"""
