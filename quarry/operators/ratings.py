"""Cleaning of raw rating events.

Raw events hold repeats, re-ratings, NULLs and out-of-range values. The
similarity and summary jobs work on *effective ratings*: one current rating per
(user, movie).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MIN_RATING = 1
MAX_RATING = 5
_OLDEST = -(1 << 63)


def is_valid_rating(movie: str = "movie_id", rating: str = "rating") -> Column:
    """A usable rating event: a movie id and a rating from 1 to 5."""
    return F.col(movie).isNotNull() & F.col(rating).between(MIN_RATING, MAX_RATING)


def latest_ratings(
    ratings: DataFrame, user: str = "user_id", movie: str = "movie_id",
    rating: str = "rating", rated_at: str = "rated_at",
) -> DataFrame:
    """One row per (user, movie): its latest valid rating.

    A NULL time is older than any time; among rows at the same time the higher
    rating wins, so exact repeats collapse to one. Time and rating make one
    decimal number, whose largest value a hash aggregate finds without a sort.
    Partial results are combined before a shuffle, so a pair repeated many
    times never gathers its rows in one task.
    """
    time = F.coalesce(F.col(rated_at).cast("decimal(20,0)"), F.lit(_OLDEST).cast("decimal(20,0)"))
    newest = time * F.lit(10).cast("decimal(2,0)") + F.col(rating).cast("decimal(3,2)")
    return (
        ratings.where(is_valid_rating(movie, rating))
        .groupBy(user, movie)
        .agg(F.max_by(rating, newest).alias(rating), F.max_by(rated_at, newest).alias(rated_at))
    )


def center_by_user(ratings: DataFrame, user: str = "user_id", rating: str = "rating",
                   out: str = "centered") -> DataFrame:
    """Add ``out`` = rating minus the mean of all that user's ratings.

    The user means are an aggregate joined back on the user key; a user with
    many ratings costs one mean row, not a window over all their rows.
    """
    means = ratings.groupBy(user).agg(F.avg(rating).alias("_mean"))
    return (
        ratings.join(means, user)
        .withColumn(out, F.col(rating).cast("double") - F.col("_mean"))
        .drop("_mean")
    )


REJECT_REASONS = ("null_movie", "null_rating", "rating_out_of_range", "unknown_movie")


def rating_reject_reason(
    ratings: DataFrame, catalogue: DataFrame, movie: str = "movie_id", rating: str = "rating",
    reason: str = "reason",
) -> DataFrame:
    """Add ``reason``: the first failing check of each row, NULL when it passes.

    Checks in order: NULL movie, NULL rating, rating outside 1..5, movie id
    absent from ``catalogue``.
    """
    known = catalogue.select(F.col(movie).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    joined = ratings.join(known, F.col(movie) == F.col("_known"), "left")
    why = (
        F.when(F.col(movie).isNull(), F.lit("null_movie"))
        .when(F.col(rating).isNull(), F.lit("null_rating"))
        .when(~F.col(rating).between(MIN_RATING, MAX_RATING), F.lit("rating_out_of_range"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    return joined.withColumn(reason, why).drop("_known")
