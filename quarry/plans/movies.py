"""Jobs over movie rating events (``movie_ratings``) and the catalogue
(``movie_titles``).

Each job takes a SparkSession and the folder holding the tables, and returns a
DataFrame. Jobs whose purpose is to store a result write it under a fresh
folder in the session's checkpoint root and return the rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quarry.operators import similarity as sim
from quarry.operators.ratings import latest_ratings as _latest
from quarry.operators.ratings import rating_reject_reason
from quarry.operators.relational import cogroup, lookup_labels, top_k
from quarry.operators.sampling import bernoulli_sample
from quarry.session import fresh_dir, read_table
from quarry.sources.files import read_catalogue, read_json, write_catalogue, write_json

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("rated_at", LongType()),
    ]
)

# Period bounds in epoch seconds (UTC): 2019-01-01, 2022-01-01, 2025-01-01.
EARLY_START = 1546300800
LATE_START = 1640995200
LATE_END = 1735689600

DEFAULT_TARGET = 50


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_ratings")


def _titles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_titles")


def _effective(spark: SparkSession, base: str) -> DataFrame:
    return _latest(_ratings(spark, base))


# --- cleaning -----------------------------------------------------------------


def latest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each user's latest valid rating of each movie (the effective ratings)."""
    return _effective(spark, base)


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
           ORDER BY coalesce(rated_at, -9223372036854775808) DESC, rating DESC) AS rn
  FROM movie_ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 1 AND 5) t
WHERE rn = 1
"""


def rating_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Split raw ratings into a clean table and a quarantine table with reasons.

    Both tables are written under ``out`` (a fresh folder by default),
    replacing earlier content; the quarantined rows are returned, read back.
    """
    checked = rating_reject_reason(_ratings(spark, base), _titles(spark, base))
    out = out or fresh_dir(spark, "rating-quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(
        "user_id", "movie_id", "rating", "rated_at", "reason"
    )


RATING_QUARANTINE_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
  CASE WHEN r.movie_id IS NULL THEN 'null_movie'
       WHEN r.rating IS NULL THEN 'null_rating'
       WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
       ELSE 'unknown_movie' END AS reason
FROM movie_ratings r LEFT JOIN (SELECT DISTINCT movie_id FROM movie_titles) t ON r.movie_id = t.movie_id
WHERE r.movie_id IS NULL OR r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5 OR t.movie_id IS NULL
"""


# --- counts and summaries -------------------------------------------------------


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Number of rating rows per rating value, repeats and odd values included."""
    r = _ratings(spark, base)
    return (
        r.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM movie_ratings WHERE rating IS NOT NULL GROUP BY rating
"""


def _views(spark: SparkSession, base: str) -> DataFrame:
    return (
        _ratings(spark, base)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def popular_movies(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most rating rows, ties by the smaller id."""
    return top_k(_views(spark, base), [F.col("views").desc(), F.col("movie_id").asc()], k).select(
        "movie_id", "views", F.col("rank").cast("int")
    )


POPULAR_MOVIES_SQL = """
SELECT movie_id, views, CAST(row_number() OVER (ORDER BY views DESC, movie_id) AS INT) AS rank
FROM (SELECT movie_id, count(*) AS views FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id) t
ORDER BY views DESC, movie_id LIMIT 10
"""


def popular_movies_named(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """:func:`popular_movies` with catalogue titles as stored (NULL when missing)."""
    top = popular_movies(spark, base, k)
    return lookup_labels(top, _titles(spark, base), "movie_id", "title").select(
        "movie_id", "views", "rank", "title"
    )


POPULAR_MOVIES_NAMED_SQL = f"""
SELECT p.movie_id, p.views, p.rank, t.title
FROM ({POPULAR_MOVIES_SQL}) p LEFT JOIN movie_titles t ON p.movie_id = t.movie_id
"""


def ratings_with_titles(spark: SparkSession, base: str) -> DataFrame:
    """Every raw rating row with its catalogue title (NULL when unknown)."""
    return lookup_labels(_ratings(spark, base), _titles(spark, base), "movie_id", "title").select(
        "user_id", "movie_id", "rating", "rated_at", "title"
    )


RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, t.title
FROM movie_ratings r LEFT JOIN movie_titles t ON r.movie_id = t.movie_id
"""


def catalogue_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue movie with its number of effective ratings (0 if none)."""
    counts = _effective(spark, base).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (
        _titles(spark, base)
        .select("movie_id", "title")
        .join(counts, "movie_id", "left")
        .select("movie_id", "title", F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"))
    )


CATALOGUE_RATING_COUNTS_SQL = f"""
SELECT t.movie_id, t.title, CAST(coalesce(c.n, 0) AS BIGINT) AS n_ratings
FROM movie_titles t LEFT JOIN (SELECT movie_id, count(*) AS n FROM ({LATEST_RATINGS_SQL}) e GROUP BY movie_id) c
  ON t.movie_id = c.movie_id
"""


def untitled_movies(spark: SparkSession, base: str) -> DataFrame:
    """Movie ids used by ratings but absent from the catalogue, with row counts."""
    counts = _views(spark, base).withColumnRenamed("views", "n_rows")
    known = _titles(spark, base).select("movie_id")
    return counts.join(known, "movie_id", "left_anti").select("movie_id", "n_rows")


UNTITLED_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_rows FROM movie_ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_titles WHERE movie_id IS NOT NULL)
GROUP BY movie_id
"""


def movie_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per movie id, all its rating values (ascending) and its catalogue titles."""
    return cogroup(
        _ratings(spark, base), _titles(spark, base), "movie_id", "rating", "title", "ratings", "titles"
    ).select("movie_id", "ratings", "titles")


MOVIE_COGROUP_SQL = """
SELECT coalesce(r.movie_id, t.movie_id) AS movie_id,
       coalesce(r.ratings, CAST([] AS INTEGER[])) AS ratings,
       coalesce(t.titles, CAST([] AS VARCHAR[])) AS titles
FROM (SELECT movie_id, list(rating ORDER BY rating) FILTER (WHERE rating IS NOT NULL) AS ratings
      FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id) r
FULL OUTER JOIN (SELECT movie_id, list(title ORDER BY title) FILTER (WHERE title IS NOT NULL) AS titles
                 FROM movie_titles WHERE movie_id IS NOT NULL GROUP BY movie_id) t
  ON r.movie_id = t.movie_id
"""


def _period_flags(r: DataFrame) -> DataFrame:
    t = F.col("rated_at")
    early = (t >= EARLY_START) & (t < LATE_START)
    late = (t >= LATE_START) & (t < LATE_END)
    return r.groupBy("user_id").agg(
        F.max(F.when(early, 1).otherwise(0)).alias("_early"),
        F.max(F.when(late, 1).otherwise(0)).alias("_late"),
    )


def lapsed_raters(spark: SparkSession, base: str) -> DataFrame:
    """Users with ratings in 2019–2021 and none in 2022–2024."""
    f = _period_flags(_ratings(spark, base))
    return f.where((F.col("_early") == 1) & (F.col("_late") == 0)).select("user_id")


LAPSED_RATERS_SQL = f"""
SELECT user_id FROM movie_ratings GROUP BY user_id
HAVING max(CASE WHEN rated_at >= {EARLY_START} AND rated_at < {LATE_START} THEN 1 ELSE 0 END) = 1
   AND max(CASE WHEN rated_at >= {LATE_START} AND rated_at < {LATE_END} THEN 1 ELSE 0 END) = 0
"""


def returning_raters(spark: SparkSession, base: str) -> DataFrame:
    """Users with ratings both in 2019–2021 and in 2022–2024."""
    f = _period_flags(_ratings(spark, base))
    return f.where((F.col("_early") == 1) & (F.col("_late") == 1)).select("user_id")


RETURNING_RATERS_SQL = f"""
SELECT user_id FROM movie_ratings GROUP BY user_id
HAVING max(CASE WHEN rated_at >= {EARLY_START} AND rated_at < {LATE_START} THEN 1 ELSE 0 END) = 1
   AND max(CASE WHEN rated_at >= {LATE_START} AND rated_at < {LATE_END} THEN 1 ELSE 0 END) = 1
"""


def movie_distinct_raters(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users per movie, whatever the rating or time."""
    return (
        _ratings(spark, base)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("raters"))
    )


MOVIE_DISTINCT_RATERS_SQL = """
SELECT movie_id, count(DISTINCT user_id) AS raters FROM movie_ratings
WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def approx_movie_raters(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per movie (relative error ``rsd``).

    Each movie keeps a fixed-size sketch, merged map-side, so the cost does not
    grow with the number of raters of a movie.
    """
    return (
        _ratings(spark, base)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("raters_estimate"))
    )


def ratings_sample(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the raw rows; each repeat drawn on its own."""
    return bernoulli_sample(_ratings(spark, base), fraction, seed).select(
        "user_id", "movie_id", "rating", "rated_at"
    )


def ratings_overall_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: volumes, distinct users and movies, time range, mean rating.

    The raw and effective aggregates are each one row; they are combined by a
    union and a final aggregate rather than a join.
    """
    r = _ratings(spark, base)
    e = _latest(r)
    raw = r.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    eff = e.agg(F.count(F.lit(1)).alias("n_effective"), F.avg("rating").alias("mean_rating"))
    cols = ["n_rows", "n_effective", "n_users", "n_movies", "first_rated_at", "last_rated_at", "mean_rating"]
    both = raw.unionByName(eff, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in cols]).select(
        *[F.col(c).cast("double" if c == "mean_rating" else "long").alias(c) for c in cols]
    )


RATINGS_OVERALL_SUMMARY_SQL = f"""
SELECT CAST(r.n_rows AS BIGINT) AS n_rows, CAST(e.n_effective AS BIGINT) AS n_effective,
       CAST(r.n_users AS BIGINT) AS n_users, CAST(r.n_movies AS BIGINT) AS n_movies,
       r.first_rated_at, r.last_rated_at, e.mean_rating
FROM (SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
             min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at FROM movie_ratings) r,
     (SELECT count(*) AS n_effective, avg(rating) AS mean_rating FROM ({LATEST_RATINGS_SQL}) x) e
"""


def user_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user: number of effective ratings, their mean and the number of likes."""
    return _effective(spark, base).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating") >= 4).alias("n_likes"),
    )


USER_RATING_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       CAST(sum(CASE WHEN rating >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS n_likes
FROM ({LATEST_RATINGS_SQL}) e GROUP BY user_id
"""


def movie_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per movie: count, mean, min, max and likes of effective ratings, with title."""
    stats = _effective(spark, base).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count_if(F.col("rating") >= 4).alias("n_likes"),
    )
    return lookup_labels(stats, _titles(spark, base), "movie_id", "title").select(
        "movie_id", "title", "n_ratings", "mean_rating", "min_rating", "max_rating", "n_likes"
    )


MOVIE_RATING_STATS_SQL = f"""
SELECT e.movie_id, t.title, count(*) AS n_ratings, avg(e.rating) AS mean_rating,
       min(e.rating) AS min_rating, max(e.rating) AS max_rating,
       CAST(sum(CASE WHEN e.rating >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS n_likes
FROM ({LATEST_RATINGS_SQL}) e LEFT JOIN movie_titles t ON e.movie_id = t.movie_id
GROUP BY e.movie_id, t.title
"""


def genre_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogue genre: effective ratings, distinct rated movies, mean rating.

    Ratings are first reduced to one row per movie (count and sum), so the
    join to the genre lists moves one row per movie however popular it is.
    """
    per_movie = _effective(spark, base).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    genres = _titles(spark, base).select(
        "movie_id", F.explode(F.array_distinct("genres")).alias("genre")
    ).where(F.col("genre").isNotNull())
    return (
        per_movie.join(genres, "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("_n").cast("long").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_movies"),
            (F.sum("_s") / F.sum("_n")).cast("double").alias("mean_rating"),
        )
    )


GENRE_RATING_SUMMARY_SQL = f"""
SELECT g.genre, count(*) AS n_ratings, count(DISTINCT e.movie_id) AS n_movies, avg(e.rating) AS mean_rating
FROM ({LATEST_RATINGS_SQL}) e
JOIN (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movie_titles) g ON e.movie_id = g.movie_id
WHERE g.genre IS NOT NULL
GROUP BY g.genre
"""


def ratings_export_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the raw ratings as JSON lines to ``out`` (replacing its content) and read them back."""
    out = out or fresh_dir(spark, "ratings-json")
    write_json(_ratings(spark, base), out)
    return read_json(spark, out, RATINGS_SCHEMA)


RATINGS_EXPORT_JSON_SQL = "SELECT user_id, movie_id, rating, rated_at FROM movie_ratings"


def movie_catalogue_from_text(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the catalogue as pipe-separated Latin-1 text to ``out``, replacing its content, and read it back."""
    out = out or fresh_dir(spark, "movie-catalogue")
    write_catalogue(_titles(spark, base).select("movie_id", "title", "release_date"), out)
    return read_catalogue(spark, out, "movie_id BIGINT, title STRING, release_date STRING")


# --- raters over time ---


def raters_by_period(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ratings and about how many users gave them, for each month and year (UTC).

    Each day's users are stored as a sketch of at most 16 KB in ``out`` (a
    fresh folder by default), replacing an earlier run. Sketches of any days
    can be merged, so the periods are answered from the stored days alone.
    """
    rated = _ratings(spark, base).where("rated_at is not null")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86400).cast("int"))
    days = rated.groupBy(day.alias("day")).agg(F.count("*").alias("ratings"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("raters"))
    out = out or fresh_dir(spark, "daily-raters")
    days.write.mode("overwrite").parquet(out)
    return estimate_raters(spark.read.parquet(out))


#: Logarithm of the cells in a sketch of users; the error is about 1 %.
SKETCH_BITS = 14


def estimate_raters(days: DataFrame) -> DataFrame:
    """Months and years from daily summaries (day, ratings, raters): period, ratings and raters_estimate."""
    periods = F.explode(F.array(F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"))).alias("period")
    merged = days.select(periods, "ratings", "raters").groupBy("period").agg(F.sum("ratings").alias("ratings"), F.hll_union_agg("raters").alias("raters"))
    return merged.select("period", "ratings", F.hll_sketch_estimate("raters").alias("raters_estimate"))


# --- similarity -------------------------------------------------------------------


def _bounded(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """Effective ratings, and the number of all ratings: there are no more than that."""
    ratings = _ratings(spark, base)
    return _latest(ratings), ratings.count()


def _often_rated(ratings: DataFrame, least: int) -> DataFrame:
    """Ratings of movies that have ``least`` or more; no other can reach that support in a pair."""
    often = ratings.groupBy("movie_id").count().where(F.col("count") >= least).select("movie_id")
    return ratings.join(often, "movie_id", "left_semi")


def movie_similarity_pearson(spark: SparkSession, base: str) -> DataFrame:
    """Pearson similarity of every pair of movies with a common rater."""
    effective, rows = _bounded(spark, base)
    return sim.pearson_similarity(effective, rows=rows)


def movie_similarity_adjusted_cosine(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted cosine (user-mean-centred) similarity of every co-rated pair."""
    effective, rows = _bounded(spark, base)
    return sim.adjusted_cosine_similarity(effective, rows=rows)


def movie_similarity_euclidean(spark: SparkSession, base: str) -> DataFrame:
    """Euclidean-distance similarity of every co-rated pair."""
    effective, rows = _bounded(spark, base)
    return sim.euclidean_similarity(effective, rows=rows)


def movie_co_liked(spark: SparkSession, base: str, min_rating: int = 4) -> DataFrame:
    """Number of users liking both movies, for every pair liked in common."""
    effective, rows = _bounded(spark, base)
    return sim.co_liked(effective, min_rating, rows=rows)


def movie_similarity_jaccard(spark: SparkSession, base: str, min_rating: int = 4) -> DataFrame:
    """Jaccard overlap of the liker sets of every pair liked in common."""
    effective, rows = _bounded(spark, base)
    return sim.jaccard_similarity(effective, min_rating, rows=rows)


def _recommend(spark: SparkSession, base: str, metric: str, target: int, **overrides) -> DataFrame:
    return sim.recommend(_effective(spark, base), _titles(spark, base), target, metric, **overrides)


def similar_movies_pearson(spark: SparkSession, base: str, target: int = DEFAULT_TARGET, **overrides) -> DataFrame:
    """The ten movies most similar to ``target`` by Pearson score, with titles."""
    return _recommend(spark, base, "pearson", target, **overrides)


def similar_movies_adjusted_cosine(spark: SparkSession, base: str, target: int = DEFAULT_TARGET,
                                   **overrides) -> DataFrame:
    """The ten movies most similar to ``target`` by adjusted cosine, with titles."""
    return _recommend(spark, base, "adjusted_cosine", target, **overrides)


def similar_movies_euclidean(spark: SparkSession, base: str, target: int = DEFAULT_TARGET,
                             **overrides) -> DataFrame:
    """The ten movies most similar to ``target`` by Euclidean similarity, with titles."""
    return _recommend(spark, base, "euclidean", target, **overrides)


def similar_movies_co_liked(spark: SparkSession, base: str, target: int = DEFAULT_TARGET,
                            **overrides) -> DataFrame:
    """The ten movies most often liked together with ``target``, with titles."""
    return _recommend(spark, base, "co_liked", target, **overrides)


def similar_movies_jaccard(spark: SparkSession, base: str, target: int = DEFAULT_TARGET,
                           **overrides) -> DataFrame:
    """The ten movies whose likers overlap most with ``target``'s, with titles."""
    return _recommend(spark, base, "jaccard", target, **overrides)


def similar_movies_all_targets(spark: SparkSession, base: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Top-``k`` Pearson neighbours of every movie, stored as a table.

    Written to ``out`` (a fresh folder by default), replacing an earlier
    run, and returned read back.
    """
    effective, rows = _bounded(spark, base)
    preset = sim.PRESETS["pearson"]
    sims = sim.pearson_similarity(_often_rated(effective, preset["min_support"]), rows=rows, least=preset["min_support"])
    best = sim.nearest_neighbours(sims, k=k, **preset)
    out = out or fresh_dir(spark, "neighbours-pearson")
    best.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "movie_id", "neighbor_id", "score", "support", F.col("rank").cast("int")
    )


def movie_neighbours_adjusted_cosine(spark: SparkSession, base: str, k: int = 10,
                                     out: str | None = None) -> DataFrame:
    """Top-``k`` adjusted-cosine neighbours of every movie (score > 0.6, support > 60), stored as a table."""
    effective, rows = _bounded(spark, base)
    preset = sim.PRESETS["adjusted_cosine"]
    sims = sim.adjusted_cosine_similarity(effective, rows=rows, least=preset["min_support"])
    best = sim.nearest_neighbours(sims, k=k, **preset)
    out = out or fresh_dir(spark, "neighbours-adjusted-cosine")
    best.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "movie_id", "neighbor_id", "score", "support", F.col("rank").cast("int")
    )


def recommend_for_user(spark: SparkSession, base: str, user_id: int = 100000000, k: int = 10) -> DataFrame:
    """The ``k`` unseen movies closest to what a user likes, with titles.

    A movie's score is the sum of its Pearson scores (0.3 or more over 100 or
    more common users) with the movies that the user rated 4 or 5. Scores are
    ranked to six decimals, ties by the smaller id. A movie that the user rated
    in any way, even invalidly, is not unseen.
    """
    effective, rows = _bounded(spark, base)
    preset = sim.PRESETS["pearson"]
    pairs = sim.pearson_similarity(_often_rated(effective, preset["min_support"]), rows=rows, least=preset["min_support"])
    close = pairs.where((F.col("score") >= preset["min_score"]) & (F.col("support") >= preset["min_support"]))
    unseen = sim.unseen_by_user(_ratings(spark, base), effective, close, user_id)
    best = top_k(unseen, [F.round("score", 6).desc(), F.col("movie_id").asc()], k)
    return lookup_labels(best, _titles(spark, base), "movie_id", "title").select(
        F.lit(user_id).cast("long").alias("user_id"), "movie_id", "title", "score", "n_likes", F.col("rank").cast("int").alias("rank")
    )


# Co-rating sums in SQL: the pair self-join, for checking the sums by group of movies.
_PAIR_SUMS_SQL = """
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n,
       sum(a.{v}) AS sx, sum(b.{v}) AS sy, sum(a.{v} * b.{v}) AS sxy,
       sum(a.{v} * a.{v}) AS sxx, sum(b.{v} * b.{v}) AS syy
FROM ({src}) a JOIN ({src}) b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id
"""

_EFFECTIVE_DOUBLE = f"SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating FROM ({LATEST_RATINGS_SQL}) e"

MOVIE_SIMILARITY_PEARSON_SQL = f"""
SELECT movie_a, movie_b,
  CASE WHEN sqrt(greatest(n*sxx - sx*sx, 0) * greatest(n*syy - sy*sy, 0)) = 0 THEN 0.0
       ELSE (n*sxy - sx*sy) / sqrt(greatest(n*sxx - sx*sx, 0) * greatest(n*syy - sy*sy, 0)) END AS score,
  CAST(n AS BIGINT) AS support
FROM ({_PAIR_SUMS_SQL.format(v="rating", src=_EFFECTIVE_DOUBLE)}) s
"""

MOVIE_SIMILARITY_EUCLIDEAN_SQL = f"""
SELECT movie_a, movie_b, 1.0 / (1.0 + sqrt(greatest(sxx + syy - 2*sxy, 0))) AS score,
  CAST(n AS BIGINT) AS support
FROM ({_PAIR_SUMS_SQL.format(v="rating", src=_EFFECTIVE_DOUBLE)}) s
"""

_CENTRED = f"""
SELECT e.user_id, e.movie_id, e.rating - m.mean AS centered
FROM ({_EFFECTIVE_DOUBLE}) e JOIN (SELECT user_id, avg(rating) AS mean FROM ({_EFFECTIVE_DOUBLE}) x GROUP BY user_id) m
  ON e.user_id = m.user_id
"""

MOVIE_SIMILARITY_ADJUSTED_COSINE_SQL = f"""
SELECT movie_a, movie_b,
  CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
  CAST(n AS BIGINT) AS support
FROM ({_PAIR_SUMS_SQL.format(v="centered", src=_CENTRED)}) s
"""

_LIKES = f"SELECT user_id, movie_id, 1.0 AS liked FROM ({LATEST_RATINGS_SQL}) e WHERE rating >= 4"

MOVIE_CO_LIKED_SQL = f"""
SELECT movie_a, movie_b, 1.0 AS score, CAST(n AS BIGINT) AS support
FROM ({_PAIR_SUMS_SQL.format(v="liked", src=_LIKES)}) s
"""

MOVIE_SIMILARITY_JACCARD_SQL = f"""
SELECT s.movie_a, s.movie_b, CAST(s.n AS DOUBLE) / (ca.c + cb.c - s.n) AS score, CAST(s.n AS BIGINT) AS support
FROM ({_PAIR_SUMS_SQL.format(v="liked", src=_LIKES)}) s
JOIN (SELECT movie_id, count(*) AS c FROM ({_LIKES}) l GROUP BY movie_id) ca ON s.movie_a = ca.movie_id
JOIN (SELECT movie_id, count(*) AS c FROM ({_LIKES}) l GROUP BY movie_id) cb ON s.movie_b = cb.movie_id
"""


def _neighbours_sql(pairs_sql: str, where: str, order: str, target: int = DEFAULT_TARGET) -> str:
    return f"""
SELECT {target} AS movie_id, x.neighbor_id, x.score, x.support,
       CAST(row_number() OVER (ORDER BY {order}, x.neighbor_id) AS INT) AS rank,
       t1.title AS title, t2.title AS neighbor_title
FROM (SELECT CASE WHEN movie_a = {target} THEN movie_b ELSE movie_a END AS neighbor_id, score, support
      FROM ({pairs_sql}) p WHERE (movie_a = {target} OR movie_b = {target}) AND {where}) x
LEFT JOIN movie_titles t1 ON t1.movie_id = {target}
LEFT JOIN movie_titles t2 ON t2.movie_id = x.neighbor_id
ORDER BY {order}, x.neighbor_id LIMIT 10
"""


SIMILAR_MOVIES_PEARSON_SQL = _neighbours_sql(
    MOVIE_SIMILARITY_PEARSON_SQL, "score >= 0.3 AND support >= 100", "x.score DESC")
SIMILAR_MOVIES_ADJUSTED_COSINE_SQL = _neighbours_sql(
    MOVIE_SIMILARITY_ADJUSTED_COSINE_SQL, "score > 0.6 AND support > 60", "x.score DESC")
SIMILAR_MOVIES_EUCLIDEAN_SQL = _neighbours_sql(
    MOVIE_SIMILARITY_EUCLIDEAN_SQL, "score >= 0.3 AND support >= 10", "x.score DESC")
SIMILAR_MOVIES_CO_LIKED_SQL = _neighbours_sql(
    MOVIE_CO_LIKED_SQL, "score >= 1.0 AND support >= 240", "x.support DESC")
SIMILAR_MOVIES_JACCARD_SQL = _neighbours_sql(MOVIE_SIMILARITY_JACCARD_SQL, "TRUE", "x.score DESC")

SIMILAR_MOVIES_ALL_TARGETS_SQL = f"""
SELECT movie_id, neighbor_id, score, support, rank FROM (
  SELECT movie_id, neighbor_id, score, support,
         CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, neighbor_id) AS INT) AS rank
  FROM (SELECT movie_a AS movie_id, movie_b AS neighbor_id, score, support FROM ({MOVIE_SIMILARITY_PEARSON_SQL}) p
        UNION ALL
        SELECT movie_b, movie_a, score, support FROM ({MOVIE_SIMILARITY_PEARSON_SQL}) q) u
  WHERE score >= 0.3 AND support >= 100) r
WHERE rank <= 10
"""

MOVIE_NEIGHBOURS_ADJUSTED_COSINE_SQL = f"""
SELECT movie_id, neighbor_id, score, support, rank FROM (
  SELECT movie_id, neighbor_id, score, support,
         CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, neighbor_id) AS INT) AS rank
  FROM (SELECT movie_a AS movie_id, movie_b AS neighbor_id, score, support FROM ({MOVIE_SIMILARITY_ADJUSTED_COSINE_SQL}) p
        UNION ALL
        SELECT movie_b, movie_a, score, support FROM ({MOVIE_SIMILARITY_ADJUSTED_COSINE_SQL}) q) u
  WHERE score > 0.6 AND support > 60) r
WHERE rank <= 10
"""

RECOMMEND_FOR_USER_SQL = f"""
SELECT CAST(100000000 AS BIGINT) AS user_id, s.movie_id, t.title, s.score, s.n_likes,
       CAST(row_number() OVER (ORDER BY round(s.score, 6) DESC, s.movie_id) AS INT) AS rank
FROM (SELECT p.movie_id, sum(p.score) AS score, count(*) AS n_likes
      FROM (SELECT movie_a AS liked, movie_b AS movie_id, score, support FROM ({MOVIE_SIMILARITY_PEARSON_SQL}) x
            UNION ALL
            SELECT movie_b, movie_a, score, support FROM ({MOVIE_SIMILARITY_PEARSON_SQL}) y) p
      JOIN ({LATEST_RATINGS_SQL}) l ON l.movie_id = p.liked AND l.user_id = 100000000 AND l.rating >= 4
      WHERE p.score >= 0.3 AND p.support >= 100
        AND p.movie_id NOT IN (SELECT movie_id FROM movie_ratings WHERE user_id = 100000000 AND movie_id IS NOT NULL)
      GROUP BY p.movie_id) s
LEFT JOIN movie_titles t ON s.movie_id = t.movie_id
ORDER BY round(s.score, 6) DESC, s.movie_id LIMIT 10
"""


def rater_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of the users who began rating in a month (UTC) still rate in each later month.

    Ratings shrink to one row per user and month first, so a user who rates
    all the time moves no more rows than there are months.
    """
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86400).cast("int")), "month")
    months = _ratings(spark, base).where("rated_at IS NOT NULL").select("user_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    active = months.withColumn("cohort", first).groupBy("cohort", later).agg(F.count("*").alias("active"))
    size = F.first("active").over(Window.partitionBy("cohort").orderBy("months_later"))  # month 0: everyone
    return active.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month
           FROM movie_ratings WHERE rated_at IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
s AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_later, cohort_size, count(*) AS active,
       count(*) / cohort_size AS retention
FROM c JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""
