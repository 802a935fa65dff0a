import os
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.ratings import latest_ratings, rating_reject_reason
from quarry.operators.relational import cogroup, global_row_number
from quarry.plans import movies

SCHEMA = "user_id long, movie_id long, rating int, rated_at long"


def test_latest_rating_rules(spark):
    rows = [
        (1, 10, 3, None), (1, 10, 4, 5),          # later time wins over NULL time
        (1, 11, 2, 7), (1, 11, 5, 7),             # tie on time: higher rating
        (1, 12, 4, 9), (1, 12, 4, 9),             # exact repeat collapses
        (1, 13, 9, 20), (1, 13, 2, 1),            # out-of-range rows never win
        (1, None, 5, 3), (2, 14, None, 3),        # invalid rows give nothing
        (2, 15, 1, None),                         # only a NULL time: kept
    ]
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_at)
           for r in latest_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 10): (4, 5), (1, 11): (5, 7), (1, 12): (4, 9), (1, 13): (2, 1), (2, 15): (1, None)}


def test_reject_reasons_in_order(spark):
    titles = spark.createDataFrame([(10, "A"), (11, None)], "movie_id long, title string")
    rows = [(1, None, None, 1), (1, 10, None, 1), (1, 10, 0, 1), (1, 99, 7, 1), (1, 99, 3, 1), (1, 11, 3, None), (1, 11, 3, None)]
    got = Counter((r.movie_id, r.rating, r.reason) for r in
                  rating_reject_reason(spark.createDataFrame(rows, SCHEMA), titles).collect())
    assert got == Counter({(None, None, "null_movie"): 1, (10, None, "null_rating"): 1,
                           (10, 0, "rating_out_of_range"): 1, (99, 7, "rating_out_of_range"): 1,
                           (99, 3, "unknown_movie"): 1, (11, 3, None): 2})


def test_global_row_number_matches_sorted_order(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11 if i % 5 else None) for i in range(200)], "k long, v long")
    ranked = global_row_number(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], partitions=4).collect()
    order = sorted(((r.v is None, -(r.v or 0), r.k) for r in ranked))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 201))
    assert [(r.v is None, -(r.v or 0), r.k) for r in by_rank] == order


def test_cogroup_sides(spark):
    left = spark.createDataFrame([(1, 5), (1, 3), (1, 5), (1, None), (2, None), (None, 4)], "movie_id long, rating int")
    right = spark.createDataFrame([(1, "A"), (3, None), (4, "D")], "movie_id long, title string")
    got = {r.movie_id: (r.ratings, r.titles) for r in cogroup(left, right, "movie_id", "rating", "title", "ratings", "titles").collect()}
    assert got == {1: ([3, 5, 5], ["A"]), 2: ([], []), 3: ([], []), 4: ([], ["D"])}


def test_approx_raters_within_bounds(spark, data_root):
    from quarry.plans import movies

    base = os.path.join(data_root, "sf0.01")
    exact = {r.movie_id: r.raters for r in movies.movie_distinct_raters(spark, base).collect()}
    est = {r.movie_id: r.raters_estimate for r in movies.approx_movie_raters(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - n) <= 0.10 * n + 1 for m, n in exact.items())
    close = sum(abs(est[m] - n) <= 0.05 * n + 1 for m, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_ratings_sample_size_and_repeatability(spark, data_root):
    from quarry.plans import movies

    base = os.path.join(data_root, "sf0.01")
    n = spark.read.parquet(f"{base}/movie_ratings.parquet").count()
    a = Counter(map(tuple, movies.ratings_sample(spark, base).collect()))
    b = Counter(map(tuple, movies.ratings_sample(spark, base).collect()))
    full = Counter(map(tuple, spark.read.parquet(f"{base}/movie_ratings.parquet").collect()))
    assert a == b and not (a - full)
    assert abs(sum(a.values()) - 0.1 * n) <= 4 * (0.09 * n) ** 0.5


def test_raters_of_any_period_from_daily_summaries(spark, data_root):
    base = f"{data_root}/sf0.1"
    ratings = spark.read.parquet(f"{base}/movie_ratings.parquet").where("rated_at is not null")
    month = F.date_format(F.timestamp_seconds("rated_at"), "yyyy-MM")
    exact = {}
    for period in (month, F.substring(month, 1, 4)):
        exact |= {r.period: (r.n, r.users) for r in ratings.groupBy(period.alias("period")).agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("users")).collect()}
    found = movies.raters_by_period(spark, base).collect()
    assert {r.period: r.ratings for r in found} == {p: n for p, (n, _) in exact.items()}
    assert all(abs(r.raters_estimate - exact[r.period][1]) <= 0.05 * exact[r.period][1] + 1 for r in found)
