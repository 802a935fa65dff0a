import os

from quarry.__main__ import main


def test_run_job_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "popular")
    assert main(["popular_movies", os.path.join(data_root, "sf0.001"), out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
