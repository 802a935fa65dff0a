"""Exact means, fits that do not depend on session settings, and streams that read old files."""

import os
import time

from pyspark.sql import functions as F

from quarry.functions.numeric import mean_rounded
from quarry.plans import logs as log_jobs
from quarry.streaming import logs as lg


def test_mean_is_rounded_on_the_exact_quotient(spark):
    rows = spark.createDataFrame([(6_010_003, 2_000_001), (201, 200), (-201, 200), (5, 0)], "t long, n long")
    assert [r[0] for r in rows.select(mean_rounded(F.col("t"), F.col("n"))).collect()] == [3.0, 1.01, -1.01, None]


def test_a_restarted_stream_reads_old_files(spark, scratch):
    # Log lines made up for the test.
    line = '203.0.113.9 2025-01-14T10:00:00+0000 "GET /health" 200 5\n'
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    seen = 0
    for hour, age in ((10, 0), (11, 30 * 86400)):
        path = os.path.join(landing, f"logs_2025-01-14T{hour}-00-00+0000-w0001.txt")
        with open(path, "w") as file:
            file.write(line)
        os.utime(path, (time.time() - age,) * 2)
        counts = []
        stream = lg.read_log_files(spark, landing).where("line <> ''").writeStream.trigger(availableNow=True)
        query = stream.foreachBatch(lambda df, _: counts.append(df.count())).option("checkpointLocation", os.path.join(scratch, "state")).start()
        lg.run_to_end(query)
        seen += sum(counts)
    assert seen == 2


def test_failures_by_client(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    flagged = lg.flag_failures(log_jobs.access_log_requests(spark, base)).collect()
    rows = log_jobs.admin_failure_rate_by_client(spark, base).collect()
    assert sum(r.requests for r in rows) == len(flagged)
    assert sum(r.failures for r in rows) == sum(r.failed for r in flagged) > 0
    assert abs(sum(r.failure_share for r in rows) - 1) < 1e-9
    assert len({r.ip for r in rows}) == len(rows)
