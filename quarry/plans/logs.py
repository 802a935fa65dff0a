"""Batch jobs over landed access-log lines (``access_logs``: one row per line
of a delivered log file, with its file name and line number)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import percent_label
from quarry.session import read_table
from quarry.streaming import logs as lg


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "access_logs").select("file_name", "line_no", "line")
    return lg.parse_lines(lg.matching_files(lines))


def access_log_requests(spark: SparkSession, base: str) -> DataFrame:
    """Typed request rows of all complete log files, as a batch."""
    return lg.requests(_parsed(spark, base))


def access_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty lines with fewer than five fields, kept for inspection and replay."""
    return lg.rejects(_parsed(spark, base))


def request_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests per request string and status code across all complete log files."""
    return lg.request_status_counts(access_log_requests(spark, base))


# Reference SQL (DuckDB) for the parse: fields tile the line, each ending in a blank.
_FILE_NAME_REGEX = lg.glob_regex(lg.LOG_FILE_GLOB)[1:-1]

LOG_PARSED_SQL = rf"""
SELECT file_name, line_no, line, len(f) AS n_fields,
  regexp_replace(f[1], '^"(.*)"$', '\1') AS ip,
  CASE WHEN regexp_full_match(regexp_replace(f[2], '^"(.*)"$', '\1'), '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\+0000')
         THEN try_strptime(regexp_replace(f[2], '^"(.*)"$', '\1'), '%Y-%m-%dT%H:%M:%S+0000')
       WHEN regexp_full_match(regexp_replace(f[2], '^"(.*)"$', '\1'), '\[\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\]')
         THEN try_strptime(substr(regexp_replace(f[2], '^"(.*)"$', '\1'), 2, 19), '%Y-%m-%dT%H:%M:%S') END AS event_time,
  regexp_replace(f[3], '^"(.*)"$', '\1') AS method_url,
  CASE WHEN regexp_full_match(regexp_replace(f[4], '^"(.*)"$', '\1'), '[+-]?\d+')
       THEN TRY_CAST(regexp_replace(f[4], '^"(.*)"$', '\1') AS INTEGER) END AS status,
  CASE WHEN regexp_full_match(regexp_replace(f[5], '^"(.*)"$', '\1'), '[+-]?\d+')
       THEN TRY_CAST(regexp_replace(f[5], '^"(.*)"$', '\1') AS INTEGER) END AS content_size
FROM (SELECT file_name, line_no, line, regexp_extract_all(line || ' ', '("[^"]*"|[^ ]*) ', 1) AS f
      FROM access_logs
      WHERE regexp_full_match(file_name, '{_FILE_NAME_REGEX}') AND line IS NOT NULL AND length(line) > 0) t
"""

ACCESS_LOG_REQUESTS_SQL = f"""
SELECT file_name, line_no, ip, event_time, method_url, status, content_size
FROM ({LOG_PARSED_SQL}) p WHERE n_fields >= 5
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM ({LOG_PARSED_SQL}) p WHERE n_fields < 5
"""

REQUEST_STATUS_COUNTS_SQL = f"""
SELECT method_url, status, count(*) AS n FROM ({ACCESS_LOG_REQUESTS_SQL}) r GROUP BY method_url, status
"""


def admin_failure_rate_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Share of failed admin requests of each client address, and its part in all failures.

    Requests without an address share one row with a NULL address.
    """
    ip = F.when(F.col("ip") != "", F.col("ip")).alias("ip")
    flagged = lg.flag_failures(access_log_requests(spark, base))
    clients = flagged.groupBy(ip).agg(F.count("*").alias("requests"), F.sum("failed").cast("long").alias("failures"))
    total = clients.agg(F.sum("failures").alias("_all"))
    share = F.coalesce(F.try_divide(F.col("failures").cast("double"), F.col("_all").cast("double")), F.lit(0.0))
    rows = clients.join(F.broadcast(total))  # one row
    return rows.select("ip", "requests", "failures", percent_label(F.col("failures"), F.col("requests")).alias("failed_pct"), share.alias("failure_share"))


def admin_break_ins(spark: SparkSession, base: str, least_failures: int = 5, period_s: int = 600) -> DataFrame:
    """Successful admin requests after ``least_failures`` or more failed ones of the same client within ``period_s``.

    ``failures_before`` counts failures from exactly ``period_s`` before the
    request up to, but not at, its time. Time is cut into blocks as long as the
    period, and failures, added up by second, also go to the block after their
    own: a busy client's requests spread over tasks, and no rows are paired.
    """
    period = period_s * 1_000_000
    flagged = lg.flag_failures(access_log_requests(spark, base)).where((F.col("ip") != "") & F.col("event_time").isNotNull())
    flagged = flagged.withColumn("t", F.unix_micros("event_time"))
    block = F.floor(F.col("t") / period)
    failures = flagged.where("failed = 1").groupBy("ip", "t").agg(F.count("*").alias("n"))
    failures = failures.withColumn("block", F.explode(F.array(block, block + 1)))
    successes = flagged.where("failed = 0").withColumn("block", block).withColumn("n", F.lit(0).cast("long"))
    successes = successes.select("ip", "t", "n", "block", F.struct("file_name", "line_no", "event_time", "method_url").alias("row"))
    before = Window.partitionBy("ip", "block").orderBy("t").rangeBetween(-period, -1)
    counted = successes.unionByName(failures, allowMissingColumns=True).withColumn("failures_before", F.sum("n").over(before))
    found = counted.where(F.col("row").isNotNull() & (F.coalesce("failures_before", F.lit(0)) >= least_failures))
    return found.select("row.file_name", "row.line_no", "ip", "row.event_time", "row.method_url", F.coalesce("failures_before", F.lit(0)).alias("failures_before"))


ADMIN_BREAK_INS_SQL = f"""
WITH r AS (SELECT *, coalesce(status >= 400, false) AS failed FROM ({ACCESS_LOG_REQUESTS_SQL}) q
           WHERE contains(method_url, 'admin') AND ip <> '' AND event_time IS NOT NULL)
SELECT s.file_name, s.line_no, s.ip, s.event_time, s.method_url, count(*) AS failures_before
FROM r s JOIN r f ON f.ip = s.ip AND f.failed AND f.event_time < s.event_time
                 AND f.event_time >= s.event_time - INTERVAL 10 MINUTE
WHERE NOT s.failed GROUP BY ALL HAVING count(*) >= 5
"""

#: Visits of clients, as :func:`quarry.streaming.visits.client_visits` returns them for log files
#: that all arrive within three hours.
CLIENT_VISITS_SQL = f"""
WITH r AS (SELECT q.ip, q.event_time, coalesce(q.status >= 400, false) AS failed
           FROM ({ACCESS_LOG_REQUESTS_SQL}) q WHERE q.ip <> '' AND q.event_time IS NOT NULL),
s AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE, true) AS opens
      FROM r WINDOW w AS (PARTITION BY ip ORDER BY event_time)),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY event_time) AS visit FROM s)
SELECT ip, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS requests,
       CAST(sum(failed::INT) AS BIGINT) AS failures
FROM v GROUP BY ip, visit
"""
