"""Web access logs: reading arriving log files, parsing request lines, and
monitoring the failure rate of admin requests, as batch or Structured
Streaming jobs.

A log line reads ``IP TIME "METHOD PATH" STATUS SIZE``: fields are separated
by single blanks and a double-quoted field keeps its blanks. TIME is
``yyyy-MM-ddTHH:mm:ss+0000`` or ``[yyyy-MM-ddTHH:mm:ss]`` (UTC).

Every transformation here works on batch and streaming DataFrames alike, so
a stream's final state can be checked against the same plan run as a batch.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.numeric import percent_label
from quarry.session import listing_parallelism, scoped_conf

_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# File names of complete log files; others (temporary, hidden, error logs) are skipped.
LOG_FILE_GLOB = "logs_????-??-??T??-??-??*.txt"

_FIELD = r'("[^"]*"|[^ ]*) '
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+0000$"
_BRACKET_TIME = r"^\[\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\]$"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
_INTEGER = r"^[+-]?\d+$"

REQUEST_COLUMNS = ("file_name", "line_no", "ip", "event_time", "method_url", "status", "content_size")
REJECT_COLUMNS = ("file_name", "line_no", "line")
#: A row of a bundle: one log file with its whole text.
BUNDLE_SCHEMA = "file_name string, arrived_at timestamp, value string"
MIN_FIELDS = 5

#: Snapshots of a running result that are kept; the oldest is written over.
SNAPSHOTS = 8


def glob_regex(glob: str) -> str:
    """A regex matching a whole file name against a glob (``?`` one char, ``*`` any run)."""
    out = []
    for ch in glob:
        if ch == "?":
            out.append(".")
        elif ch == "*":
            out.append(".*")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def read_log_files(spark: SparkSession, path: str, glob: str = LOG_FILE_GLOB, streaming: bool = True,
                   max_files_per_trigger: int | None = None, arrival: bool = False, bundled: bool = False) -> DataFrame:
    """Lines of the log files under ``path`` whose names match ``glob``.

    Returns ``file_name, line_no, line`` (line numbers from 1), with ``arrival``
    also ``arrived_at``, the time when the file was last written. Each file is
    read whole and cut into lines, so numbering is exact; a stream picks up
    new files as they arrive, oldest first.

    With ``bundled``, ``path`` holds Parquet files of :data:`BUNDLE_SCHEMA`, each
    with many log files. A stream keeps the path of every file that it has seen
    in the driver's memory, so millions of log files should arrive in bundles.
    """
    reader = spark.readStream if streaming else spark.read
    if bundled:
        reader = reader.format("parquet").schema(BUNDLE_SCHEMA)
    else:
        reader = reader.format("text").option("wholetext", True).option("pathGlobFilter", glob)
    if streaming:
        # Spark's default leaves out files a week older than the newest; late files count here.
        reader = reader.option("maxFileAge", "36500d")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    with scoped_conf(spark, _LISTING, listing_parallelism(spark)):
        files = reader.load(path)
    if bundled:
        files = matching_files(files, glob)
    else:
        files = files.select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"), "value",
        )
    kept = ["file_name", "arrived_at"] if arrival else ["file_name"]
    lines = files.select(*kept, F.posexplode(F.split("value", "\n", -1)).alias("_pos", "_line"))
    return lines.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("_line", "\r$", "").alias("line"),
        *kept[1:],
    )


def matching_files(lines: DataFrame, glob: str = LOG_FILE_GLOB) -> DataFrame:
    """Lines whose ``file_name`` matches ``glob`` in full."""
    return lines.where(F.col("file_name").rlike(glob_regex(glob)))


def log_fields(line: Column) -> Column:
    """Array of the fields of a log line, in order, quotes kept."""
    return F.regexp_extract_all(F.concat(line, F.lit(" ")), F.lit(_FIELD), 1)


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def _integer(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def event_time(text: Column) -> Column:
    """UTC timestamp of either time form; NULL for any other text."""
    iso = F.try_to_timestamp(text, F.lit(_TIME_FORMAT))
    bracketed = F.try_to_timestamp(F.concat(F.substring(text, 2, 19), F.lit("+0000")), F.lit(_TIME_FORMAT))
    return F.when(text.rlike(_ISO_TIME), iso).when(text.rlike(_BRACKET_TIME), bracketed)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and ``n_fields`` to each non-empty line."""
    fields = log_fields(F.col("line"))
    return (
        lines.where(F.col("line").isNotNull() & (F.length("line") > 0))
        .withColumn("_f", fields)
        .withColumn("n_fields", F.size("_f"))
        .withColumn("ip", _unquote(F.get("_f", 0)))
        .withColumn("event_time", event_time(_unquote(F.get("_f", 1))))
        .withColumn("method_url", _unquote(F.get("_f", 2)))
        .withColumn("status", _integer(_unquote(F.get("_f", 3))))
        .withColumn("content_size", _integer(_unquote(F.get("_f", 4))))
        .drop("_f")
    )


def requests(parsed: DataFrame) -> DataFrame:
    """Typed request rows: lines with at least five fields (surplus ignored)."""
    return parsed.where(F.col("n_fields") >= MIN_FIELDS).select(*REQUEST_COLUMNS)


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: non-empty lines with fewer than five fields, text unchanged."""
    return parsed.where(F.col("n_fields") < MIN_FIELDS).select(*REJECT_COLUMNS)


def flag_failures(reqs: DataFrame, contains: str = "admin", min_status: int = 400) -> DataFrame:
    """Requests whose ``method_url`` contains ``contains`` (case-sensitive), with
    ``failed`` = 1 when status ≥ ``min_status`` (a NULL status is a success)."""
    return reqs.where(F.col("method_url").contains(contains)).withColumn(
        "failed", F.when(F.col("status") >= min_status, F.lit(1)).otherwise(F.lit(0))
    )


def _rate(grouped) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("requests"), F.sum("failed").cast("long").alias("failures"))


def _pct(df: DataFrame) -> DataFrame:
    return df.withColumn("failed_pct", percent_label(F.col("failures"), F.col("requests")))


def failure_rate(reqs: DataFrame, contains: str = "admin", min_status: int = 400) -> DataFrame:
    """Per request string: requests, failures and the failure share as text."""
    flagged = flag_failures(reqs, contains, min_status)
    return _pct(_rate(flagged.groupBy("method_url"))).select("method_url", "requests", "failures", "failed_pct")


def windowed_failure_rate(reqs: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                          watermark: str | None = None, contains: str = "admin",
                          min_status: int = 400) -> DataFrame:
    """:func:`failure_rate` per sliding event-time window ``[start, end)``.

    Windows start at whole multiples of ``slide`` since the epoch; requests
    without a time fall in none. With ``watermark`` (a delay such as
    ``"10 minutes"``), state is bounded: a window is final once the watermark
    passes its end, and rows later than that are dropped.
    """
    flagged = flag_failures(reqs, contains, min_status).where(F.col("event_time").isNotNull())
    if watermark:
        flagged = flagged.withWatermark("event_time", watermark)
    g = _rate(flagged.groupBy(F.window("event_time", size, slide).alias("w"), "method_url"))
    return _pct(g).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "method_url", "requests", "failures", "failed_pct",
    )


def request_status_counts(reqs: DataFrame) -> DataFrame:
    """Requests per (request string, status); a NULL status is its own group."""
    return reqs.groupBy("method_url", "status").agg(F.count(F.lit(1)).alias("n"))


# --- streaming jobs -----------------------------------------------------------------


def _start(stream: DataFrame, writer, available_now: bool) -> StreamingQuery:
    """Start ``writer``.

    A stream lists each micro-batch's new files while it runs, with the
    session's settings at that time. Unless the session already chooses a
    listing parallelism, it is set to one task per core for the session, so
    folders of many small log files are not listed by thousands of tasks.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = stream.sparkSession
    if spark.conf.get(_LISTING, None) is None:
        spark.conf.set(_LISTING, listing_parallelism(spark))
    return writer.start()


def ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append parsed requests to ``out/requests`` and quarantined lines to ``out/rejects``.

    Each micro-batch writes its own ``batch_id=N`` folder of both tables, with
    overwrite; a batch replayed after a failure replaces its earlier attempt,
    so a restart from ``checkpoint`` neither loses nor repeats a line.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            requests(parsed).write.mode("overwrite").parquet(f"{out}/requests/batch_id={batch_id}")
            rejects(parsed).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(lines, writer, available_now)


def append_to_table(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's rows to the Parquet table at ``out``.

    Spark's file sink commits each batch in its log, so replays after a
    failure add nothing twice.
    """
    writer = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    return _start(stream, writer, available_now)


def _published(spark: SparkSession, out: str) -> int | None:
    """Number of the newest complete snapshot under ``out``, if there is one."""
    try:
        numbers = spark.read.schema("number long").option("ignoreMissingFiles", "true").parquet(f"{out}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return numbers.agg(F.max("number")).first()[0]


def publish_snapshot(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """After every micro-batch, publish the complete result under ``out`` for :func:`read_snapshot`.

    Used for running aggregates without a watermark: every group may still
    change, so the whole result table is written each time. A snapshot has a
    folder of its own and is announced once it is complete, so readers always
    find a whole table. The newest :data:`SNAPSHOTS` are kept, which is how many
    micro-batches a reader may take. One stream writes to ``out`` at a time.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = _published(spark, out)
        number = 0 if newest is None else newest + 1
        place = number % SNAPSHOTS
        batch.write.mode("overwrite").parquet(f"{out}/snapshot-{place}")
        spark.range(number, number + 1, 1, 1).toDF("number").write.mode("overwrite").parquet(f"{out}/published/place={place}")

    writer = (
        stream.writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _start(stream, writer, available_now)


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete table that :func:`publish_snapshot` has written under ``out``."""
    newest = _published(spark, out)
    if newest is None:
        raise FileNotFoundError(f"no snapshot has been published under {out}")
    return spark.read.parquet(f"{out}/snapshot-{newest % SNAPSHOTS}")


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an available-now query has read everything, then raise its error if any."""
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the stream has not read all input within {timeout_s} seconds")
    if query.exception() is not None:
        raise query.exception()
