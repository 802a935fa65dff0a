import os
import time

import pytest
from pyspark.sql import functions as F

from quarry.streaming import logs as lg

# Made-up access-log lines for the tests.
FILES = {
    "logs_2025-01-14T16-00-00+0000-w0001.txt": [
        '10.0.0.1 2025-01-14T16:00:01+0000 "GET /admin" 500 120',
        '10.0.0.2 [2025-01-14T16:00:04] "POST /admin" 399 130',
        '',
        '10.0.0.3 2025-01-14T16:00:05+0000 "GET /admin" - -',
        '10.0.0.4 14/Jan/2025:16:00:06 "GET /Admin" 404 10',
    ],
    "logs_2025-01-14T16-00-10+0000-w0002.txt": [
        '10.0.0.5 2025-01-14T16:00:10+0000 "GET /admin/login" 400 1 extra fields',
        'cut short "GET',
        '10.0.0.5 2025-01-14T16:00:10+0000 "GET /admin/login" 400 1 extra fields',
    ],
    "errors_2025-01-14T16-00-10+0000.txt": ['10.0.0.9 2025-01-14T16:00:10+0000 "GET /admin" 500 1'],
    "logs_2025-01-14T16-00-20+0000-w0003.txt.tmp": ['10.0.0.9 2025-01-14T16:00:20+0000 "GET /admin" 500 1'],
}


def _write(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    os.utime(path, (mtime, mtime))


def _landed(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_glob_regex():
    r = lg.glob_regex(lg.LOG_FILE_GLOB)
    import re
    assert re.match(r, "logs_2025-01-14T16-00-00+0000-w0001.txt")
    assert not re.match(r, "logs_2025-01-14T16-00-00+0000-w0001.txt.tmp")
    assert not re.match(r, ".logs_2025-01-14T16-00-00+0000.txt")


def test_parse_requests_and_rejects(spark):
    parsed = lg.parse_lines(lg.matching_files(_landed(spark)))
    reqs = {(r.file_name[-9:], r.line_no): r for r in lg.requests(parsed).collect()}
    rej = [(r.line_no, r.line) for r in lg.rejects(parsed).collect()]
    assert rej == [(2, 'cut short "GET')]
    first = reqs[("w0001.txt", 1)]
    assert (first.ip, first.method_url, first.status, first.content_size) == ("10.0.0.1", "GET /admin", 500, 120)
    assert str(first.event_time) == "2025-01-14 16:00:01"
    assert str(reqs[("w0001.txt", 2)].event_time) == "2025-01-14 16:00:04"
    assert reqs[("w0001.txt", 4)].status is None and reqs[("w0001.txt", 5)].event_time is None
    assert len(reqs) == 6  # empty line and other files give nothing


def test_failure_rate_batch(spark):
    reqs = lg.requests(lg.parse_lines(lg.matching_files(_landed(spark))))
    got = {r.method_url: (r.requests, r.failures, r.failed_pct) for r in lg.failure_rate(reqs).collect()}
    assert got == {"GET /admin": (2, 1, "50.0%"), "POST /admin": (1, 0, "0.0%"), "GET /admin/login": (2, 2, "100.0%")}
    windows = lg.windowed_failure_rate(reqs).collect()
    assert sum(r.requests for r in windows) == 2 * 5  # every timed admin request is in two windows
    # 16:00:05 lies on a window edge: it opens [16:00:05, 16:00:15) and is still in [16:00:00, 16:00:10)
    get_admin = {(str(r.window_start), str(r.window_end)): r.requests for r in windows if r.method_url == "GET /admin"}
    assert get_admin[("2025-01-14 16:00:05", "2025-01-14 16:00:15")] == 1
    assert get_admin[("2025-01-14 16:00:00", "2025-01-14 16:00:10")] == 2


def test_stream_restart_and_late_file_equal_batch(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    now = time.time() - 100
    names = list(FILES)
    for i, name in enumerate(names[:2]):
        _write(src, name, FILES[name], now + i)
    _write(src, names[2], FILES[names[2]], now + 2)
    ck = os.path.join(scratch, "ck")
    lines = lg.read_log_files(spark, src, max_files_per_trigger=1)
    lg.run_to_end(lg.ingest(lines, out, ck))
    lg.run_to_end(lg.publish_snapshot(lg.failure_rate(lg.requests(lg.parse_lines(lines))), out + "/rate", ck + "-rate"))
    # a late file arrives; the restarted queries read only it
    late = ["10.0.0.7 2025-01-14T15:59:59+0000 \"GET /admin\" 503 5"]
    _write(src, "logs_2025-01-14T15-59-59+0000-w0009.txt", late, now + 50)
    lg.run_to_end(lg.ingest(lg.read_log_files(spark, src, max_files_per_trigger=1), out, ck))
    lines2 = lg.read_log_files(spark, src, max_files_per_trigger=1)
    lg.run_to_end(lg.publish_snapshot(lg.failure_rate(lg.requests(lg.parse_lines(lines2))), out + "/rate", ck + "-rate"))
    ingested = spark.read.parquet(out + "/requests").select(*lg.REQUEST_COLUMNS)
    batch = lg.requests(lg.parse_lines(lg.read_log_files(spark, src, streaming=False)))
    assert sorted(map(tuple, ingested.collect())) == sorted(map(tuple, batch.collect()))
    assert ingested.count() == 7
    rate = {r.method_url: (r.requests, r.failures) for r in lg.read_snapshot(spark, out + "/rate").collect()}
    assert rate["GET /admin"] == (3, 2)


def test_an_unfinished_snapshot_is_not_read(spark, scratch):
    src, out, ck = (os.path.join(scratch, name) for name in ("in", "out", "ck"))
    os.makedirs(src)
    with pytest.raises(FileNotFoundError):
        lg.read_snapshot(spark, out)
    for i, (name, content) in enumerate(FILES.items()):
        _write(src, name, content, time.time() - 100 + i)
    lines = lg.read_log_files(spark, src, max_files_per_trigger=1)
    lg.run_to_end(lg.publish_snapshot(lg.failure_rate(lg.requests(lg.parse_lines(lines))), out, ck))
    before = sorted(map(tuple, lg.read_snapshot(spark, out).collect()))
    # a writer that stopped halfway leaves a folder that was never announced
    spark.range(3).write.parquet(f"{out}/snapshot-{lg.SNAPSHOTS - 1}")
    assert sorted(map(tuple, lg.read_snapshot(spark, out).collect())) == before != []


def test_watermarked_windows_emit_once_and_drop_late_rows(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(src)
    now = time.time() - 100
    # made-up log files: an early file, two an hour later, then a file back in the first hour
    early = ['10.0.0.1 2025-01-14T10:00:01+0000 "GET /admin" 500 1']
    later = ['10.0.0.2 2025-01-14T11:00:01+0000 "GET /admin" 200 1']
    later2 = ['10.0.0.2 2025-01-14T11:00:02+0000 "GET /admin" 200 1']
    late = ['10.0.0.3 2025-01-14T10:00:02+0000 "GET /admin" 500 1']
    _write(src, "logs_2025-01-14T10-00-01+0000-w0001.txt", early, now)
    _write(src, "logs_2025-01-14T11-00-01+0000-w0001.txt", later, now + 1)
    _write(src, "logs_2025-01-14T11-00-02+0000-w0002.txt", later2, now + 2)
    _write(src, "logs_2025-01-14T10-00-02+0000-w0002.txt", late, now + 3)
    lines = lg.read_log_files(spark, src, max_files_per_trigger=1)
    rates = lg.windowed_failure_rate(lg.requests(lg.parse_lines(lines)), watermark="10 minutes")
    lg.run_to_end(lg.append_to_table(rates, out, os.path.join(scratch, "ck")))
    got = sorted((str(r.window_start), r.requests, r.failures) for r in spark.read.parquet(out).collect())
    # the early windows are final once the 11:00 files move the watermark past them, and a
    # row older than the watermark of the batch before it is dropped
    assert got == [("2025-01-14 09:59:55", 1, 1), ("2025-01-14 10:00:00", 1, 1)]


def test_bundled_files_give_the_lines_of_single_files(spark, scratch):
    single, bundled = os.path.join(scratch, "single"), os.path.join(scratch, "bundled")
    os.makedirs(single)
    for i, (name, lines) in enumerate(FILES.items()):
        _write(single, name, lines, 1_700_000_000 + i)
    rows = [(name, None, "\n".join(lines)) for name, lines in FILES.items()]
    spark.createDataFrame(rows, lg.BUNDLE_SCHEMA).coalesce(1).write.parquet(bundled)
    expected = sorted(map(tuple, lg.read_log_files(spark, single, streaming=False).collect()))
    assert sorted(map(tuple, lg.read_log_files(spark, bundled, streaming=False, bundled=True).collect())) == expected
    out = os.path.join(scratch, "out")
    lg.run_to_end(lg.append_to_table(lg.read_log_files(spark, bundled, bundled=True), f"{out}/table", f"{out}/checkpoint"))
    assert sorted(map(tuple, spark.read.parquet(f"{out}/table").collect())) == expected
