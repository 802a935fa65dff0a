"""Visits of web clients, break-ins and keywords on small made-up input."""

import os

from quarry.plans import logs, text
from quarry.streaming import logs as lg
from quarry.streaming import visits

DAY = 1736856000  # 2025-01-14T12:00:00Z


def _write(folder, number, arrived, lines):
    path = os.path.join(folder, f"logs_2025-01-14T12-00-00+0000-w{number:04d}.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    os.utime(path, (DAY + arrived, DAY + arrived))


def _line(ip, time, status=200):
    return f'{ip} 2025-01-14T{time}+0000 "GET /books" {status} 10'


def _run(spark, src, out, ck):
    lines = lg.read_log_files(spark, src, max_files_per_trigger=1, arrival=True)
    lg.run_to_end(lg.append_to_table(visits.client_visits(lg.parse_lines(lines), groups=2), out, ck))
    return sorted((r.ip, str(r.started_at)[11:], str(r.ended_at)[11:], r.requests, r.failures)
                  for r in spark.read.parquet(out).collect())


def test_visits_close_once_and_late_lines_join_them(spark, scratch):
    src, out, ck = (os.path.join(scratch, name) for name in ("in", "out", "ck"))
    os.makedirs(src)
    _write(src, 1, 60, [_line("a", "12:00:00"), _line("a", "12:10:00", 500), _line("b", "12:00:00", "-"),
                        _line("a", "12:10:00", 500), "cut short", _line("", "12:00:00")])
    # a clock that runs hours ahead closes nobody's visit
    _write(src, 2, 120, ['c 2025-01-14T23:00:00+0000 "GET /books" 200 10'])
    assert _run(spark, src, out, ck) == []
    # two hours later a line arrives that joins both visits of a: each pause is exactly five minutes
    _write(src, 3, 7500, [_line("a", "12:05:00")])
    assert _run(spark, src, out, ck) == []
    _write(src, 4, 5 * 3600, [_line("d", "16:59:00"), _line("b", "12:01:00")])  # the latter is too late
    closed = [("a", "12:00:00", "12:10:00", 4, 2), ("b", "12:00:00", "12:00:00", 1, 0)]
    assert _run(spark, src, out, ck) == closed
    _write(src, 5, 24 * 3600, ['e 2025-01-15T11:59:00+0000 "GET /books" 200 10'])
    assert _run(spark, src, out, ck) == [*closed, ("c", "23:00:00", "23:00:00", 1, 0), ("d", "16:59:00", "16:59:00", 1, 0)]


def test_break_ins_count_failures_of_the_period_only(spark, scratch):
    admin = '{} 2025-01-14T{}+0000 "GET /admin" {} 10'
    lines = [admin.format("a", f"12:09:{s:02d}", 403) for s in range(4)]
    lines += [admin.format("a", "12:00:00", 403), admin.format("a", "12:10:00", 200), admin.format("a", "12:10:01", 200),
              admin.format("b", "12:10:00", 200)]
    rows = [("logs_2025-01-14T12-00-00+0000-w0001.txt", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{scratch}/access_logs.parquet")
    assert [(r.line_no, r.ip, r.failures_before) for r in logs.admin_break_ins(spark, scratch).collect()] == [(6, "a", 5)]


def test_keywords_are_words_that_other_books_lack(spark, scratch):
    rows = [(1, 1, "the whale, the sea"), (1, 2, "Whale é"), (2, 1, "the sea garden"), (3, 1, "the end"), (4, 1, None)]
    spark.createDataFrame(rows, "book_id long, line_no int, value string").write.parquet(f"{scratch}/book_lines.parquet")
    found = sorted((r.book_id, r["rank"], r.word, r.n) for r in text.book_keywords(spark, scratch).collect())
    assert found == [(1, 1, "whale", 2), (1, 2, "é", 1), (1, 3, "sea", 1), (2, 1, "garden", 1), (2, 2, "sea", 1), (3, 1, "end", 1)]
