"""Visits of web clients: requests of one address without a longer pause.

Requests arrive in files, some of them hours late, so a visit stays open until
no request can join it any more. Time is judged by the arrival of files, not by
what log lines claim: a server whose clock runs ahead closes nobody's visit.

Each task first joins its own requests to partial visits, so a busy client
moves a few rows instead of all its requests. State holds the open visits only,
many clients together: a call to Python for each client costs more than its work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.session import ship_by_value
from quarry.streaming.logs import MIN_FIELDS

ship_by_value(sys.modules[__name__])

PAUSE_S = 5 * 60
LATENESS_S = 3 * 60 * 60
#: Files may be read in another order than they arrived in, by this much.
DISORDER = "1 minute"
#: Groups that clients are dealt to by a hash. A group's open visits are read and written as one; a checkpoint keeps
#: the number it began with.
GROUPS = 512

_VISIT = ["ip", "started", "ended", "requests", "failures"]
_VISIT_SCHEMA = "ip string, started long, ended long, requests long, failures long"
_STATE_SCHEMA = "ip array<string>, " + ", ".join(f"{name} array<long>" for name in _VISIT[1:])


def join_visits(parts: Iterable[tuple], pause: int) -> list[tuple]:
    """Join partial visits (ip, started, ended, requests, failures) of a client at most ``pause`` apart."""
    visits: list[tuple] = []
    for ip, started, ended, requests, failures in sorted(parts):
        if visits and visits[-1][0] == ip and started - visits[-1][2] <= pause:
            _, first, last, before, failed = visits.pop()
            started, ended, requests, failures = first, max(last, ended), before + requests, failed + failures
        visits.append((ip, started, ended, requests, failures))
    return visits


def client_visits(parsed: DataFrame, pause_s: int = PAUSE_S, lateness_s: int = LATENESS_S,
                  min_status: int = 400, groups: int = GROUPS) -> DataFrame:
    """One row per closed visit from a stream of parsed log lines with their ``arrived_at``.

    A visit is a run of one client's requests in order of time, each at most
    ``pause_s`` after the one before. Returns ``ip, started_at, ended_at,
    requests, failures``. Lines without a time or an address take no part, nor
    do those that arrive more than ``lateness_s`` after their time. A visit is
    returned once, when files have arrived ``pause_s + lateness_s`` after its
    last request; files without any usable request don't count for that.
    """
    pause, wait = pause_s * 1_000_000, (pause_s + lateness_s) * 1_000_000
    time = F.unix_micros("event_time")
    single = parsed.where(
        (F.col("n_fields") >= MIN_FIELDS) & (F.col("ip") != "")
        & (F.unix_micros("arrived_at") - time <= lateness_s * 1_000_000)
    ).select(
        "ip", time.alias("started"), time.alias("ended"), F.lit(1).cast("long").alias("requests"),
        F.coalesce((F.col("status") >= min_status).cast("long"), F.lit(0).cast("long")).alias("failures"), "arrived_at",
    )

    def join_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                visits = join_visits(batch[_VISIT].itertuples(index=False, name=None), pause)
                yield pd.DataFrame(visits, columns=_VISIT).assign(arrived_at=batch["arrived_at"].max())

    def close_visits(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        visits = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            visits = join_visits([*visits, *batch[_VISIT].itertuples(index=False, name=None)], pause)
        now = state.getCurrentWatermarkMs() * 1000
        still_open = [visit for visit in visits if visit[2] + wait > now]
        if still_open:
            state.update(tuple(map(list, zip(*still_open))))
            state.setTimeoutTimestamp(-(-(min(visit[2] for visit in still_open) + wait) // 1000))
        elif state.exists:
            state.remove()
        if len(still_open) < len(visits):
            yield pd.DataFrame([visit for visit in visits if visit[2] + wait <= now], columns=_VISIT)

    visits = (
        single.mapInPandas(join_parts, f"{_VISIT_SCHEMA}, arrived_at timestamp")
        .withWatermark("arrived_at", DISORDER)
        .withColumn("group", F.pmod(F.xxhash64("ip"), F.lit(groups)))
        .groupBy("group")
        .applyInPandasWithState(close_visits, _VISIT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )
    return visits.select("ip", F.timestamp_micros("started").alias("started_at"),
                         F.timestamp_micros("ended").alias("ended_at"), "requests", "failures")
