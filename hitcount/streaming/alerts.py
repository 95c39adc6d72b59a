"""Alerts for addresses that request pages faster than people do, raised while they do it.

A page hit's pace is the number of its address's page hits in the minute up to it. A
hit of at least ``FAST_PACE`` is fast, and an alert is a run of fast hits without a longer
pause than ``PAUSE_SECONDS``.

State is kept for each period of six hours and group of addresses: how many page hits each
address made on each second. There are ``ADDRESS_GROUPS`` groups, so a month of traffic takes
some thousand Python calls however many addresses it has, and even the busiest crawler adds
no more than 21,660 seconds to a row of state. Hits of a period's last minute also go to the
next period, whose first paces need them. Whenever a micro-batch changes the alerts of an
address in a period, all of them are appended with a higher version. ``read_alerts`` takes the
last version for each address and period and joins alerts that go on in the next period.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hitcount.session import state_on_disk
from hitcount.streaming.logs import clock_of

FAST_PACE = 5
PACE_US = 60 * 1_000_000
PAUSE_SECONDS = 600
PERIOD_US = 6 * 3600 * 1_000_000
#: Addresses are dealt over so many rows of state in each period. A checkpoint can't go on with another number.
ADDRESS_GROUPS = 16
#: The addresses of a group lie one after another on one time line, each in a lane that starts
#: a minute before the period. Lanes are so long that neither paces nor alerts reach into the next.
LANE_US = 2 * PERIOD_US
_ALERTS = ("remote_addr string, period long, version long, "
           "runs array<struct<start_us:long,end_us:long,fast_hits:long,peak_pace:long>>")
_STATE = "addresses array<string>, places array<long>, hits array<long>, version long"


def fast_runs(places: np.ndarray, hits: np.ndarray) -> dict[int, list[tuple[int, int, int, int]]]:
    """Alerts in each lane, given distinct places in order and the hits at each.

    Each alert is its first and last time since the start of the lane, its fast hits and its highest pace.
    """
    so_far = np.concatenate(([0], np.cumsum(hits)))
    pace = so_far[1:] - so_far[np.searchsorted(places, places - PACE_US, side="right")]
    fast = np.flatnonzero((pace >= FAST_PACE) & (places % LANE_US >= PACE_US))
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    if len(fast):
        first = np.flatnonzero(np.diff(places[fast], prepend=-LANE_US) > PAUSE_SECONDS * 1_000_000)
        last = np.append(first[1:], len(fast)) - 1
        lanes, starts = np.divmod(places[fast[first]], LANE_US)
        for lane, *run in zip(lanes.tolist(), starts.tolist(), (places[fast[last]] % LANE_US).tolist(),
                              np.add.reduceat(hits[fast], first).tolist(), np.maximum.reduceat(pace[fast], first).tolist()):
            runs.setdefault(lane, []).append(tuple(run))
    return runs


def _update(key: tuple[int, int], batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    period = int(key[0])
    lane_start = period * PERIOD_US - PACE_US
    names, places, hits, version = state.get if state.exists else ([], [], [], 0)
    lanes = {name: lane for lane, name in enumerate(names)}
    places, hits = np.array(places, "int64"), np.array(hits, "int64")
    before = fast_runs(places, hits)
    for batch in batches:
        lane = [lanes.setdefault(name, len(lanes)) for name in batch["remote_addr"]]
        new = np.array(lane, "int64") * LANE_US + batch["us"].to_numpy() - lane_start
        places, at = np.unique(np.concatenate((places, new)), return_inverse=True)
        hits = np.bincount(at, np.concatenate((hits, np.ones(len(new))))).astype("int64")
    names = list(lanes)
    changed = {lane: runs for lane, runs in fast_runs(places, hits).items() if runs != before.get(lane)}
    if changed:
        version += 1
        yield pd.DataFrame({
            "remote_addr": [names[lane] for lane in changed], "period": period, "version": version,
            "runs": [[{"start_us": lane_start + start, "end_us": lane_start + end, "fast_hits": n, "peak_pace": peak}
                      for start, end, n, peak in runs] for runs in changed.values()]})
    state.update((names, places.tolist(), hits.tolist(), version))
    # No hit of this period can come once the watermark has passed its end.
    state.setTimeoutTimestamp(max((period + 1) * PERIOD_US // 1000, state.getCurrentWatermarkMs() + 1))


def start_alerts(page_hits: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the alerts of each address and period to ``output`` as soon as hits prove or change them.

    ``page_hits`` is a stream such as ``logs.parsed_page_hit_stream`` returns. Hits without an
    address or a time are left out.
    """
    us = F.unix_micros("ts")
    period, next_minute = F.floor(us / PERIOD_US), F.floor((us + PACE_US) / PERIOD_US)
    keyed = (page_hits.where(F.col("remote_addr").isNotNull() & F.col("ts").isNotNull())
             .select("remote_addr", clock_of(page_hits), us.alias("us"),
                     F.pmod(F.xxhash64("remote_addr"), F.lit(ADDRESS_GROUPS)).alias("address_group"),
                     F.explode(F.array_distinct(F.array(period, next_minute))).alias("period")))
    alerts = keyed.groupBy("period", "address_group").applyInPandasWithState(
        _update, _ALERTS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = (alerts.writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    with state_on_disk(page_hits.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """One row per alert known so far: ``remote_addr``, ``alert_start``, ``alert_end``, ``fast_hits``, ``peak_pace``.

    An address has at most some dozen rows for every period here, however many hits it made.
    """
    last = (spark.read.schema(_ALERTS).parquet(output).groupBy("remote_addr", "period")
            .agg(F.max_by("runs", "version").alias("runs")))
    in_order = Window.partitionBy("remote_addr").orderBy("start_us")
    pause = F.col("start_us") - F.lag("end_us").over(in_order)
    starts = F.when(pause.isNull() | (pause > PAUSE_SECONDS * 1_000_000), F.col("start_us"))
    return (last.select("remote_addr", F.inline("runs")).withColumn("starts", starts)
            .withColumn("alert", F.last("starts", ignorenulls=True).over(in_order))
            .groupBy("remote_addr", "alert")
            .agg(F.timestamp_micros(F.max("end_us")).alias("alert_end"), F.sum("fast_hits").alias("fast_hits"),
                 F.max("peak_pace").alias("peak_pace"))
            .select("remote_addr", F.timestamp_micros("alert").alias("alert_start"), "alert_end", "fast_hits", "peak_pace"))
