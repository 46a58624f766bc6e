"""Rate limiting with windows opened by the first call after the last one expired.

A window opens at a call's ts when no window is open or the open one started
``window_seconds`` or more earlier; it covers [start, start + window). Within a window the
first ``limit`` calls are allowed; rejected calls count but never extend or reopen one.

Each window starts where the one before lets it, so neither ``window`` nor
``session_window`` expresses the rule, and a tenant that never pauses has one long chain.
It is cut into hours. What an hour does to the chain depends only on when the window that
is open at its start expires, so every hour is first summed up alone: which window is open
at its end, for each such time. These small maps are followed from hour to hour, and then
all hours are flagged in parallel. No task holds the calls of a whole tenant.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.executor import ship_by_value

ship_by_value(sys.modules[__name__])

KEYS = ["client_id", "hour"]
HOUR = 3_600_000_000  # microseconds, as all times here


def whole_hours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same sorted rows in frames that never cut a tenant's hour."""
    rest = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[KEYS].ne(batch[KEYS].iloc[-1]).any(axis=1).to_numpy().nonzero()[0]
        if len(last):  # the last hour starts in this batch
            yield pd.concat([*rest, batch.iloc[: last[-1] + 1]], ignore_index=True)
            rest = [batch.iloc[last[-1] + 1 :]]
        elif rest and (rest[-1][KEYS].iloc[-1] != batch[KEYS].iloc[0]).any():
            yield pd.concat(rest, ignore_index=True)
            rest = [batch]
        else:
            rest.append(batch)
    if rest:
        yield pd.concat(rest, ignore_index=True)


class Hours:
    """The calls of whole hours (client_id, hour, at), with the call that would open the next window after each."""

    def __init__(self, calls: pd.DataFrame, window: int):
        n = len(calls)
        self.at = calls["at"].to_numpy()
        changes = (calls[KEYS] != calls[KEYS].shift()).any(axis=1).to_numpy()
        changes[0] = True
        self.first = np.flatnonzero(changes)
        self.group = np.cumsum(changes) - 1
        self.end = np.append(self.first[1:], n)[self.group]
        # Times on one axis: hours are so far apart that no window reaches from one into the next.
        self.span = HOUR + window + 1
        self.axis = self.at - calls["hour"].to_numpy() + self.group * self.span
        self.next = np.searchsorted(self.axis, self.axis + window)

    def from_expiry(self, expiry: np.ndarray) -> np.ndarray:
        """For each hour, its first call at or after a time since the hour's start."""
        return np.searchsorted(self.axis, np.arange(len(self.first)) * self.span + np.minimum(expiry, self.span - 1))


def hour_maps(calls: pd.DataFrame, window: int) -> pd.DataFrame:
    """For each hour: if the open window expires by ``until``, the window that is open at the end (start, calls).

    Rows are in order of ``until``; the first that isn't too early counts. ``n`` is the hour's calls.
    """
    hours = Hours(calls, window)
    last = np.where(hours.next < hours.end, hours.next, np.arange(len(calls)))
    while True:  # jump twice as far each time
        further = last[last]
        if (further == last).all():
            break
        last = further
    reached = hours.from_expiry(np.full(len(hours.first), window))[hours.group]
    fresh = np.append(True, hours.axis[1:] != hours.axis[:-1])  # of equal times, the first call opens the window
    able = np.flatnonzero(fresh & (np.arange(len(calls)) <= reached))  # calls that can be the first after the open window
    kept = able[np.append(last[able[1:]] != last[able[:-1]], True)]
    size = (hours.end - hours.first[hours.group])[kept]
    return calls.iloc[kept][KEYS].assign(until=hours.at[kept], start=hours.at[last[kept]], calls=(hours.end - last)[kept], n=size)


def follow(maps: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """The window that is open when each hour starts (start, calls), from maps in order of tenant, hour and until."""
    client, hour, start, calls, done = None, None, None, 0, True
    n = 0
    for batch in maps:
        found = []
        for c, h, until, new_start, new_calls, size in batch[[*KEYS, "until", "start", "calls", "n"]].itertuples(index=False, name=None):
            if (c, h) != (client, hour):
                if not done:  # every call of the last hour was in the open window
                    calls += n
                if c != client:
                    start = None
                client, hour, done, n = c, h, False, size
                if start is not None and start + window > h:
                    found.append((c, h, start, calls))
            if not done and (start is None or until >= start + window):
                start, calls, done = new_start, new_calls, True
        yield pd.DataFrame(found, columns=[*KEYS, "open_start", "open_calls"])


def flags(calls: pd.DataFrame, limit: int, window: int) -> pd.DataFrame:
    """Calls of whole hours, with open_start and open_calls on each, flagged."""
    hours = Hours(calls, window)
    rows = np.arange(len(calls))
    is_open = calls["open_start"].notna().to_numpy()
    open_start = calls["open_start"].fillna(0).to_numpy(dtype=np.int64)
    open_calls = calls["open_calls"].fillna(0).to_numpy(dtype=np.int64)
    begins = hours.first
    expiry = np.where(is_open[begins], open_start[begins] + window - calls["hour"].to_numpy()[begins], 0)
    opening, reached = np.zeros(len(calls), dtype=bool), hours.from_expiry(np.maximum(expiry, 0))
    ends = hours.end[begins]
    while (inside := reached < ends).any():
        reached, ends = reached[inside], ends[inside]
        opening[reached] = True
        reached = hours.next[reached]
    opener = np.maximum.accumulate(np.where(opening, rows, -1))
    first = begins[hours.group]
    carried = opener < first  # in the window that was open before the hour
    start = np.where(carried, open_start, hours.at[np.maximum(opener, 0)])
    count = np.where(carried, open_calls + rows - first, rows - opener) + 1
    return calls[["id", "client_id", "at"]].assign(window_start=start, allowed=count <= limit)


def rate_limit_flags(log: DataFrame, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """One row per call with its window start and whether it is allowed: id, client_id, ts, window_start, allowed."""
    window = int(window_seconds) * 1_000_000
    at = F.unix_micros("ts")
    calls = log.select("id", "client_id", at.alias("at"), (at - F.pmod(at, F.lit(HOUR))).alias("hour"))

    def map_hours(batches):
        for frame in whole_hours(batches):
            yield hour_maps(frame, window)

    def flag_hours(batches):
        for frame in whole_hours(batches):
            yield flags(frame, limit, window)

    times = calls.select(*KEYS, "at").repartition(*KEYS).sortWithinPartitions(*KEYS, "at")
    maps = times.mapInPandas(map_hours, "client_id string, hour long, until long, start long, calls long, n long")
    chained = maps.repartition("client_id").sortWithinPartitions(*KEYS, "until")
    opened = chained.mapInPandas(lambda batches: follow(batches, window), "client_id string, hour long, open_start long, open_calls long")
    joined = calls.join(opened, KEYS, "left").repartition(*KEYS).sortWithinPartitions(*KEYS, "at", "id")
    flagged = joined.mapInPandas(flag_hours, "id long, client_id string, at long, window_start long, allowed boolean")
    return flagged.select("id", "client_id", F.timestamp_micros("at").alias("ts"), F.timestamp_micros("window_start").alias("window_start"), "allowed")
