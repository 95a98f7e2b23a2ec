"""Alerts for groups that fall silent, from a feed of events in order of time.

The last event of each group is kept as state, with a timer for the moment at which it has
been silent for too long. Of the events between two such moments only the first
and last matter, so each task passes on no more than these.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType


class _Silence(StatefulProcessor):
    """Keeps when a group was last heard, and whether that silence was reported."""

    def __init__(self, group: str, limit: pd.Timedelta):
        self.group, self.limit = group, limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("last", "micros bigint, reported boolean")

    def _known(self) -> tuple[pd.Timestamp, bool]:
        micros, reported = self.state.get()
        return pd.Timestamp(micros, unit="us"), reported

    def _remember(self, last: pd.Timestamp, reported: bool) -> None:
        self.state.update((last.value // 1000, reported))

    def _timer(self, last: pd.Timestamp) -> int:
        return int((last + self.limit).timestamp() * 1000)

    def _alerts(self, key: tuple, times: list[pd.Timestamp]) -> Iterator[pd.DataFrame]:
        if times:
            yield pd.DataFrame({self.group: [key[0]] * len(times), "last": times, "alert": [t + self.limit for t in times]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        slots: dict[pd.Timestamp, tuple] = {}
        for part in rows:
            for slot, low, high in _ends(part["at"], self.limit).itertuples():
                known = slots.get(slot, (low, high))
                slots[slot] = min(low, known[0]), max(high, known[1])
        times = sorted(t for pair in slots.values() for t in pair)
        reported = False
        if self.state.exists():
            last, reported = self._known()
            times = [last, *(t for t in times if t > last)]
            if len(times) == 1:
                return
            if not reported:
                self.handle.deleteTimer(self._timer(last))
        silent = [a for a, b in zip(times, times[1:]) if b - a > self.limit]
        if reported and silent[:1] == times[:1]:
            silent = silent[1:]
        self._remember(times[-1], False)
        self.handle.registerTimer(self._timer(times[-1]))
        yield from self._alerts(key, silent)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, _ = self._known()
        self._remember(last, True)
        yield from self._alerts(key, [last])

    def close(self) -> None:
        pass


def _ends(at: pd.Series, limit: pd.Timedelta) -> pd.DataFrame:
    """The first and last time in each slot as long as ``limit``: no silence fits between two others."""
    return at.groupby(at.dt.floor(limit)).agg(["min", "max"])


def silences(feed: DataFrame, group: str, at: str, limit: str = "60 minutes") -> DataFrame:
    """One row per silence of a group longer than ``limit``: the group, its ``last`` event, and ``alert``, when the limit was reached.

    An event exactly at the limit prevents the alert. It is raised once the
    feed has an event of any group after that moment, without waiting for the group's
    own next event. Times count to the millisecond. Events must come in order of
    time from one batch to the next; those earlier than the batch before are left out.
    """
    length = pd.Timedelta(limit)
    kind = feed.schema[group].dataType.simpleString()

    def shorten(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            slots = part.groupby([group, part["at"].dt.floor(length)])["at"].agg(["min", "max"]).reset_index(0)
            yield pd.concat([slots[[group, c]].rename(columns={c: "at"}) for c in ("min", "max")])

    # An instant is needed for the watermark; a millisecond's delay lets in events at the last moment of the batch before.
    events = (feed.where(F.col(group).isNotNull() & F.col(at).isNotNull()).select(group, F.col(at).cast("timestamp").alias("at"))
              .mapInPandas(shorten, f"`{group}` {kind}, at timestamp").withWatermark("at", "1 millisecond"))
    found = events.groupBy(group).transformWithStateInPandas(
        _Silence(group, length), StructType.fromDDL(f"`{group}` {kind}, last timestamp, alert timestamp"), "Append", "EventTime")
    return found.select(group, *(F.col(c).cast("timestamp_ntz").alias(c) for c in ("last", "alert")))
