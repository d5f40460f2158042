"""The longest part of a track that a vehicle of limited speed could have travelled."""

from __future__ import annotations

from collections.abc import Iterator
from math import asin, cos, pi, radians, sin, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.geo import EARTH_RADIUS_KM

_LINKED = "key string, at long, id long, length long, before long"


class LongestChain:
    """Finds, report by report in order of time, the longest chain that can end there.

    Being reachable carries over: what can reach a report can reach all that the report can reach.
    So if a chain of some length can be continued to a new report, shorter ones can too, and the
    longest is found by a search over lengths instead of one over all earlier reports. Reports from
    which the whole globe could have been reached by now answer for every shorter chain, so only
    those of the last hours are kept.
    """

    def __init__(self, km_per_ms: float, radius: float):
        self.speed, self.radius = km_per_ms, radius
        self.horizon = pi * radius / km_per_ms
        self.ends: dict[int, list[tuple]] = {}  # by length: (time, id, lat, lon, cos(lat))
        self.low = self.top = 0

    def _before(self, length: int, report: tuple) -> int | None:
        """The id of a chain end of this length from which the report can be reached."""
        time, _, lat, lon, cosine = report
        for then, known, lat0, lon0, cosine0 in reversed(self.ends[length]):
            h = sin((lat - lat0) / 2) ** 2 + cosine0 * cosine * sin((lon - lon0) / 2) ** 2
            if 2 * self.radius * asin(sqrt(h if h < 1 else 1)) <= self.speed * (time - then):
                # at the same time and place there is only one report
                if time > then:
                    return known
        return None

    def add(self, time: int, known: int, lat: float, lon: float) -> tuple[int, int | None]:
        """The length of the longest chain ending in this report, and the report before it."""
        lat, lon = radians(lat), radians(lon)
        report = (time, known, lat, lon, cos(lat))
        while self.low < self.top and self.ends[self.low + 1][0][0] < time - self.horizon:
            self.ends.pop(self.low, None)
            self.low += 1
        good, previous, bad, step = max(self.low - 1, 0), None, self.top + 1, 1
        while bad - good > 1:
            length = max(good + 1, bad - step) if step else (good + bad) // 2
            found = self._before(length, report)
            if found is None:
                bad, step = length, step * 2
            else:
                good, previous, step = length, found, 0
        self.ends.setdefault(good + 1, []).append(report)
        self.low = max(self.low, 1)
        self.top = max(self.top, good + 1)
        return good + 1, previous


def longest_chains(
    reports: DataFrame, km_per_hour: float, radius: float = EARTH_RADIUS_KM
) -> DataFrame:
    """Which reports of each key belong to its longest chain that keeps the speed limit.

    ``reports`` holds key, at (milliseconds), id, lat and lon. Of reports equal in key, time and
    place the one with the smallest id counts. Returns key, at, id, ``in_chain`` and ``chain_size``
    for those that count; of several longest chains one is taken.

    A key's reports pass through a task in order of time, first forwards to link the chains and
    then backwards to follow the longest. Neither pass holds more than the reports of the hours it
    takes to reach any place on the globe, however many a key has.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain, seen, best = None, None, None, (0, None)
        for batch in batches:
            rows = []
            for now, at, known, lat, lon in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != key or chain is None:
                    if chain is not None:
                        rows.append((key, None, None, *best))
                    key, seen, best = now, None, (0, None)
                    chain = LongestChain(km_per_hour / 3_600_000, radius)
                if seen == (at, lat, lon):
                    continue
                seen = at, lat, lon
                length, before = chain.add(at, known, lat, lon)
                best = max(best, (length, known), key=lambda b: b[0])
                rows.append((now, at, known, length, before))
            if rows:
                yield _batch(rows)
        if chain is not None:
            yield _batch([(key, None, None, *best)])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, wanted = 0, None
        for batch in batches:
            rows = []
            for key, at, known, length, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if known is None:  # opens a key: its longest chain and where that ends
                    size, wanted = length, before
                    continue
                found = known == wanted
                rows.append((key, at, known, found, size))
                if found:
                    wanted = before
            if rows:
                names, types = ["key", "at", "id", "in_chain", "chain_size"], [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names
                )

    places = F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")
    forwards = (
        reports.select("key", "at", "id", *places)
        .repartition("key")
        .sortWithinPartitions("key", "at", "lat", "lon", "id")
    )
    backwards = (
        forwards.mapInArrow(link, _LINKED)
        .repartition("key")
        .sortWithinPartitions("key", F.desc_nulls_first("at"))
    )
    return backwards.mapInArrow(follow, "key string, at long, id long, in_chain boolean, chain_size long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), *[pa.int64()] * 4]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in _LINKED.split(", ")])
