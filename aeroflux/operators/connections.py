"""Flight connections that the schedule offers, and those that delays break.

A hub's inbound and outbound flights make far more pairs than there are flights,
so pairs are counted and never built:

1. Inbound flights are filed under the day of their scheduled arrival, outbound
   flights under every day whose arrivals they can serve, which are one or two. So a
   hub's year is spread over hundreds of groups, and one shuffle brings each together.
2. A group's flights come sorted. Those with the same scheduled and actual time are
   alike for the count and become one row with their number as they are read. That
   bounds the rows kept of an airport and hour, however many flights there are.
3. In a group, outbound flights of one scheduled minute are sorted by their actual
   departure; a binary search then tells how many of them each arrival misses.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroflux.operators.analytics import row_digest
from aeroflux.schemas import CORRECTED_FIELDS

SHORTEST_MINUTES = 30
LONGEST_MINUTES = 180
MINUTE = 60_000_000  # microseconds
SORTED_BY = ["AIRPORT", "BUCKET", "INBOUND", "SCHEDULED", "ACTUAL"]


def _side(inbound: bool, airport: str, scheduled: str, delay: str) -> Column:
    """A flight as seen by one of its airports; times are microseconds."""
    at = F.unix_micros(scheduled)
    late = F.round(F.col(delay) * MINUTE).try_cast("long")
    return F.struct(F.lit(inbound).alias("INBOUND"), F.upper(F.trim(airport)).alias("AIRPORT"),
                    at.alias("SCHEDULED"), (at + late).alias("ACTUAL"))


def _count_pairs(inbound: np.ndarray, scheduled: np.ndarray, actual: np.ndarray, n: np.ndarray, shortest: int,
                 longest: int) -> tuple[int, int]:
    """Connections in one group of flights, and how many were missed.

    Flights are sorted: outbound ones first, then by scheduled and by actual time.
    """
    split = np.searchsorted(inbound, True)
    due, arrived, n_in = scheduled[split:], actual[split:], n[split:]
    before = np.concatenate(([0], np.cumsum(n_in)))
    offered = missed = 0
    times, first = np.unique(scheduled[:split], return_index=True)
    # Inbound flights from which a departure at each time is a connection
    lows, highs = np.searchsorted(due, times - longest), np.searchsorted(due, times - shortest, side="right")
    for a, b, low, high in zip(first, [*first[1:], split], lows, highs):
        if low < high:
            gone = np.concatenate(([0], np.cumsum(n[a:b])))
            offered += int(before[high] - before[low]) * int(gone[-1])
            missed += int(n_in[low:high] @ gone[np.searchsorted(actual[a:b], arrived[low:high] + shortest)])
    return offered, missed


def _alike_counted(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The columns of a sorted batch with alike rows as one, and a last column with their number."""
    columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in SORTED_BY]
    differs = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(np.concatenate(([True], differs)))[:batch.num_rows]
    return [*(c[first] for c in columns), np.diff(first, append=batch.num_rows)]


def _count_sorted(batches: Iterable[pa.RecordBatch], shortest: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Connections by airport of all groups in a task. Flights come sorted by group."""
    found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    group, parts = None, []

    def close() -> None:
        if parts:
            for k, pairs in enumerate(_count_pairs(*map(np.concatenate, zip(*parts)), shortest, longest)):
                found[group[0]][k] += pairs
            parts.clear()

    for batch in batches:
        airports, buckets, *columns = _alike_counted(batch)
        groups = list(zip(airports, buckets))
        starts = [k for k in range(len(groups)) if k == 0 or groups[k] != groups[k - 1]]
        for a, b in zip(starts, [*starts[1:], len(groups)]):
            if groups[a] != group:
                close()
                group = groups[a]
            parts.append([c[a:b] for c in columns])
    close()
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.string()), *(pa.array([pairs[k] for pairs in found.values()], pa.int64()) for k in (0, 1))],
        names=["AIRPORT", "N_CONNECTIONS", "N_MISSED"])


def missed_connections(corrected: DataFrame, shortest: int = SHORTEST_MINUTES, longest: int = LONGEST_MINUTES) -> DataFrame:
    """AIRPORT, N_CONNECTIONS, N_MISSED and SHARE_MISSED of corrected flights.

    A connection is an inbound and an outbound flight of an airport, of any
    carriers, with ``shortest`` to ``longest`` minutes between their scheduled
    times. It is missed when delays leave less than ``shortest`` minutes. Exact
    repeated rows count once; flights without a scheduled time or delay make no
    connection.
    """
    if not 0 <= shortest <= longest:
        raise ValueError("the shortest connection must not be negative or above the longest")
    low, high = shortest * MINUTE, longest * MINUTE
    width = max(high - low, 24 * 60 * MINUTE)
    used = ["ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME", "DEP_DELAY", "ARR_DELAY"]
    distinct = corrected.select(F.unhex(row_digest(CORRECTED_FIELDS)).alias("_ROW"), *used).distinct()

    sides = distinct.select(F.inline(F.array(_side(True, "DEST", "CRS_ARR_TIME", "ARR_DELAY"), _side(False, "ORIGIN", "CRS_DEP_TIME", "DEP_DELAY"))))
    # The scheduled arrivals that a flight stands for or can be a connection from
    first, last = (F.when(F.col("INBOUND"), F.col("SCHEDULED")).otherwise(F.col("SCHEDULED") - gap) for gap in (high, low))
    groups = (sides.where("AIRPORT IS NOT NULL AND ACTUAL IS NOT NULL")
              .withColumn("BUCKET", F.explode(F.sequence(F.floor(first / width), F.floor(last / width))))
              .select(*SORTED_BY).repartition("AIRPORT", "BUCKET").sortWithinPartitions(*SORTED_BY))
    counts = groups.mapInArrow(lambda batches: _count_sorted(batches, low, high), "AIRPORT string, N_CONNECTIONS long, N_MISSED long")
    return counts.groupBy("AIRPORT").agg(F.sum("N_CONNECTIONS").alias("N_CONNECTIONS"), F.sum("N_MISSED").alias("N_MISSED")).where(
        "N_CONNECTIONS > 0").withColumn("SHARE_MISSED", F.col("N_MISSED") / F.col("N_CONNECTIONS"))
