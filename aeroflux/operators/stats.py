"""Per-airport delay statistics over time windows (batch or streaming input).

An event belongs to its origin airport when it is a departure and to its
destination otherwise. Each window group keeps only fixed-size aggregate state
(sums, counts, min, max). Sliding windows are added up by airport and day, so a
hub airport's events are spread over as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Window length and slide of the delay statistics.
WINDOW_SIZE = "60 minutes"
WINDOW_SLIDE = "5 minutes"

STAT_TYPES = ["arrived", "departed"]


def airport_of_event(event_type: Column, origin: Column, dest: Column) -> Column:
    """ORIGIN for a departure (type exactly 'departed'), DEST for any other event."""
    return F.when(event_type == "departed", origin).otherwise(dest)


def key_by_airport(events: DataFrame) -> DataFrame:
    """Add AIRPORT to each event."""
    return events.withColumn(
        "AIRPORT", airport_of_event(F.col("EVENT_TYPE"), F.col("ORIGIN"), F.col("DEST")))


def arrivals_and_departures(events: DataFrame) -> DataFrame:
    """Arrived and departed events keyed by airport (wheels-off is not counted)."""
    return key_by_airport(events.filter(F.col("EVENT_TYPE").isin(STAT_TYPES)))


def delay_measures() -> list[Column]:
    """Mean arrival delay of arrivals, mean departure delay of departures, count, span."""
    t = F.col("EVENT_TYPE")
    return [
        F.avg(F.when(t == "arrived", F.col("ARR_DELAY"))).alias("AVG_ARR_DELAY"),
        F.avg(F.when(t == "departed", F.col("DEP_DELAY"))).alias("AVG_DEP_DELAY"),
        F.count(F.lit(1)).alias("NUM_FLIGHTS"),
        F.min("EVENT_TIME").alias("START_TIME"),
        F.max("EVENT_TIME").alias("END_TIME"),
    ]


def window_stats(keyed: DataFrame, time_col: str = "EVENT_TIME", size: str = WINDOW_SIZE,
                 slide: str = WINDOW_SLIDE) -> DataFrame:
    """Statistics per AIRPORT and epoch-aligned window [s, s + size) every ``slide``.

    ``keyed`` holds EVENT_TYPE, EVENT_TIME, AIRPORT, DEP_DELAY and ARR_DELAY;
    ``time_col`` places events in windows (EVENT_TIME, or a delivery time).
    START_TIME and END_TIME are always the extremes of EVENT_TIME. Works on a
    streaming DataFrame as well (with a watermark on ``time_col``).
    """
    return _windowed(keyed, ["AIRPORT"], time_col, size, slide)


def _windowed(events: DataFrame, keys: list[str], time_col: str, size: str, slide: str) -> DataFrame:
    """The delay measures per window and ``keys``."""
    if (size, slide) == (WINDOW_SIZE, WINDOW_SLIDE) and not events.isStreaming:
        return _windows_by_day(events, keys, time_col)
    w = F.window(F.col(time_col), size, slide)
    return events.groupBy(w.alias("_w"), *keys).agg(*delay_measures()).select(
        *keys,
        F.col("_w.start").alias("WINDOW_START"),
        F.col("_w.end").alias("WINDOW_END"),
        "AVG_ARR_DELAY", "AVG_DEP_DELAY", "NUM_FLIGHTS", "START_TIME", "END_TIME",
    )


def _windows_by_day(events: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Sliding windows whose events are shuffled once, and not once per window.

    An event goes to the day on which its windows start, or to both days around
    midnight. Each day's windows are then added up where its events are.
    """
    size, slide = F.expr(f"INTERVAL '{WINDOW_SIZE}'"), F.expr(f"INTERVAL '{WINDOW_SLIDE}'")
    last = F.col("_LAST_START")
    first = last - size + slide
    # An event counts in twelve windows, so there are more and smaller tasks than usual.
    tasks = 4 * int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_day = events.select(
        *keys, "EVENT_TYPE", "EVENT_TIME", "ARR_DELAY", "DEP_DELAY", F.window(F.col(time_col), WINDOW_SLIDE)["start"].alias("_LAST_START"),
    ).withColumn("_DAY", F.explode(F.sequence(F.to_date(first), F.to_date(last)))).repartition(tasks, "_DAY", *keys)
    windows = by_day.withColumn("WINDOW_START", F.explode(F.sequence(first, last, slide))).where(F.to_date("WINDOW_START") == F.col("_DAY"))
    return windows.groupBy("_DAY", *keys, "WINDOW_START").agg(*delay_measures()).select(
        *keys, "WINDOW_START", (F.col("WINDOW_START") + size).alias("WINDOW_END"),
        "AVG_ARR_DELAY", "AVG_DEP_DELAY", "NUM_FLIGHTS", "START_TIME", "END_TIME")


def sliding_window_stats(events: DataFrame, time_col: str = "EVENT_TIME") -> DataFrame:
    """One-hour windows sliding every five minutes over arrivals and departures."""
    return window_stats(arrivals_and_departures(events), time_col)


def tumbling_window_stats(events: DataFrame) -> DataFrame:
    """One-hour windows starting at each whole UTC hour."""
    return window_stats(arrivals_and_departures(events), size=WINDOW_SIZE, slide=WINDOW_SIZE)


def airport_totals(events: DataFrame) -> DataFrame:
    """AVG_ARR_DELAY, AVG_DEP_DELAY, NUM_FLIGHTS, START_TIME, END_TIME per airport."""
    return arrivals_and_departures(events).groupBy("AIRPORT").agg(*delay_measures())


# ---- expected-result SQL (DuckDB, input tables as views) for tests of the statistics ---------

_AIRPORT_EVENTS_SQL = """
SELECT CASE WHEN event_type = 'departed' THEN origin ELSE dest END AS AIRPORT,
       event_type, event_time, dep_delay, arr_delay
FROM flight_events WHERE event_type IN ('arrived', 'departed')
"""

_MEASURES_SQL = """
avg(CASE WHEN event_type = 'arrived' THEN arr_delay END) AS AVG_ARR_DELAY,
avg(CASE WHEN event_type = 'departed' THEN dep_delay END) AS AVG_DEP_DELAY,
count(*) AS NUM_FLIGHTS, min(event_time) AS START_TIME, max(event_time) AS END_TIME
"""

AVG_DELAY_BY_AIRPORT_SQL = f"""
SELECT AIRPORT, avg(CASE WHEN event_type = 'arrived' THEN arr_delay END) AS AVG_ARR_DELAY,
       avg(CASE WHEN event_type = 'departed' THEN dep_delay END) AS AVG_DEP_DELAY
FROM ({_AIRPORT_EVENTS_SQL}) GROUP BY 1
"""

EVENT_COUNT_BY_AIRPORT_SQL = f"""
SELECT AIRPORT, count(*) AS NUM_FLIGHTS FROM ({_AIRPORT_EVENTS_SQL}) GROUP BY 1
"""

EVENT_SPAN_BY_AIRPORT_SQL = f"""
SELECT AIRPORT, min(event_time) AS START_TIME, max(event_time) AS END_TIME
FROM ({_AIRPORT_EVENTS_SQL}) GROUP BY 1
"""

# Every event falls in the 12 five-minute-aligned one-hour windows starting at
# its own five-minute bucket and the 11 before it.
SLIDING_WINDOW_STATS_SQL = f"""
WITH e AS (SELECT *, (epoch_us(event_time) // 300000000) * 300000000 AS b
           FROM ({_AIRPORT_EVENTS_SQL})),
     w AS (SELECT e.*, e.b - r.k * 300000000 AS ws FROM e CROSS JOIN range(12) AS r(k))
SELECT AIRPORT, make_timestamp(ws) AS WINDOW_START, make_timestamp(ws + 3600000000) AS WINDOW_END,
       {_MEASURES_SQL}
FROM w GROUP BY AIRPORT, ws
"""

TUMBLING_WINDOW_STATS_SQL = f"""
WITH w AS (SELECT *, (epoch_us(event_time) // 3600000000) * 3600000000 AS ws
           FROM ({_AIRPORT_EVENTS_SQL}))
SELECT AIRPORT, make_timestamp(ws) AS WINDOW_START, make_timestamp(ws + 3600000000) AS WINDOW_END,
       {_MEASURES_SQL}
FROM w GROUP BY AIRPORT, ws
"""


def route_window_stats(events: DataFrame, size: str = WINDOW_SIZE,
                       slide: str = WINDOW_SLIDE) -> DataFrame:
    """Delay statistics per origin-destination route and sliding window.

    Arrivals and departures of a route share its windows; the measures are
    those of :func:`window_stats`.
    """
    routed = events.filter(F.col("EVENT_TYPE").isin(STAT_TYPES))
    return _windowed(routed, ["ORIGIN", "DEST"], "EVENT_TIME", size, slide)


ROUTE_WINDOW_STATS_SQL = f"""
WITH e AS (SELECT origin, dest, event_type, event_time, dep_delay, arr_delay,
                  (epoch_us(event_time) // 300000000) * 300000000 AS b
           FROM flight_events WHERE event_type IN ('arrived', 'departed')),
     w AS (SELECT e.*, e.b - r.k * 300000000 AS ws FROM e CROSS JOIN range(12) AS r(k))
SELECT origin AS ORIGIN, dest AS DEST, make_timestamp(ws) AS WINDOW_START,
       make_timestamp(ws + 3600000000) AS WINDOW_END, {_MEASURES_SQL}
FROM w GROUP BY origin, dest, ws
"""


# Arrivals count for flights that take off within this time after them.
RECENT_MINUTES = 60


def destination_delays(events: DataFrame, minutes: int = RECENT_MINUTES) -> DataFrame:
    """Each wheels-off event with the arrivals at its destination in the ``minutes`` before it.

    An arrival exactly ``minutes`` earlier counts, one at the same time does not.
    Repeated events stay and count again; DEST is compared exactly, and a NULL one
    has no arrivals.

    Arrivals are first added up by airport and time. The sums are filed under
    stretches of time, so a busy airport is many small groups, and what a group
    holds depends on the resolution of the clock, not on the number of flights.
    """
    span = minutes * 60_000_000
    time = F.unix_micros("EVENT_TIME")
    known = events.where("DEST IS NOT NULL AND EVENT_TIME IS NOT NULL")
    arrivals = known.where("EVENT_TYPE = 'arrived'").groupBy("DEST", time.alias("_T")).agg(
        F.count(F.lit(1)).alias("_N"), F.count("ARR_DELAY").alias("_KNOWN"), F.sum("ARR_DELAY").alias("_SUM"))
    t = F.col("_T")
    # An arrival may count for take-offs in its own stretch of time and in the next one.
    arrivals = arrivals.select("*", F.lit(False).alias("_ASKED"), F.explode(F.sequence(F.floor(t / span), F.floor((t + span) / span))).alias("_PART"))
    asked = known.where("EVENT_TYPE = 'wheelsoff'").select("DEST", time.alias("_T")).distinct().select(
        "*", F.lit(0).cast("long").alias("_N"), F.lit(0).cast("long").alias("_KNOWN"), F.lit(None).cast("double").alias("_SUM"),
        F.lit(True).alias("_ASKED"), F.floor(t / span).alias("_PART"))
    earlier = Window.partitionBy("DEST", "_PART").orderBy("_T").rangeBetween(-span, -1)
    recent = arrivals.union(asked).select("DEST", "_T", "_ASKED", *[F.sum(c).over(earlier).alias(c) for c in ("_N", "_KNOWN", "_SUM")]).where(
        "_ASKED").select("DEST", "_T", F.coalesce("_N", F.lit(0)).alias("N_ARRIVALS"), F.try_divide("_SUM", "_KNOWN").alias("AVG_ARR_DELAY"))
    return events.where("EVENT_TYPE = 'wheelsoff'").withColumn("_T", time).join(recent, ["DEST", "_T"], "left").select(
        "FL_DATE", "CARRIER", "FL_NUM", "ORIGIN", "DEST", F.col("EVENT_TIME").alias("WHEELSOFF_AT"),
        F.coalesce("N_ARRIVALS", F.lit(0)).cast("long").alias("N_ARRIVALS"), "AVG_ARR_DELAY")


DESTINATION_DELAYS_SQL = f"""
WITH w AS (SELECT row_number() OVER () AS k, * FROM flight_events WHERE event_type = 'wheelsoff')
SELECT any_value(w.fl_date) AS FL_DATE, any_value(w.carrier) AS CARRIER, any_value(w.fl_num) AS FL_NUM,
       any_value(w.origin) AS ORIGIN, any_value(w.dest) AS DEST, any_value(w.event_time) AS WHEELSOFF_AT,
       count(a.event_type) AS N_ARRIVALS, avg(a.arr_delay) AS AVG_ARR_DELAY
FROM w LEFT JOIN flight_events a
  ON a.event_type = 'arrived' AND a.dest = w.dest AND a.event_time < w.event_time
 AND a.event_time >= w.event_time - INTERVAL {RECENT_MINUTES} MINUTE
GROUP BY k
"""
