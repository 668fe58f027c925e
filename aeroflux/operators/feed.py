"""Event feed: delay stored events by a random delivery lag, order them by the
delayed time and route them to one destination per event type.

The lag of an event is ``round(90.5 - 30 ln(0.01 + 0.99 u))`` seconds, 91 to
229 s, with ``u`` uniform on [0, 1). ``u`` comes from a 64-bit hash of a seed
and the event's content, so the feed is reproducible and does not depend on how
the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroflux.session import bounded_broadcast, materialize

# Default time slice of the feed: a little over one day of events.
FEED_START = "2015-01-02 05:23:00"
FEED_END = "2015-01-03 05:25:00"
DEFAULT_SEED = 20150102

STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'-00:00'"
_MANTISSA = (1 << 53) - 1


def uniform_from_hash(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) derived from the xxHash64 of ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def delivery_delay_seconds(u: Column) -> Column:
    """Whole-second delivery lag for uniform ``u``: 91 to 229 seconds."""
    return F.round(F.lit(90.5) - F.lit(30.0) * F.ln(F.lit(0.01) + F.lit(0.99) * u)).cast("long")


def filter_event_time_range(events: DataFrame, start: str = FEED_START,
                            end: str = FEED_END) -> DataFrame:
    """Events with ``start <= EVENT_TIME < end`` (UTC); pushed into the scan."""
    t = F.col("EVENT_TIME")
    return events.filter((t >= F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end))))


def delayed_event_messages(events: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """EVENT_TYPE, EVENT_TIME, NOTIFY_TIME, VALUE (UTF-8 payload), EVENT_TIME_STAMP.

    The delay of a row follows from its contents, and for repeated rows from the
    number of the copy, so it doesn't depend on how the rows are partitioned.
    """
    keys = ["EVENT_TYPE", "EVENT_TIME", "EVENT_DATA"]
    events = events.groupBy(*keys).count().select(*keys, F.explode(F.expr("sequence(1, count)")).alias("COPY"))
    u = uniform_from_hash(seed, F.col("EVENT_TYPE"), F.col("EVENT_TIME"), F.col("EVENT_DATA"), F.col("COPY"))
    notify = F.timestamp_seconds(F.unix_seconds(F.col("EVENT_TIME")) + delivery_delay_seconds(u))
    return events.select(
        "EVENT_TYPE", "EVENT_TIME",
        notify.alias("NOTIFY_TIME"),
        F.encode(F.col("EVENT_DATA"), "UTF-8").alias("VALUE"),
    ).withColumn("EVENT_TIME_STAMP", F.date_format(F.col("NOTIFY_TIME"), STAMP_FORMAT))


def order_by_notify_time(feed: DataFrame) -> DataFrame:
    """Number the feed by (NOTIFY_TIME, EVENT_TYPE, VALUE) with a dense 1-based SEQ.

    A range shuffle sorts the feed across tasks; each row's position inside its
    sorted task comes from ``monotonically_increasing_id`` (its low 33 bits),
    and the task offsets come from a one-row-per-task count, broadcast back.
    No task ever sees more than its own range of the feed.
    """
    keys = ["NOTIFY_TIME", "EVENT_TYPE", "VALUE"]
    sorted_feed = feed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    with_id = sorted_feed.withColumn("_ID", F.monotonically_increasing_id())
    indexed = materialize(with_id.withColumns({
        "_PART": F.shiftright(F.col("_ID"), 33),
        "_POS": F.col("_ID").bitwiseAND(F.lit((1 << 33) - 1)),
    }))
    counts = indexed.groupBy("_PART").agg(F.count(F.lit(1)).alias("_N"))
    before = Window.orderBy("_PART").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_PART", F.coalesce(F.sum("_N").over(before), F.lit(0)).alias("_OFFSET"))
    numbered = indexed.join(bounded_broadcast(offsets), "_PART")
    return numbered.select(
        (F.col("_OFFSET") + F.col("_POS") + 1).alias("SEQ"),
        "EVENT_TYPE", "EVENT_TIME", "NOTIFY_TIME", "VALUE",
    )


def event_feed(events: DataFrame, start: str = FEED_START, end: str = FEED_END,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Time slice of events as delayed messages: TOPIC, VALUE, EVENT_TIME,
    NOTIFY_TIME, EVENT_TIME_STAMP. The slice is taken on the stored time."""
    feed = delayed_event_messages(filter_event_time_range(events, start, end), seed)
    return feed.select(F.col("EVENT_TYPE").alias("TOPIC"), "VALUE", "EVENT_TIME", "NOTIFY_TIME",
                       "EVENT_TIME_STAMP")
