"""Batch jobs over the stored flight-event table and the broker messages.

Each function takes ``(spark, data_dir)`` (plus optional parameters) and
returns the job's result. Jobs that write take their output location from the
``output`` argument, or else a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.operators import feed as fd
from aeroflux.operators import messages as msg
from aeroflux.operators import stats as st
from aeroflux.operators.analytics import row_digest
from aeroflux.operators.events import cast_event_schema as conform_events
from aeroflux.plans import inputs
from aeroflux.schemas import EVENT_SCHEMA
from aeroflux.session import scratch_path
from aeroflux.sinks import tables as sink


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.events(spark, data_dir).select(*EVENT_SCHEMA.fieldNames())


def scan_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, time and payload of every stored event."""
    return inputs.events(spark, data_dir).select("EVENT_TYPE", "EVENT_TIME", "EVENT_DATA")


def cast_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payloads conformed to the 36 typed event columns."""
    return conform_events(inputs.events(spark, data_dir).select("EVENT_DATA"))


def filter_event_time_range(spark: SparkSession, data_dir: str, start: str = fd.FEED_START,
                            end: str = fd.FEED_END) -> DataFrame:
    """Stored events with start <= EVENT_TIME < end."""
    return fd.filter_event_time_range(_events(spark, data_dir), start, end)


def event_table_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC date and type, with distinct-row and missing-delay counts.

    Exact copies are first collapsed by a SHA-256 digest of all 36 columns
    (the shuffle carries digests, not rows; a partial aggregate absorbs
    heavily repeated rows on the map side), then counted per date and type.
    """
    ev = _events(spark, data_dir)
    copies = ev.groupBy(
        F.to_date("EVENT_TIME").alias("EVENT_DATE"), F.col("EVENT_TYPE"),
        row_digest(ev.columns).alias("_ROW"),
    ).agg(
        F.count(F.lit(1)).alias("_COPIES"),
        F.first(F.col("DEP_DELAY").isNull()).alias("_NO_DEP_DELAY"),
    )
    return copies.groupBy("EVENT_DATE", "EVENT_TYPE").agg(
        F.sum("_COPIES").cast("long").alias("N_ROWS"),
        F.count(F.lit(1)).alias("N_DISTINCT"),
        F.sum(F.when(F.col("_NO_DEP_DELAY"), F.col("_COPIES")).otherwise(0))
        .cast("long").alias("N_NO_DEP_DELAY"),
    ).withColumn("N_REPEATED", F.col("N_ROWS") - F.col("N_DISTINCT")).select(
        "EVENT_DATE", "EVENT_TYPE", "N_ROWS", "N_DISTINCT", "N_REPEATED", "N_NO_DEP_DELAY")


# ---- delay statistics over the event table -------------------------------------------------

def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport, one-hour windows every five minutes over arrivals and departures."""
    return st.sliding_window_stats(_events(spark, data_dir))


def tumbling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and clock hour, delay statistics."""
    return st.tumbling_window_stats(_events(spark, data_dir))


def avg_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay of arrivals and departure delay of departures per airport."""
    return st.airport_totals(_events(spark, data_dir)).select(
        "AIRPORT", "AVG_ARR_DELAY", "AVG_DEP_DELAY")


def event_count_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure events per airport."""
    return st.airport_totals(_events(spark, data_dir)).select("AIRPORT", "NUM_FLIGHTS")


def event_span_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest event time per airport."""
    return st.airport_totals(_events(spark, data_dir)).select("AIRPORT", "START_TIME", "END_TIME")


def destination_delays_at_wheels_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late arrivals at its destination ran in the hour before each flight took off."""
    return st.destination_delays(_events(spark, data_dir))


def sink_stats_append(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append January's and then February's window statistics to one table."""
    path = output or scratch_path(spark, "delay-stats")
    ev = _events(spark, data_dir)
    for start, end in (("2015-01-01", "2015-02-01"), ("2015-02-01", "2015-03-01")):
        sink.append_stats(st.sliding_window_stats(fd.filter_event_time_range(ev, start, end)), path)
    return sink.read_stats(spark, path)


def sink_events_overwrite(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Write January's events, then replace the table with all arrivals."""
    path = output or scratch_path(spark, "event-table")
    ev = _events(spark, data_dir)
    jan = ev.filter((F.col("FL_DATE") >= F.lit("2015-01-01").cast("date"))
                    & (F.col("FL_DATE") < F.lit("2015-02-01").cast("date")))
    sink.write_event_table(jan, path)
    sink.write_event_table(ev.filter(F.col("EVENT_TYPE") == "arrived"), path)
    return sink.read_event_table(spark, path)


# ---- event feed -----------------------------------------------------------------------------

def delayed_event_messages(spark: SparkSession, data_dir: str,
                           seed: int = fd.DEFAULT_SEED) -> DataFrame:
    """Every stored event as a delayed message."""
    return fd.delayed_event_messages(_events(spark, data_dir), seed)


def order_by_notify_time(spark: SparkSession, data_dir: str,
                         seed: int = fd.DEFAULT_SEED) -> DataFrame:
    """The delayed feed numbered in notify-time order."""
    return fd.order_by_notify_time(fd.delayed_event_messages(_events(spark, data_dir), seed))


def event_feed_job(spark: SparkSession, data_dir: str, start: str = fd.FEED_START,
                   end: str = fd.FEED_END, seed: int = fd.DEFAULT_SEED,
                   output: str | None = None) -> DataFrame:
    """Time slice of stored events to delayed messages routed by topic.

    Writes one folder per topic and returns all folders read back.
    """
    path = output or scratch_path(spark, "event-feed")
    feed = fd.event_feed(_events(spark, data_dir), start, end, seed)
    sink.write_feed_by_topic(feed, path)
    return sink.read_feed_by_topic(spark, path, feed.schema).select(*feed.columns).orderBy("TOPIC", "NOTIFY_TIME")


def sink_events_by_type(spark: SparkSession, data_dir: str, start: str = fd.FEED_START,
                        end: str = fd.FEED_END, seed: int = fd.DEFAULT_SEED,
                        output: str | None = None) -> DataFrame:
    """The routed feed read back from its per-topic destinations."""
    routed = event_feed_job(spark, data_dir, start, end, seed, output)
    return routed.select("TOPIC", "VALUE", "NOTIFY_TIME", "EVENT_TIME_STAMP")


# ---- broker messages ------------------------------------------------------------------------

def parse_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event fields of every well-formed message."""
    return msg.parse_event_messages(inputs.messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Messages that fail to decode or parse, written to their own output."""
    path = output or scratch_path(spark, "message-rejects")
    sink.write_rejects(msg.message_rejects(inputs.messages(spark, data_dir)), path)
    return spark.read.parquet(path)


def dedup_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id."""
    return msg.dedup_redelivered(inputs.messages(spark, data_dir))


def union_event_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed arrived and departed messages merged, duplicates kept."""
    return msg.union_event_streams(parse_event_messages(spark, data_dir))


def key_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed event with the airport it belongs to."""
    return st.key_by_airport(parse_event_messages(spark, data_dir)).select(
        "MESSAGE_ID", "EVENT_TYPE", "EVENT_TIME", "AIRPORT")


def _unique_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parse_event_messages(msg.dedup_redelivered(inputs.messages(spark, data_dir)))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published more than five minutes after their event."""
    return msg.late_message_report(_unique_parsed(spark, data_dir))


def delivery_latency_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag summary per topic."""
    return msg.delivery_latency_by_topic(_unique_parsed(spark, data_dir))


def sliding_window_stats_publish_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding delay statistics with messages placed in windows by publish time."""
    parsed = _unique_parsed(spark, data_dir).filter(F.col("TOPIC").isin(st.STAT_TYPES))
    return st.window_stats(st.key_by_airport(parsed), time_col="PUBLISH_TIME")


# ---- expected-result SQL (DuckDB, input tables as views) for tests of the event-table jobs -

SCAN_EVENT_TABLE_SQL = """
SELECT event_type AS EVENT_TYPE, event_time AS EVENT_TIME, event_data AS EVENT_DATA
FROM flight_events
"""

FILTER_EVENT_TIME_RANGE_SQL = (
    "SELECT " + ", ".join(f"{c.lower()} AS {c}" for c in EVENT_SCHEMA.fieldNames())
    + " FROM flight_events WHERE event_time >= TIMESTAMP '2015-01-02 05:23:00'"
    + " AND event_time < TIMESTAMP '2015-01-03 05:25:00'"
)

EVENT_TABLE_DAILY_COUNTS_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM flight_events GROUP BY ALL)
SELECT CAST(event_time AS DATE) AS EVENT_DATE, event_type AS EVENT_TYPE,
       sum(copies) AS N_ROWS, count(*) AS N_DISTINCT, sum(copies) - count(*) AS N_REPEATED,
       sum(CASE WHEN dep_delay IS NULL THEN copies ELSE 0 END) AS N_NO_DEP_DELAY
FROM c GROUP BY 1, 2
"""


def late_window_report(spark: SparkSession, data_dir: str,
                       late_after: int = msg.LATE_AFTER_SECONDS) -> DataFrame:
    """Per airport and sliding window, the messages published more than
    ``late_after`` seconds after their event time: what a streaming run with
    that watermark delay may leave out of the window.

    Columns AIRPORT, WINDOW_START, WINDOW_END, N_MESSAGES, N_LATE; only windows
    holding a late message are listed.
    """
    parsed = _unique_parsed(spark, data_dir).filter(F.col("TOPIC").isin(st.STAT_TYPES))
    keyed = st.key_by_airport(parsed)
    late = (F.unix_micros("PUBLISH_TIME") - F.unix_micros("EVENT_TIME")) > late_after * 1_000_000
    w = F.window(F.col("EVENT_TIME"), st.WINDOW_SIZE, st.WINDOW_SLIDE)
    return keyed.groupBy(w.alias("_w"), "AIRPORT").agg(
        F.count(F.lit(1)).alias("N_MESSAGES"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("N_LATE"),
    ).filter(F.col("N_LATE") > 0).select(
        "AIRPORT", F.col("_w.start").alias("WINDOW_START"), F.col("_w.end").alias("WINDOW_END"),
        "N_MESSAGES", "N_LATE")


def route_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding one-hour delay statistics per origin-destination route."""
    return st.route_window_stats(_events(spark, data_dir))
