"""Structured Streaming jobs over broker event messages.

The streaming delay job reads the ``arrived`` and ``departed`` messages,
quarantines those that fail to decode or parse, drops redelivered copies, and
appends per-airport sliding one-hour delay statistics to a table.

State stays bounded:

* The windowed aggregates have a watermark on EVENT_TIME (default five
  minutes); a window is written once, when the watermark passes its end, and
  its state is then dropped. Messages arriving after their slice of time (see
  below) closed are left out.
* Redelivered copies are dropped in five-minute slices of event time, with one
  row of state per message. Once a slice has closed, all its copies are late
  and left out.
* Other de-duplication (:func:`dedup_stream`) keeps every message id seen, so
  that no first delivery is dropped for being late.

Both sinks are Spark's file sink with a checkpoint, which is exactly-once: a
restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroflux.operators import messages as msg
from aeroflux.operators import stats as st
from aeroflux.schemas import EVENT_TYPES, MESSAGE_SCHEMA
from aeroflux.session import path_is_file, use_utc
from aeroflux.sinks.tables import read_upserted, upsert_batch

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")
EVENT_TIME_DELAY = "5 minutes"


def _stream_location(spark: SparkSession, path: str) -> str:
    # The file source watches a folder; a single file is watched through a
    # one-file pattern on its own name.
    if path_is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def message_stream(spark: SparkSession, path: str,
                   topics: tuple[str, ...] | None = ("arrived", "departed"),
                   max_files_per_trigger: int | None = None, file_format: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Broker messages as an unbounded stream with a declared schema.

    Columns MESSAGE_ID, TOPIC, VALUE, PUBLISH_TIME (UTC), EVENT_TIME_STAMP;
    only ``topics`` are read (all topics when None). ``file_format`` and ``options``
    are those of Spark's file reader, such as ``json``.
    """
    use_utc(spark)
    # streaming state (windows, seen ids) lives in RocksDB on executor disk, not on the heap
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.format(file_format).options(**options or {}).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(_stream_location(spark, path))
    stream = raw.select(
        F.col("message_id").alias("MESSAGE_ID"),
        F.col("topic").alias("TOPIC"),
        F.col("value").alias("VALUE"),
        F.col("publish_time").cast("timestamp").alias("PUBLISH_TIME"),
        F.col("event_time_stamp").alias("EVENT_TIME_STAMP"),
    )
    if topics:
        stream = stream.filter(F.col("TOPIC").isin(list(topics)))
    return stream


def dedup_stream(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies from a message stream, however late they come.

    No message is ever too old to be counted, so the state keeps every id seen,
    some tens of bytes each. Use the RocksDB state store for streams that run long.
    """
    return messages.dropDuplicates(["MESSAGE_ID"])


def delay_statistics(messages: DataFrame, event_time_delay: str = EVENT_TIME_DELAY) -> DataFrame:
    """Sliding-window delay statistics of a message stream, each message id counted once.

    Two chained window aggregates: the first keeps one row per message id in
    short slices of time, as long as the slide of the windows, which drops
    redelivered copies; the second computes the statistics of the sliding
    windows, each a whole number of slices. Both drop their state when the
    event-time watermark passes the end of the slice or window.
    """
    parsed = msg.parse_event_messages(messages).filter(F.col("EVENT_TYPE").isin(st.STAT_TYPES))
    keyed = st.key_by_airport(parsed).withWatermark("EVENT_TIME", event_time_delay)
    unique = keyed.groupBy(F.window("EVENT_TIME", st.WINDOW_SLIDE), "AIRPORT", "MESSAGE_ID").agg(
        *[F.first(c).alias(c) for c in ("EVENT_TYPE", "EVENT_TIME", "DEP_DELAY", "ARR_DELAY")])
    sliding = F.window(F.window_time("window"), st.WINDOW_SIZE, st.WINDOW_SLIDE)
    return unique.groupBy(sliding, "AIRPORT").agg(*st.delay_measures()).select(
        "AIRPORT",
        F.col("window.start").alias("WINDOW_START"),
        F.col("window.end").alias("WINDOW_END"),
        "AVG_ARR_DELAY", "AVG_DEP_DELAY", "NUM_FLIGHTS", "START_TIME", "END_TIME",
    )


def start_delay_job(spark: SparkSession, source: str, stats_path: str, rejects_path: str,
                    checkpoint: str, available_now: bool = True,
                    event_time_delay: str = EVENT_TIME_DELAY,
                    max_files_per_trigger: int | None = None, stats_table: str | None = None,
                    **source_format) -> list[StreamingQuery]:
    """Start the streaming delay job; returns its statistics and rejects queries.

    ``source`` is the folder (or file) of broker messages; statistics are
    appended to ``stats_path`` (created if absent), rejected messages to
    ``rejects_path``. ``checkpoint`` holds both queries' progress, so a
    restart with the same locations resumes where the job stopped. With
    ``available_now`` the queries process what is there and stop.

    With ``stats_table``, the statistics table has that name in Spark's catalog.
    ``source_format`` takes ``file_format`` and ``options`` of :func:`message_stream`.
    """
    stream = message_stream(spark, source, max_files_per_trigger=max_files_per_trigger, **source_format)
    stats = delay_statistics(stream, event_time_delay)
    rejects = msg.message_rejects(stream, st.STAT_TYPES)

    def start(df: DataFrame, path: str, name: str, table: str | None = None) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        return writer.toTable(table) if table else writer.start()

    return [start(stats, stats_path, "stats", stats_table), start(rejects, rejects_path, "rejects")]


def run_delay_job(spark: SparkSession, source: str, stats_path: str, rejects_path: str,
                  checkpoint: str, **options) -> None:
    """Process all messages now in ``source`` and stop (a resumable backfill run)."""
    for q in start_delay_job(spark, source, stats_path, rejects_path, checkpoint, **options):
        q.awaitTermination()


def read_stats_table(spark: SparkSession, path: str) -> DataFrame:
    """The statistics table written by the streaming job."""
    from aeroflux.sinks.tables import read_stats

    return read_stats(spark, path)


def running_airport_delays(messages: DataFrame) -> DataFrame:
    """Per-airport delay averages, counts and event-time span over all messages so far."""
    parsed = msg.parse_event_messages(dedup_stream(messages)).filter(
        F.col("TOPIC").isin(st.STAT_TYPES))
    return st.key_by_airport(parsed).groupBy("AIRPORT").agg(*st.delay_measures())


def run_running_delays(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> None:
    """Keep the running per-airport table current: each micro-batch adds the rows
    that changed (state lives in the checkpoint); read it with :func:`read_running_delays`."""
    _keep_current(running_airport_delays(message_stream(spark, source)), table_path, checkpoint)


def read_running_delays(spark: SparkSession, path: str) -> DataFrame:
    return read_upserted(spark, path, ["AIRPORT"])


def _keep_current(totals: DataFrame, path: str, checkpoint: str) -> None:
    """Process all messages now there, and add each micro-batch's changed rows to a keyed table."""
    (totals.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: upsert_batch(batch, batch_id, path))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


# What identifies a flight in the messages about it.
FLIGHT_KEY = ["FL_DATE", "CARRIER", "FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"]


def flight_statuses(messages: DataFrame) -> DataFrame:
    """One row per flight with its latest known status, over all messages so far.

    STATUS is the furthest milestone reported; the times are the latest of each
    milestone, and the delays the greatest given. So neither the order of messages
    nor their delay changes the result, and each message id counts once. Payload
    values that are absent, empty or no date or time are NULL, and equal each other.
    """
    extra = ["FL_DATE", "CARRIER", "FL_NUM", "CRS_DEP_TIME"]
    parsed = msg.parse_event_messages(dedup_stream(messages), extra).filter(F.col("EVENT_TYPE").isin(EVENT_TYPES))
    typed = {"FL_DATE": F.try_to_date("FL_DATE", "yyyy-MM-dd"), "CRS_DEP_TIME": msg.payload_time(F.col("CRS_DEP_TIME"))}
    flights = parsed.withColumns(typed | {c: F.nullif(c, F.lit("")) for c in FLIGHT_KEY if c not in typed})
    reached = F.max(F.array_position(F.array(*map(F.lit, EVENT_TYPES)), F.col("EVENT_TYPE")))
    times = [F.max(F.when(F.col("EVENT_TYPE") == kind, F.col("EVENT_TIME"))).alias(f"{kind.upper()}_AT") for kind in EVENT_TYPES]
    return flights.groupBy(*FLIGHT_KEY).agg(
        F.element_at(F.array(*map(F.lit, EVENT_TYPES)), reached.cast("int")).alias("STATUS"), *times,
        F.max("DEP_DELAY").alias("DEP_DELAY"), F.max("ARR_DELAY").alias("ARR_DELAY"), F.count(F.lit(1)).alias("N_MESSAGES"))


def run_flight_statuses(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Bring the flight-status table up to date with all messages now in ``source``.

    A run with the same ``checkpoint`` goes on where the last one stopped, also after
    a failure. The state keeps every flight and message id, as no message is too late.
    """
    stream = message_stream(spark, source, topics=None, max_files_per_trigger=max_files_per_trigger)
    _keep_current(flight_statuses(stream), table_path, checkpoint)


def read_flight_statuses(spark: SparkSession, path: str) -> DataFrame:
    return read_upserted(spark, path, FLIGHT_KEY)


def copy_stream(spark: SparkSession, source: str, path: str, checkpoint: str,
                topics: tuple[str, ...] | None = ("arrived", "departed"),
                dedup: bool = False) -> None:
    """Land the raw message stream (optionally de-duplicated) in a Parquet table."""
    stream = message_stream(spark, source, topics=topics)
    if dedup:
        stream = dedup_stream(stream)
    (stream.writeStream.format("parquet").outputMode("append").option("path", path)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())
