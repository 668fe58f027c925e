"""Streaming jobs run over the stored broker messages.

Each function takes ``(spark, data_dir)``, runs its streaming query over the
``event_messages`` table as a stream until every message present is processed,
and returns the query's output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroflux.operators import feed as fd
from aeroflux.operators.ml import train_arrival_risk
from aeroflux.plans import inputs
from aeroflux.session import scratch_path
from aeroflux.sinks.tables import write_messages
from aeroflux.streaming import delay_job as sj
from aeroflux.streaming.risk_job import run_arrival_risk_job


def stream_source_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrived and departed messages read as a stream and landed in a table."""
    root = scratch_path(spark, "message-stream")
    sj.copy_stream(inputs.start(spark), inputs.messages_path(data_dir), f"{root}/table",
                   f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def dedup_redelivered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages read as a stream with redelivered copies dropped."""
    root = scratch_path(spark, "message-dedup")
    sj.copy_stream(inputs.start(spark), inputs.messages_path(data_dir), f"{root}/table",
                   f"{root}/checkpoint", topics=None, dedup=True)
    return spark.read.parquet(f"{root}/table")


def streaming_running_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-airport delay statistics kept current by a streaming query."""
    root = scratch_path(spark, "running-delays")
    sj.run_running_delays(inputs.start(spark), inputs.messages_path(data_dir), f"{root}/table",
                          f"{root}/checkpoint")
    return sj.read_running_delays(spark, f"{root}/table")


def flight_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight with its latest known status, kept current by a streaming query."""
    root = scratch_path(spark, "flight-status")
    sj.run_flight_statuses(inputs.start(spark), inputs.messages_path(data_dir), f"{root}/table", f"{root}/checkpoint")
    return sj.read_flight_statuses(spark, f"{root}/table")


def live_arrival_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past flights, then score each wheels-off message with its risk of a late arrival."""
    root = scratch_path(spark, "arrival-risk")
    train_arrival_risk(inputs.flights(spark, data_dir), f"{root}/model")
    run_arrival_risk_job(spark, inputs.messages_path(data_dir), f"{root}/model", f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def replay_events(events: DataFrame, folder: str, seed: int = fd.DEFAULT_SEED, file_format: str = "parquet",
                  options: dict[str, str] | None = None) -> None:
    """Write every stored event as a message, in delivery order, to the folder of its type below ``folder``."""
    write_messages(fd.order_by_notify_time(fd.delayed_event_messages(events, seed)), folder, file_format, options)


def run_streaming_delay_job(spark: SparkSession, source: str, root: str,
                            **options) -> DataFrame:
    """Run the streaming delay job over ``source`` with its state and outputs
    below ``root``; return the statistics table read back. ``options`` go to
    :func:`aeroflux.streaming.delay_job.start_delay_job`."""
    sj.run_delay_job(inputs.start(spark), source, f"{root}/stats", f"{root}/rejects",
                     f"{root}/checkpoint", **options)
    if options.get("stats_table"):
        return spark.table(options["stats_table"])
    return sj.read_stats_table(spark, f"{root}/stats")
