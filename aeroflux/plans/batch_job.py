"""The batch flight-event job and the corrected-flight export.

Raw CSV lines, the airport list and zone polygons become the date-partitioned
event table, with corrected flights written alongside as JSON lines and
malformed lines quarantined. The airport side is a small dimension built once
(spatial join, then one row per id) and broadcast; the flight side is never
shuffled: parsing, correction, event expansion and payload building are
narrow transformations feeding the writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroflux.operators.airports import airport_timezone_dimension
from aeroflux.operators.events import flight_events
from aeroflux.operators.flights import correct_flight_times
from aeroflux.plans import inputs
from aeroflux.session import scratch_path, store
from aeroflux.sinks import tables as sink
from aeroflux.sources.airport_csv import read_airport_csv
from aeroflux.sources.flight_csv import flight_line_rejects, read_flight_csv_files, scan_flights_csv


def run_batch_job(lines: DataFrame, airports: DataFrame, polygons: DataFrame, events_path: str,
                  flights_path: str, rejects_path: str) -> None:
    """Run the batch job on DataFrames of CSV lines, airport lines and polygons.

    The corrected flights are stored once, and both the flights and the events
    are written from there. Lines that are no flights are told by a pass of their own.
    """
    dimension = airport_timezone_dimension(airports, polygons)
    corrected = store(correct_flight_times(scan_flights_csv(lines), dimension), "corrected")
    sink.write_flights_jsonl(corrected, flights_path)
    sink.write_event_table(flight_events(corrected), events_path)
    sink.write_rejects(flight_line_rejects(lines), rejects_path)


def batch_flight_events_job(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Run the batch job on the tables in ``data_dir``; return the event table read back."""
    root = output or scratch_path(spark, "batch-job")
    events_path = f"{root}/flight_events"
    run_batch_job(inputs.csv_lines(spark, data_dir), inputs.airports(spark, data_dir),
                  inputs.polygons(spark, data_dir), events_path, f"{root}/corrected_flights",
                  f"{root}/rejected_lines")
    return sink.read_event_table(spark, events_path)


def corrected_flights_export(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Write every corrected flight as JSON lines and return the folder read back."""
    path = output or scratch_path(spark, "corrected-flights")
    corrected = correct_flight_times(inputs.flights(spark, data_dir),
                                     inputs.dimension(spark, data_dir))
    sink.write_flights_jsonl(corrected, path)
    return sink.read_flights_jsonl(spark, path)


def batch_job_from_files(spark: SparkSession, flights_path: str, airports_path: str,
                         polygons_path: str, output: str) -> DataFrame:
    """The batch job over raw files: flight CSV files (path or glob), airport
    CSV files (plain or gzip) and a Parquet table of zone polygons.

    Writes ``output``/flight_events, ``output``/corrected_flights and
    ``output``/rejected_lines; returns the event table read back.
    """
    inputs.start(spark)
    run_batch_job(read_flight_csv_files(spark, flights_path), read_airport_csv(spark, airports_path),
                  spark.read.parquet(polygons_path).select("polygon_id", "zone", "rings"),
                  f"{output}/flight_events", f"{output}/corrected_flights",
                  f"{output}/rejected_lines")
    return sink.read_event_table(spark, f"{output}/flight_events")
