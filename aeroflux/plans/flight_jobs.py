"""Batch jobs over raw flights, the airport list and zone polygons.

Each function takes ``(spark, data_dir)`` and returns the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroflux.operators import airports as ap
from aeroflux.operators import events as ev
from aeroflux.operators import flights as fl
from aeroflux.operators.connections import LONGEST_MINUTES, SHORTEST_MINUTES, missed_connections
from aeroflux.operators.stats import sliding_window_stats
from aeroflux.plans import inputs
from aeroflux.session import scratch_path
from aeroflux.sinks.tables import write_rejects
from aeroflux.sources import flight_csv


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows without the header rows repeated inside the data files."""
    return inputs.flights(spark, data_dir)


def scan_flights_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines parsed to the 27 flight fields (headers and short lines left out)."""
    return flight_csv.scan_flights_csv(inputs.csv_lines(spark, data_dir))


def flight_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines with fewer than 22 fields, written to their own output with their field count."""
    path = scratch_path(spark, "line-rejects")
    write_rejects(flight_csv.flight_line_rejects(inputs.csv_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def flight_csv_files_scan(spark: SparkSession, path: str, rejects_path: str | None = None) -> DataFrame:
    """Flight rows of all CSV files below a folder (or of a glob), with their file and line number.

    Lines that cannot be flight rows are written to ``rejects_path``, by default a new
    folder below the shared checkpoint folder.
    """
    parsed = flight_csv.parse_lines(flight_csv.read_flight_csv_files(inputs.start(spark), path))
    write_rejects(flight_csv.reject_rows(parsed), rejects_path or scratch_path(spark, "line-rejects"))
    return flight_csv.flight_rows(parsed)


def ingest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: lines, kept rows, header lines, rejects, long and short rows."""
    return flight_csv.ingest_file_summary(inputs.csv_lines(spark, data_dir))


def project_airport_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence id and numeric coordinates of each airport line."""
    return ap.project_airport_coords(inputs.airports(spark, data_dir))


def geo_timezone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport point with the zone of the polygon containing it."""
    return ap.zoned_airport_points(inputs.airports(spark, data_dir), inputs.polygons(spark, data_dir))


def unique_airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per airport sequence id, with row and zone counts."""
    zoned = ap.zoned_airport_points(inputs.airports(spark, data_dir), inputs.polygons(spark, data_dir))
    return ap.unique_airport_dim(zoned)


def airport_timezone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension used by flight correction."""
    return inputs.dimension(spark, data_dir)


def airport_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination airport data per flight, with the default airport."""
    return fl.airport_lookup(inputs.flights(spark, data_dir), inputs.dimension(spark, data_dir))


def local_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight clock in UTC, with the offset of local midnight."""
    return fl.clock_table(inputs.flights(spark, data_dir), inputs.dimension(spark, data_dir))


def local_to_utc_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight clock in UTC, read as local wall-clock time."""
    return fl.clock_table(inputs.flights(spark, data_dir), inputs.dimension(spark, data_dir),
                          wall_clock=True)


def utc_offset_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored origin and destination UTC offsets per flight."""
    return fl.utc_offsets(inputs.flights(spark, data_dir), inputs.dimension(spark, data_dir))


def overnight_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted flight times after moving early ones a day forward."""
    return fl.overnight_rollover(inputs.flights(spark, data_dir), inputs.dimension(spark, data_dir))


def correct_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected flights: 33 typed columns with UTC times and airport data."""
    return fl.correct_flight_times(inputs.flights(spark, data_dir), inputs.dimension(spark, data_dir))


def explode_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departed, wheels-off and arrived events of every corrected flight."""
    return ev.explode_flight_events(correct_flight_times(spark, data_dir))


def mask_future_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with the fields not yet known at their time hidden."""
    return ev.mask_future_fields(explode_flight_events(spark, data_dir))


def event_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked events with their JSON payload."""
    return ev.event_json_payload(mask_future_fields(spark, data_dir))


def overnight_arrivals_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, flights whose arrival was moved a day forward."""
    return fl.overnight_arrivals_by_origin(inputs.flights(spark, data_dir),
                                           inputs.dimension(spark, data_dir))


def dst_day_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clocks where midnight-offset and wall-clock conversion disagree."""
    return fl.dst_day_time_shift(inputs.flights(spark, data_dir), inputs.dimension(spark, data_dir))


def unknown_airport_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence ids used by flights but missing from the airport list."""
    return fl.unknown_airport_flights(inputs.flights(spark, data_dir),
                                      inputs.dimension(spark, data_dir))


def flight_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling one-hour delays at each airport, straight from raw flight records.

    Flights are corrected to UTC, expanded into events, and the arrivals and
    departures are aggregated into one-hour windows sliding every five minutes.
    """
    events = ev.explode_flight_events(correct_flight_times(spark, data_dir))
    return sliding_window_stats(events)


def missed_connections_by_airport(spark: SparkSession, data_dir: str, shortest: int = SHORTEST_MINUTES,
                                  longest: int = LONGEST_MINUTES) -> DataFrame:
    """Connections that the schedule offers at each airport, and how many of them delays broke."""
    return missed_connections(correct_flight_times(spark, data_dir), shortest, longest)
