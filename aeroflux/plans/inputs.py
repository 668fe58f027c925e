"""Loading the job inputs from a folder of Parquet tables.

Each job entry point takes ``(spark, data_dir)``; ``data_dir`` holds one
``<table>.parquet`` dataset per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroflux.operators.airports import airport_timezone_dimension
from aeroflux.session import use_utc
from aeroflux.sources import tables
from aeroflux.sources.flight_csv import drop_header_rows


def start(spark: SparkSession) -> SparkSession:
    use_utc(spark)
    return spark


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight rows without repeated header rows."""
    start(spark)
    return drop_header_rows(
        tables.read_flight_records(spark, tables.table_path(data_dir, "flight_records")))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return tables.read_airport_master(spark, tables.table_path(data_dir, "airport_master"))


def polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return tables.read_zone_polygons(spark, tables.table_path(data_dir, "zone_polygons"))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension: one row per sequence id with coordinates and zone."""
    return airport_timezone_dimension(airports(spark, data_dir), polygons(spark, data_dir))


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return tables.read_flight_csv_lines(spark, tables.table_path(data_dir, "flight_csv_lines"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return tables.read_flight_events(spark, tables.table_path(data_dir, "flight_events"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return tables.read_event_messages(spark, tables.table_path(data_dir, "event_messages"))


def messages_path(data_dir: str) -> str:
    return tables.table_path(data_dir, "event_messages")
