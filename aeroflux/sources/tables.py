"""Readers for the stored input tables (one Parquet dataset per table).

Each reader selects and renames columns right at the scan, so Spark prunes the
Parquet read to the columns a job uses and pushes filters into the scan.
Column names are upper-cased to the flight-record field names used throughout.
Zone-less stored timestamps are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflux.schemas import FLIGHT_FIELDS


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per task slot.

    A large table arrives in many file splits and is returned unchanged; a
    table stored as a few large row groups (one split each) would otherwise
    run on a few cores, so it is spread round-robin over the cluster.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _upper_utc(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = c.cast(T.TimestampType())
        cols.append(c.alias(f.name.upper()))
    return df.select(*cols)


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw flight rows: the 27 CSV fields as text, header rows still present."""
    df = spark.read.parquet(path)
    return spread(df.select(*[F.col(c.lower()).cast("string").alias(c) for c in FLIGHT_FIELDS]))


def read_flight_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV text lines: FILE_NAME, LINE_NO, LINE (and LINE_ID)."""
    df = spark.read.parquet(path)
    return spread(df.select(
        F.col("line_id").alias("LINE_ID"),
        F.col("file_name").alias("FILE_NAME"),
        F.col("line_no").alias("LINE_NO"),
        F.col("line").alias("LINE"),
    ))


def read_airport_master(spark: SparkSession, path: str) -> DataFrame:
    """Airport master list, every field as text."""
    return _upper_utc(spark.read.parquet(path))


def read_zone_polygons(spark: SparkSession, path: str) -> DataFrame:
    """Time-zone polygons: polygon_id, zone, rings (outline first, then holes)."""
    return spark.read.parquet(path).select("polygon_id", "zone", "rings")


def read_flight_events(spark: SparkSession, path: str) -> DataFrame:
    """Stored flight-event table with upper-case columns and UTC timestamps."""
    return spread(_upper_utc(spark.read.parquet(path)))


def read_event_messages(spark: SparkSession, path: str) -> DataFrame:
    """Broker messages: MESSAGE_ID, TOPIC, VALUE, PUBLISH_TIME, EVENT_TIME_STAMP."""
    return spread(_upper_utc(spark.read.parquet(path)))
