"""Airport dimension: coordinates and time zone per airport sequence id, and the
flight-to-airport lookup join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.operators.geo import geo_timezone_join
from aeroflux.session import bounded_broadcast, materialize

# Airport used for a flight whose sequence id is not in the airport list:
# latitude, longitude and zone of the fixed default location.
DEFAULT_AIRPORT_LAT = 37.52
DEFAULT_AIRPORT_LON = -92.17
DEFAULT_AIRPORT_ZONE = "America/Chicago"


def _coordinate(text: F.Column) -> F.Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast("double"))


def project_airport_coords(airports: DataFrame) -> DataFrame:
    """AIRPORT_SEQ_ID, LATITUDE, LONGITUDE of each airport line with a numeric id.

    Header lines (id not all ASCII digits) are dropped; coordinates are trimmed
    decimals, NULL when blank or not a number. Repeated ids stay repeated.
    """
    return airports.filter(F.col("AIRPORT_SEQ_ID").rlike(r"^[0-9]+$")).select(
        F.col("AIRPORT_SEQ_ID").try_cast("long").alias("AIRPORT_SEQ_ID"),
        _coordinate(F.col("LATITUDE")).alias("LATITUDE"),
        _coordinate(F.col("LONGITUDE")).alias("LONGITUDE"),
    )


def zoned_airport_points(airports: DataFrame, polygons: DataFrame) -> DataFrame:
    """Every airport point with the zone of the polygon containing it."""
    return geo_timezone_join(project_airport_coords(airports), polygons)


def unique_airport_dim(zoned: DataFrame) -> DataFrame:
    """One deterministic row per AIRPORT_SEQ_ID, preferring a known zone.

    Keeps the row with the greatest (TIMEZONE, LATITUDE, LONGITUDE), NULL lowest;
    N_ROWS counts the id's rows and N_ZONES its distinct non-NULL zones.
    """
    best = F.max(F.struct("TIMEZONE", "LATITUDE", "LONGITUDE"))
    return zoned.groupBy("AIRPORT_SEQ_ID").agg(
        best.alias("_best"),
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count_distinct("TIMEZONE").alias("N_ZONES"),
    ).select(
        "AIRPORT_SEQ_ID",
        F.col("_best.LATITUDE").alias("LATITUDE"),
        F.col("_best.LONGITUDE").alias("LONGITUDE"),
        F.col("_best.TIMEZONE").alias("TIMEZONE"),
        "N_ROWS", "N_ZONES",
    )


def airport_timezone_dimension(airports: DataFrame, polygons: DataFrame) -> DataFrame:
    """AIRPORT_SEQ_ID, LATITUDE, LONGITUDE, TIMEZONE: one row per listed airport id."""
    return unique_airport_dim(zoned_airport_points(airports, polygons)).drop("N_ROWS", "N_ZONES")


def lookup_airports(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach origin and destination coordinates and zones to each flight.

    Adds ORIGIN_SEQ, DEST_SEQ (sequence ids as longs), DEP_AIRPORT_LAT/LON,
    DEP_TIMEZONE, ARR_AIRPORT_LAT/LON and ARR_TIMEZONE. A matched id takes the
    dimension's values, NULLs included; an unmatched or non-integer id takes
    the default airport. The dimension has one row per id, is materialized in
    the shared checkpoint folder and broadcast behind a row bound, so flights
    are never shuffled or multiplied by the lookup.
    """
    dim = bounded_broadcast(materialize(dimension.select(
        "AIRPORT_SEQ_ID", "LATITUDE", "LONGITUDE", "TIMEZONE")))

    def side(prefix: str) -> DataFrame:
        return dim.select(
            F.col("AIRPORT_SEQ_ID").alias(f"_{prefix}_ID"),
            F.col("LATITUDE").alias(f"_{prefix}_LAT"),
            F.col("LONGITUDE").alias(f"_{prefix}_LON"),
            F.col("TIMEZONE").alias(f"_{prefix}_TZ"),
        )

    keyed = flights.withColumns({
        "ORIGIN_SEQ": F.col("ORIGIN_AIRPORT_SEQ_ID").try_cast("long"),
        "DEST_SEQ": F.col("DEST_AIRPORT_SEQ_ID").try_cast("long"),
    })
    joined = (
        keyed.join(side("O"), F.col("ORIGIN_SEQ") == F.col("_O_ID"), "left")
        .join(side("D"), F.col("DEST_SEQ") == F.col("_D_ID"), "left")
    )

    def pick(prefix: str, field: str, default) -> F.Column:
        return F.when(F.col(f"_{prefix}_ID").isNull(), F.lit(default)).otherwise(
            F.col(f"_{prefix}_{field}"))

    return joined.withColumns({
        "DEP_AIRPORT_LAT": pick("O", "LAT", DEFAULT_AIRPORT_LAT),
        "DEP_AIRPORT_LON": pick("O", "LON", DEFAULT_AIRPORT_LON),
        "DEP_TIMEZONE": pick("O", "TZ", DEFAULT_AIRPORT_ZONE),
        "ARR_AIRPORT_LAT": pick("D", "LAT", DEFAULT_AIRPORT_LAT),
        "ARR_AIRPORT_LON": pick("D", "LON", DEFAULT_AIRPORT_LON),
        "ARR_TIMEZONE": pick("D", "TZ", DEFAULT_AIRPORT_ZONE),
    }).drop("_O_ID", "_O_LAT", "_O_LON", "_O_TZ", "_D_ID", "_D_LAT", "_D_LON", "_D_TZ")


# Expected-result SQL (DuckDB, input tables as views) for tests of the coordinate projection.
PROJECT_AIRPORT_COORDS_SQL = r"""
SELECT CAST(airport_seq_id AS BIGINT) AS AIRPORT_SEQ_ID,
       CASE WHEN regexp_full_match(trim(latitude), '[+-]?(\d+\.?\d*|\.\d+)')
            THEN CAST(trim(latitude) AS DOUBLE) END AS LATITUDE,
       CASE WHEN regexp_full_match(trim(longitude), '[+-]?(\d+\.?\d*|\.\d+)')
            THEN CAST(trim(longitude) AS DOUBLE) END AS LONGITUDE
FROM airport_master WHERE regexp_full_match(airport_seq_id, '[0-9]+')
"""
