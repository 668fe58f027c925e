"""Data-quality report of the airport master list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.operators.airports import project_airport_coords, unique_airport_dim
from aeroflux.operators.geo import geo_timezone_join

_NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def airport_dim_quality_report(airports: DataFrame, polygons: DataFrame) -> DataFrame:
    """CHECK, N for six checks: header lines, repeated ids, blank and bad
    coordinates, airports with coordinates but no zone, ids with conflicting zones.

    Each check is a one-row global aggregate; all six are always present.
    """
    numeric_id = F.col("AIRPORT_SEQ_ID").rlike(r"^[0-9]+$")
    lat, lon = F.trim(F.col("LATITUDE")), F.trim(F.col("LONGITUDE"))

    def blank(c):
        return c == ""

    def bad(c):
        return (c != "") & ~c.rlike(_NUMBER_RE)

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    lines = airports.agg(
        count_if(~numeric_id).alias("header_lines"),
        count_if(numeric_id & (blank(lat) | blank(lon))).alias("blank_coordinates"),
        count_if(numeric_id & (bad(lat) | bad(lon))).alias("bad_coordinates"),
    )
    dim = unique_airport_dim(geo_timezone_join(project_airport_coords(airports), polygons))
    ids = dim.agg(
        count_if(F.col("N_ROWS") > 1).alias("repeated_ids"),
        count_if(F.col("TIMEZONE").isNull() & F.col("LATITUDE").isNotNull()
                 & F.col("LONGITUDE").isNotNull()).alias("no_zone"),
        count_if(F.col("N_ZONES") > 1).alias("zone_conflicts"),
    )

    def unpivot(df: DataFrame) -> DataFrame:
        longs = df.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in df.columns])
        return longs.unpivot([], longs.columns, "CHECK", "N")

    return unpivot(lines).unionByName(unpivot(ids))
