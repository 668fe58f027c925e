"""Airport master list files: CSV, plain or gzip-compressed, one record per line.

Names such as "Saga, Japan" hold commas, so fields are quoted and a doubled
quote inside a quoted field is a literal quote. Every field is read as text
with an explicit schema (nothing is inferred); header lines repeated inside
the data stay in and are dropped later by the numeric-id check of
:func:`aeroflux.operators.airports.project_airport_coords`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the airport master list, in file order.
AIRPORT_FIELDS = [
    "AIRPORT_SEQ_ID", "AIRPORT_ID", "AIRPORT", "DISPLAY_AIRPORT_NAME",
    "DISPLAY_AIRPORT_CITY_NAME_FULL", "AIRPORT_WAC_SEQ_ID2", "AIRPORT_WAC",
    "AIRPORT_COUNTRY_NAME", "AIRPORT_COUNTRY_CODE_ISO", "AIRPORT_STATE_NAME",
    "AIRPORT_STATE_CODE", "AIRPORT_STATE_FIPS", "CITY_MARKET_SEQ_ID", "CITY_MARKET_ID",
    "DISPLAY_CITY_MARKET_NAME_FULL", "CITY_MARKET_WAC_SEQ_ID2", "CITY_MARKET_WAC",
    "LAT_DEGREES", "LAT_HEMISPHERE", "LAT_MINUTES", "LAT_SECONDS", "LATITUDE",
    "LON_DEGREES", "LON_HEMISPHERE", "LON_MINUTES", "LON_SECONDS", "LONGITUDE",
    "UTC_LOCAL_TIME_VARIATION", "AIRPORT_START_DATE", "AIRPORT_THRU_DATE",
    "AIRPORT_IS_CLOSED", "AIRPORT_IS_LATEST",
]

AIRPORT_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in AIRPORT_FIELDS])


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read airport CSV files (a path or glob; ``.gz`` is decompressed) as text columns.

    Each line is a record. Empty fields are NULL, quoted or not; all other text is
    kept exactly. Extra trailing fields are ignored.
    """
    rows = (spark.read.schema(AIRPORT_CSV_SCHEMA)
            .option("quote", '"').option("escape", '"').option("lineSep", "\n")
            .option("mode", "PERMISSIVE")
            .csv(path))
    return rows.select(*[F.nullif(c, F.lit("")).alias(c) for c in AIRPORT_FIELDS])
