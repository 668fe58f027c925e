"""Reporting queries over raw flight records.

All reports start from :func:`clean_flights`: header rows removed, exact
repeated rows counted once, airport and carrier codes trimmed and upper-cased,
measures parsed from their text. Every report is a built-in aggregate, so Spark
runs a partial aggregate per task before the shuffle; a hub airport or a
heavily repeated row is collapsed on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroflux.schemas import FLIGHT_FIELDS
from aeroflux.session import bounded_broadcast, materialize

ON_TIME_MINUTES = 15
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of a row's fields (JSON-encoded, so no two different rows share text)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": MICROSECONDS}), 256)


def clean_flights(flights: DataFrame, *columns: str) -> DataFrame:
    """The named typed, normalized columns of the distinct raw flight rows.

    There are FLIGHT_DATE (date), MONTH (first day of the month), IS_CANCELLED and
    IS_DIVERTED, and the measures as doubles (DEP_DELAY_V, ARR_DELAY_V,
    TAXI_OUT_V, TAXI_IN_V, DISTANCE_V), besides codes and scheduled times.

    Exact repeated rows are dropped by a digest of all 27 raw fields, which
    goes through the de-duplicating shuffle with the named columns alone. All
    of them are grouping keys, so Spark can hash the rows and needn't sort them.
    """
    def measure(c: str) -> Column:
        return F.nullif(F.trim(F.col(c)), F.lit("")).try_cast("double")

    date = F.try_to_date(F.col("FL_DATE"), "yyyy-MM-dd")
    typed = flights.select(
        row_digest(FLIGHT_FIELDS).alias("_ROW"),
        date.alias("FLIGHT_DATE"),
        F.trunc(date, "month").alias("MONTH"),
        F.upper(F.trim(F.col("CARRIER"))).alias("CARRIER"),
        F.upper(F.trim(F.col("ORIGIN"))).alias("ORIGIN"),
        F.upper(F.trim(F.col("DEST"))).alias("DEST"),
        F.trim(F.col("FL_NUM")).alias("FL_NUM"),
        F.col("CRS_DEP_TIME"), F.col("CRS_ARR_TIME"),
        F.nullif(F.trim(F.col("CANCELLATION_CODE")), F.lit("")).alias("CANCELLATION_CODE"),
        (F.col("CANCELLED") == "1.00").alias("IS_CANCELLED"),
        (F.col("DIVERTED") == "1.00").alias("IS_DIVERTED"),
        measure("DEP_DELAY").alias("DEP_DELAY_V"),
        measure("ARR_DELAY").alias("ARR_DELAY_V"),
        measure("TAXI_OUT").alias("TAXI_OUT_V"),
        measure("TAXI_IN").alias("TAXI_IN_V"),
        measure("DISTANCE").alias("DISTANCE_V"),
    )
    return typed.select("_ROW", *columns).distinct().drop("_ROW")


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def delay_quantiles_by_airport(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per origin.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error
    about 1/accuracy), so a hub airport costs no more memory than any other.
    """
    d = F.col("DEP_DELAY_V")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return clean_flights(flights, "ORIGIN", "DEP_DELAY_V").filter(d.isNotNull()).groupBy("ORIGIN").agg(
        F.count(d).alias("N"), q.alias("_q")
    ).select("ORIGIN", "N", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"),
             F.col("_q")[2].alias("P99"))


def approx_distinct_routes_by_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct routes and flight numbers per carrier."""
    return clean_flights(flights, "CARRIER", "ORIGIN", "DEST", "FL_NUM").groupBy("CARRIER").agg(
        F.approx_count_distinct(F.struct("ORIGIN", "DEST"), rsd).alias("N_ROUTES"),
        F.approx_count_distinct("FL_NUM", rsd).alias("N_FLIGHT_NUMBERS"),
    )


def route_counts(flights: DataFrame) -> DataFrame:
    """Non-cancelled flights per (ORIGIN, DEST) with their mean arrival delay."""
    clean = clean_flights(flights, "ORIGIN", "DEST", "IS_CANCELLED", "ARR_DELAY_V")
    return clean.filter(~F.col("IS_CANCELLED")).groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("N_FLIGHTS"), F.avg("ARR_DELAY_V").alias("AVG_ARR_DELAY"))


def top_routes_by_volume(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes by non-cancelled flights, ranked 1..k.

    ``orderBy(...).limit(k)`` runs as a per-task top-k merged once, so only
    ``k`` rows per task move; the rank is numbered over those ``k`` rows.
    """
    order = [F.col("N_FLIGHTS").desc(), F.col("ORIGIN").asc(), F.col("DEST").asc()]
    top = route_counts(flights).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("RANK"),
                      "ORIGIN", "DEST", "N_FLIGHTS", "AVG_ARR_DELAY")


def delay_rollup_by_carrier_airport_month(flights: DataFrame) -> DataFrame:
    """Flights and mean arrival delay at (carrier, origin, month), (carrier, month),
    (carrier) and overall, in one grouping-sets aggregate."""
    clean = clean_flights(flights, "CARRIER", "ORIGIN", "MONTH", "ARR_DELAY_V")
    sets = [[F.col("CARRIER"), F.col("ORIGIN"), F.col("MONTH")],
            [F.col("CARRIER"), F.col("MONTH")], [F.col("CARRIER")], []]
    agg = clean.groupingSets(sets, "CARRIER", "ORIGIN", "MONTH").agg(
        F.count(F.lit(1)).alias("N_FLIGHTS"),
        F.avg("ARR_DELAY_V").alias("AVG_ARR_DELAY"),
        (F.lit(3) - F.grouping("CARRIER") - F.grouping("ORIGIN") - F.grouping("MONTH"))
        .cast("int").alias("LEVEL"),
    )
    return agg.select("LEVEL", "CARRIER", "ORIGIN", "MONTH", "N_FLIGHTS", "AVG_ARR_DELAY")


def daily_airport_delay_summary(flights: DataFrame) -> DataFrame:
    """Per flight date and origin: flights, cancellations, delay and delayed share."""
    d = F.col("DEP_DELAY_V")
    clean = clean_flights(flights, "FLIGHT_DATE", "ORIGIN", "DEP_DELAY_V", "IS_CANCELLED")
    return clean.groupBy(F.col("FLIGHT_DATE").alias("FL_DATE"), "ORIGIN").agg(
        F.count(F.lit(1)).alias("N_FLIGHTS"),
        _count_if(F.col("IS_CANCELLED")).alias("N_CANCELLED"),
        F.avg(d).alias("AVG_DEP_DELAY"),
        F.avg(F.when(d.isNotNull(), F.when(d >= ON_TIME_MINUTES, 1.0).otherwise(0.0)))
        .alias("SHARE_DELAYED_15"),
    )


def carrier_on_time_rate_by_month(flights: DataFrame) -> DataFrame:
    """Monthly on-time arrival rate (less than 15 minutes late) per carrier."""
    a = F.col("ARR_DELAY_V")
    agg = clean_flights(flights, "CARRIER", "MONTH", "ARR_DELAY_V").groupBy("CARRIER", "MONTH").agg(
        F.count(F.lit(1)).alias("N_FLIGHTS"),
        F.count(a).alias("N_ARRIVED"),
        _count_if(a < ON_TIME_MINUTES).alias("N_ON_TIME"),
    )
    return agg.withColumn("ON_TIME_RATE", F.when(
        F.col("N_ARRIVED") > 0, F.col("N_ON_TIME") / F.col("N_ARRIVED")))


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Per route: flights, mean departure and arrival delay, largest distance."""
    clean = clean_flights(flights, "ORIGIN", "DEST", "DEP_DELAY_V", "ARR_DELAY_V", "DISTANCE_V")
    return clean.groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("N_FLIGHTS"),
        F.avg("DEP_DELAY_V").alias("AVG_DEP_DELAY"),
        F.avg("ARR_DELAY_V").alias("AVG_ARR_DELAY"),
        F.max("DISTANCE_V").alias("MAX_DISTANCE"),
    )


def cancellation_rate_by_carrier(flights: DataFrame) -> DataFrame:
    """Cancellations per carrier and code, with the share of the carrier's flights.

    One aggregate per (carrier, cancelled, code) and a window over those few
    rows per carrier for the carrier total.
    """
    cancelled = F.col("IS_CANCELLED")
    groups = clean_flights(flights, "CARRIER", "IS_CANCELLED", "CANCELLATION_CODE").groupBy(
        "CARRIER", cancelled.alias("_C"),
        F.when(cancelled, F.col("CANCELLATION_CODE")).alias("CANCELLATION_CODE"),
    ).agg(F.count(F.lit(1)).alias("_N"))
    total = F.sum("_N").over(Window.partitionBy("CARRIER"))
    return groups.withColumn("N_FLIGHTS", total).filter(F.col("_C")).select(
        "CARRIER", "CANCELLATION_CODE", F.col("_N").alias("N_CANCELLED"),
        F.col("N_FLIGHTS").cast("long").alias("N_FLIGHTS"),
        (F.col("_N") / F.col("N_FLIGHTS")).alias("RATE"),
    )


def diversion_counts_by_airport(flights: DataFrame) -> DataFrame:
    """Diverted flights per scheduled destination and their share."""
    agg = clean_flights(flights, "DEST", "IS_DIVERTED").groupBy("DEST").agg(
        F.count(F.lit(1)).alias("N_FLIGHTS"), _count_if(F.col("IS_DIVERTED")).alias("N_DIVERTED"))
    return agg.withColumn("SHARE_DIVERTED", F.col("N_DIVERTED") / F.col("N_FLIGHTS"))


def taxi_time_by_airport(flights: DataFrame) -> DataFrame:
    """Mean taxi-out of departures and taxi-in of arrivals per airport code."""
    sides = clean_flights(flights, "ORIGIN", "DEST", "TAXI_OUT_V", "TAXI_IN_V").select(F.inline(F.array(
        F.struct(F.col("ORIGIN").alias("AIRPORT"), F.col("TAXI_OUT_V").alias("OUT"),
                 F.lit(None).cast("double").alias("IN")),
        F.struct(F.col("DEST").alias("AIRPORT"), F.lit(None).cast("double").alias("OUT"),
                 F.col("TAXI_IN_V").alias("IN")),
    )))
    return sides.groupBy("AIRPORT").agg(
        F.avg("OUT").alias("AVG_TAXI_OUT"), F.count("OUT").alias("N_OUT"),
        F.avg("IN").alias("AVG_TAXI_IN"), F.count("IN").alias("N_IN"),
    )


def hourly_departure_profile(flights: DataFrame) -> DataFrame:
    """Scheduled departures and mean departure delay per origin and local hour."""
    n = F.col("CRS_DEP_TIME").try_cast("int")
    clean = clean_flights(flights, "ORIGIN", "CRS_DEP_TIME", "DEP_DELAY_V").withColumn(
        "HOUR", F.pmod(F.floor(n / 100), F.lit(24)).cast("int"))
    return clean.filter(n.isNotNull()).groupBy("ORIGIN", "HOUR").agg(
        F.count(F.lit(1)).alias("N_FLIGHTS"), F.avg("DEP_DELAY_V").alias("AVG_DEP_DELAY"))


def duplicate_flight_rows_report(flights: DataFrame) -> DataFrame:
    """Raw flight rows occurring more than once, with their number of copies.

    Rows are first counted by a 64-bit hash, which takes a small part of the memory
    that their text would. Only rows whose hash recurs are then compared in full.
    """
    hashed = flights.select(*FLIGHT_FIELDS, F.xxhash64(*FLIGHT_FIELDS).alias("_HASH"))
    recurring = hashed.groupBy("_HASH").agg(F.count(F.lit(1)).alias("_N")).where("_N > 1").select("_HASH")
    return hashed.join(bounded_broadcast(materialize(recurring)), "_HASH", "left_semi").groupBy(*FLIGHT_FIELDS).agg(
        F.count(F.lit(1)).alias("N_COPIES")).filter(F.col("N_COPIES") > 1)


# ---- expected-result SQL (DuckDB, input tables as views) for tests of the reports ------------

_NOT_HEADER = "NOT (" + " OR ".join(f"{c.lower()} = 'FL_DATE'" for c in FLIGHT_FIELDS) + ")"

# Distinct flight rows, normalized as in clean_flights.
CLEAN_FLIGHTS_SQL = f"""
SELECT TRY_CAST(fl_date AS DATE) AS FLIGHT_DATE,
       date_trunc('month', TRY_CAST(fl_date AS DATE))::DATE AS MONTH,
       upper(trim(carrier)) AS CARRIER, upper(trim(origin)) AS ORIGIN,
       upper(trim(dest)) AS DEST, crs_dep_time,
       NULLIF(trim(cancellation_code), '') AS CANCELLATION_CODE,
       cancelled = '1.00' AS IS_CANCELLED, diverted = '1.00' AS IS_DIVERTED,
       TRY_CAST(NULLIF(trim(dep_delay), '') AS DOUBLE) AS DEP_DELAY_V,
       TRY_CAST(NULLIF(trim(arr_delay), '') AS DOUBLE) AS ARR_DELAY_V,
       TRY_CAST(NULLIF(trim(taxi_out), '') AS DOUBLE) AS TAXI_OUT_V,
       TRY_CAST(NULLIF(trim(taxi_in), '') AS DOUBLE) AS TAXI_IN_V,
       TRY_CAST(NULLIF(trim(distance), '') AS DOUBLE) AS DISTANCE_V
FROM (SELECT DISTINCT * FROM flight_records WHERE {_NOT_HEADER})
"""

DAILY_AIRPORT_DELAY_SUMMARY_SQL = f"""
SELECT FLIGHT_DATE AS FL_DATE, ORIGIN, count(*) AS N_FLIGHTS,
       sum(CASE WHEN IS_CANCELLED THEN 1 ELSE 0 END) AS N_CANCELLED,
       avg(DEP_DELAY_V) AS AVG_DEP_DELAY,
       avg(CASE WHEN DEP_DELAY_V IS NULL THEN NULL WHEN DEP_DELAY_V >= 15 THEN 1.0 ELSE 0.0 END)
         AS SHARE_DELAYED_15
FROM ({CLEAN_FLIGHTS_SQL}) GROUP BY 1, 2
"""

CARRIER_ON_TIME_RATE_BY_MONTH_SQL = f"""
SELECT CARRIER, MONTH, count(*) AS N_FLIGHTS, count(ARR_DELAY_V) AS N_ARRIVED,
       sum(CASE WHEN ARR_DELAY_V < 15 THEN 1 ELSE 0 END) AS N_ON_TIME,
       CASE WHEN count(ARR_DELAY_V) > 0
            THEN sum(CASE WHEN ARR_DELAY_V < 15 THEN 1 ELSE 0 END) / count(ARR_DELAY_V) END
         AS ON_TIME_RATE
FROM ({CLEAN_FLIGHTS_SQL}) GROUP BY 1, 2
"""

ROUTE_DELAY_SUMMARY_SQL = f"""
SELECT ORIGIN, DEST, count(*) AS N_FLIGHTS, avg(DEP_DELAY_V) AS AVG_DEP_DELAY,
       avg(ARR_DELAY_V) AS AVG_ARR_DELAY, max(DISTANCE_V) AS MAX_DISTANCE
FROM ({CLEAN_FLIGHTS_SQL}) GROUP BY 1, 2
"""

DIVERSION_COUNTS_BY_AIRPORT_SQL = f"""
SELECT DEST, count(*) AS N_FLIGHTS, sum(CASE WHEN IS_DIVERTED THEN 1 ELSE 0 END) AS N_DIVERTED,
       sum(CASE WHEN IS_DIVERTED THEN 1 ELSE 0 END) / count(*) AS SHARE_DIVERTED
FROM ({CLEAN_FLIGHTS_SQL}) GROUP BY 1
"""

CANCELLATION_RATE_BY_CARRIER_SQL = f"""
WITH c AS ({CLEAN_FLIGHTS_SQL}),
     t AS (SELECT CARRIER, count(*) AS N_FLIGHTS FROM c GROUP BY 1)
SELECT c.CARRIER, c.CANCELLATION_CODE, count(*) AS N_CANCELLED, t.N_FLIGHTS,
       count(*) / t.N_FLIGHTS AS RATE
FROM c JOIN t ON c.CARRIER IS NOT DISTINCT FROM t.CARRIER
WHERE c.IS_CANCELLED GROUP BY c.CARRIER, c.CANCELLATION_CODE, t.N_FLIGHTS
"""

TAXI_TIME_BY_AIRPORT_SQL = f"""
WITH c AS ({CLEAN_FLIGHTS_SQL}),
     s AS (SELECT ORIGIN AS AIRPORT, TAXI_OUT_V AS OUT_V, NULL::DOUBLE AS IN_V FROM c
           UNION ALL SELECT DEST, NULL::DOUBLE, TAXI_IN_V FROM c)
SELECT AIRPORT, avg(OUT_V) AS AVG_TAXI_OUT, count(OUT_V) AS N_OUT,
       avg(IN_V) AS AVG_TAXI_IN, count(IN_V) AS N_IN
FROM s GROUP BY 1
"""

HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH c AS (SELECT *, TRY_CAST(crs_dep_time AS INTEGER) AS N FROM ({CLEAN_FLIGHTS_SQL}))
SELECT ORIGIN, CAST((N // 100) % 24 AS INTEGER) AS HOUR, count(*) AS N_FLIGHTS,
       avg(DEP_DELAY_V) AS AVG_DEP_DELAY
FROM c WHERE N IS NOT NULL GROUP BY 1, 2
"""

TOP_ROUTES_BY_VOLUME_SQL = f"""
WITH r AS (SELECT ORIGIN, DEST, count(*) AS N_FLIGHTS, avg(ARR_DELAY_V) AS AVG_ARR_DELAY
           FROM ({CLEAN_FLIGHTS_SQL}) WHERE NOT IS_CANCELLED GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY N_FLIGHTS DESC, ORIGIN, DEST) AS INTEGER) AS RANK,
       ORIGIN, DEST, N_FLIGHTS, AVG_ARR_DELAY
FROM r ORDER BY N_FLIGHTS DESC, ORIGIN, DEST LIMIT 20
"""

DELAY_ROLLUP_BY_CARRIER_AIRPORT_MONTH_SQL = f"""
SELECT CAST(3 - grouping(CARRIER) - grouping(ORIGIN) - grouping(MONTH) AS INTEGER) AS LEVEL,
       CARRIER, ORIGIN, MONTH, count(*) AS N_FLIGHTS, avg(ARR_DELAY_V) AS AVG_ARR_DELAY
FROM ({CLEAN_FLIGHTS_SQL})
GROUP BY GROUPING SETS ((CARRIER, ORIGIN, MONTH), (CARRIER, MONTH), (CARRIER), ())
"""

DUPLICATE_FLIGHT_ROWS_REPORT_SQL = (
    "SELECT " + ", ".join(f"{c.lower()} AS {c}" for c in FLIGHT_FIELDS)
    + ", count(*) AS N_COPIES FROM flight_records WHERE " + _NOT_HEADER
    + " GROUP BY ALL HAVING count(*) > 1"
)
