"""Flight correction: typed fields, UTC clocks, overnight rollover, airport data.

Every step is a column expression on the flight rows plus two broadcast
lookups of the airport dimension, so correcting flights never shuffles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.functions.clock import (
    add_day_if_before,
    clock_after_midnight,
    local_midnight_utc,
    midnight_utc_offset,
    midnight_utc_time,
    offset_at_midnight,
    wall_clock_utc_offset,
    wall_clock_utc_time,
)
from aeroflux.operators.airports import lookup_airports
from aeroflux.schemas import (
    CLOCKS,
    CORRECTED_FIELDS,
    FLIGHT_FIELDS,
    MEASURES,
    ORIGIN_CLOCKS,
    ROLLOVER_CLOCKS,
)
from aeroflux.session import bounded_broadcast, materialize


def _zone_of(clock: str) -> F.Column:
    return F.col("DEP_TIMEZONE") if clock in ORIGIN_CLOCKS else F.col("ARR_TIMEZONE")


def flight_date(text: F.Column) -> F.Column:
    """FL_DATE text (yyyy-MM-dd) as a date; NULL when not a date."""
    return F.try_to_date(text, "yyyy-MM-dd")


def with_airports(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Raw flight rows with empty text as NULL, a typed FL_DATE and airport data."""
    cleaned = flights.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in FLIGHT_FIELDS],
        *[F.col(c).alias(f"_TEXT_{c}") for c in CLOCKS],
    )
    return lookup_airports(cleaned, dimension).withColumn("_DATE", flight_date(F.col("FL_DATE")))


def clock_table(flights: DataFrame, dimension: DataFrame, wall_clock: bool = False) -> DataFrame:
    """One row per flight and clock column with its UTC time and offset.

    Columns FL_DATE, CARRIER, FL_NUM, CLOCK, HHMM, TIMEZONE, UTC_TIME, UTC_OFFSET.
    By default a clock keeps the offset of local midnight of the flight date;
    with ``wall_clock`` it is read as true local wall-clock time.
    """
    base = with_airports(flights, dimension)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("CLOCK"), F.col(f"_TEXT_{c}").alias("HHMM"),
                 _zone_of(c).alias("TIMEZONE"))
        for c in CLOCKS
    ]))
    rows = base.select(F.col("_DATE").alias("FL_DATE"), "CARRIER", "FL_NUM", stacked)
    d, hhmm, z = F.col("FL_DATE"), F.nullif(F.col("HHMM"), F.lit("")), F.col("TIMEZONE")
    if wall_clock:
        rows = rows.withColumn("UTC_TIME", wall_clock_utc_time(d, hhmm, z))
        return rows.withColumn("UTC_OFFSET", wall_clock_utc_offset(F.col("UTC_TIME"), z))
    return rows.withColumns({
        "UTC_TIME": midnight_utc_time(d, hhmm, z),
        "UTC_OFFSET": midnight_utc_offset(d, hhmm, z),
    })


def _midnight_of(clock: str) -> F.Column:
    return F.col("_DEP_MIDNIGHT") if clock in ORIGIN_CLOCKS else F.col("_ARR_MIDNIGHT")


def _converted(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    d = F.col("_DATE")
    # one time-zone resolution of local midnight per side and row, shared by the clocks
    base = with_airports(flights, dimension).withColumns({
        "_DEP_MIDNIGHT": local_midnight_utc(d, F.col("DEP_TIMEZONE")),
        "_ARR_MIDNIGHT": local_midnight_utc(d, F.col("ARR_TIMEZONE")),
    })
    times = {f"_UTC_{c}": clock_after_midnight(_midnight_of(c), F.col(c)) for c in CLOCKS}
    times["DEP_AIRPORT_TZOFFSET"] = offset_at_midnight(
        d, F.col("_DEP_MIDNIGHT"), F.col("WHEELS_OFF"), F.col("DEP_TIMEZONE"))
    times["ARR_AIRPORT_TZOFFSET"] = offset_at_midnight(
        d, F.col("_ARR_MIDNIGHT"), F.col("ARR_TIME"), F.col("ARR_TIMEZONE"))
    return base.withColumns(times)


def _rolled(c: str) -> F.Column:
    t = F.col(f"_UTC_{c}")
    return add_day_if_before(t, F.col("_UTC_DEP_TIME")) if c in ROLLOVER_CLOCKS else t


def correct_flight_times(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """The 33 typed columns of corrected flights, one row per input flight row.

    Clocks become UTC instants (origin zone for the departure side, destination
    zone for the arrival side); WHEELS_OFF, WHEELS_ON, CRS_ARR_TIME and ARR_TIME
    are moved a day on when before DEP_TIME; measures are parsed to doubles and
    sequence ids to longs; airport coordinates and the UTC offsets of the
    WHEELS_OFF and ARR_TIME clocks are added.
    """
    conv = _converted(flights, dimension)
    cols = []
    for c in CORRECTED_FIELDS:
        if c == "FL_DATE":
            cols.append(F.col("_DATE").alias(c))
        elif c in CLOCKS:
            cols.append(_rolled(c).alias(c))
        elif c in MEASURES:
            cols.append(F.col(c).try_cast("double").alias(c))
        elif c == "ORIGIN_AIRPORT_SEQ_ID":
            cols.append(F.col("ORIGIN_SEQ").alias(c))
        elif c == "DEST_AIRPORT_SEQ_ID":
            cols.append(F.col("DEST_SEQ").alias(c))
        elif c in ("DEP_AIRPORT_LAT", "DEP_AIRPORT_LON", "ARR_AIRPORT_LAT", "ARR_AIRPORT_LON",
                   "DEP_AIRPORT_TZOFFSET", "ARR_AIRPORT_TZOFFSET"):
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return conv.select(*cols)


def airport_lookup(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per flight: origin and destination sequence ids with coordinates and zones."""
    return with_airports(flights, dimension).select(
        F.col("_DATE").alias("FL_DATE"), "CARRIER", "FL_NUM",
        F.col("ORIGIN_SEQ").alias("ORIGIN_AIRPORT_SEQ_ID"),
        F.col("DEP_AIRPORT_LAT").cast("double").alias("DEP_AIRPORT_LAT"),
        F.col("DEP_AIRPORT_LON").cast("double").alias("DEP_AIRPORT_LON"),
        "DEP_TIMEZONE",
        F.col("DEST_SEQ").alias("DEST_AIRPORT_SEQ_ID"),
        F.col("ARR_AIRPORT_LAT").cast("double").alias("ARR_AIRPORT_LAT"),
        F.col("ARR_AIRPORT_LON").cast("double").alias("ARR_AIRPORT_LON"),
        "ARR_TIMEZONE",
    )


def utc_offsets(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per flight: the stored origin and destination UTC offsets (seconds east)."""
    return _converted(flights, dimension).select(
        F.col("_DATE").alias("FL_DATE"), "CARRIER", "FL_NUM", "ORIGIN", "DEST",
        "DEP_AIRPORT_TZOFFSET", "ARR_AIRPORT_TZOFFSET")


def overnight_rollover(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per flight: DEP_TIME and the four later clocks after the overnight rollover."""
    conv = _converted(flights, dimension)
    return conv.select(
        F.col("_DATE").alias("FL_DATE"), "CARRIER", "FL_NUM", "ORIGIN", "DEST",
        F.col("_UTC_DEP_TIME").alias("DEP_TIME"),
        *[_rolled(c).alias(c) for c in ROLLOVER_CLOCKS],
    )


def overnight_arrivals_by_origin(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per origin: flights, and flights whose ARR_TIME was moved a day forward."""
    conv = _converted(flights, dimension)
    rolled = F.col("_UTC_ARR_TIME") < F.col("_UTC_DEP_TIME")
    return conv.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("N_FLIGHTS"),
        F.sum(F.when(rolled, 1).otherwise(0)).cast("long").alias("N_ROLLED"),
    )


def dst_day_time_shift(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Clocks whose midnight-offset and wall-clock UTC times differ.

    Both depend on date, clock text and zone alone, so each combination is converted
    once, however many flights share it. Flights then look up the few that differ.
    """
    base = with_airports(flights, dimension)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("CLOCK"), F.col(f"_TEXT_{c}").alias("HHMM"),
                 _zone_of(c).alias("TIMEZONE"))
        for c in CLOCKS
    ]))
    rows = base.select(F.col("_DATE").alias("FL_DATE"), "CARRIER", "FL_NUM", stacked)
    d, hhmm, z = F.col("FL_DATE"), F.nullif(F.col("HHMM"), F.lit("")), F.col("TIMEZONE")
    # Stored first: otherwise the filter, and with it both conversions, would run before the rows are made distinct.
    differing = materialize(rows.select("FL_DATE", "HHMM", "TIMEZONE").distinct()).withColumns({
        "MIDNIGHT_UTC": midnight_utc_time(d, hhmm, z),
        "WALL_CLOCK_UTC": wall_clock_utc_time(d, hhmm, z),
    }).filter(F.col("MIDNIGHT_UTC") != F.col("WALL_CLOCK_UTC"))
    shifted = rows.join(bounded_broadcast(materialize(differing)), ["FL_DATE", "HHMM", "TIMEZONE"]).select(
        *rows.columns, "MIDNIGHT_UTC", "WALL_CLOCK_UTC")
    return shifted.withColumn(
        "SHIFT_MINUTES",
        F.floor((F.unix_seconds(F.col("MIDNIGHT_UTC")) - F.unix_seconds(F.col("WALL_CLOCK_UTC"))) / 60)
        .cast("long"),
    )


def unknown_airport_flights(flights: DataFrame, dimension: DataFrame) -> DataFrame:
    """Sequence ids used by flights but absent from the airport dimension.

    The ids are matched with an anti join against the (small, broadcast)
    dimension before grouping, so only unknown ids are shuffled.
    """
    ids = dimension.select(F.col("AIRPORT_SEQ_ID").alias("SEQ"))
    sides = flights.select(F.inline(F.array(
        F.struct(F.col("ORIGIN_AIRPORT_SEQ_ID").try_cast("long").alias("SEQ"),
                 F.lit(1).alias("AS_ORIGIN"), F.lit(0).alias("AS_DEST"),
                 F.col("ORIGIN").alias("CODE")),
        F.struct(F.col("DEST_AIRPORT_SEQ_ID").try_cast("long").alias("SEQ"),
                 F.lit(0).alias("AS_ORIGIN"), F.lit(1).alias("AS_DEST"),
                 F.col("DEST").alias("CODE")),
    ))).filter(F.col("SEQ").isNotNull())
    unknown = sides.join(bounded_broadcast(materialize(ids)), "SEQ", "left_anti")
    return unknown.groupBy(F.col("SEQ").alias("AIRPORT_SEQ_ID")).agg(
        F.sum("AS_ORIGIN").cast("long").alias("N_AS_ORIGIN"),
        F.sum("AS_DEST").cast("long").alias("N_AS_DEST"),
        F.array_sort(F.collect_set("CODE")).alias("AIRPORT_CODES"),
    )
