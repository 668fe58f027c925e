"""Flight correction, airport lookup and event expansion on hand-built rows."""

import datetime as dt
import re

from pyspark.sql import functions as F
from aeroflux.operators.flights import correct_flight_times
from aeroflux.schemas import FLIGHT_FIELDS
from aeroflux.sources.flight_csv import drop_header_rows

T = dt.datetime
DIM = "AIRPORT_SEQ_ID long, LATITUDE double, LONGITUDE double, TIMEZONE string"

# A sample flight record: JFK to LAX on 2015-01-01.
GOLDEN = ["2015-01-01", "AA", "19805", "AA", "1", "12478", "1247802", "31703", "JFK", "12892",
          "1289203", "32575", "LAX", "0900", "0855", "-5.00", "17.00", "0912", "1230", "7.00",
          "1230", "1237", "7.00", "0.00", "", "0.00", "2475.00"]


def flights(spark, *rows):
    return spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} string" for c in FLIGHT_FIELDS))


def golden_dim(spark):
    # deliberately unrealistic: JFK's id placed in Poland with the London zone
    return spark.createDataFrame([(1247802, 51.72194444, 19.39805556, "Europe/London")], DIM)


def test_golden_row(spark):
    row = correct_flight_times(flights(spark, GOLDEN), golden_dim(spark)).collect()[0]
    assert (row.CRS_DEP_TIME, row.DEP_TIME, row.WHEELS_OFF) == (
        T(2015, 1, 1, 9, 0), T(2015, 1, 1, 8, 55), T(2015, 1, 1, 9, 12))
    assert (row.WHEELS_ON, row.CRS_ARR_TIME, row.ARR_TIME) == (
        T(2015, 1, 1, 18, 30), T(2015, 1, 1, 18, 30), T(2015, 1, 1, 18, 37))
    assert (row.DEP_AIRPORT_LAT, row.DEP_AIRPORT_LON, row.DEP_AIRPORT_TZOFFSET) == (
        51.72194444, 19.39805556, 0.0)
    assert (row.ARR_AIRPORT_LAT, row.ARR_AIRPORT_LON, row.ARR_AIRPORT_TZOFFSET) == (
        37.52, -92.17, -21600.0)
    assert row.FL_DATE == dt.date(2015, 1, 1) and row.ORIGIN_AIRPORT_SEQ_ID == 1247802
    assert (row.DEP_DELAY, row.TAXI_OUT, row.DISTANCE) == (-5.0, 17.0, 2475.0)
    assert row.CANCELLATION_CODE is None and row.CANCELLED == "0.00"


def test_correction_is_small_enough_to_be_compiled(spark, tmp_path, capsys):
    """The JVM interprets methods of over 8000 bytes, for every flight anew."""
    flights(spark, GOLDEN).write.parquet(f"{tmp_path}/flights")
    raw = drop_header_rows(spark.read.parquet(f"{tmp_path}/flights"))
    corrected = correct_flight_times(raw, golden_dim(spark))
    assert len(corrected.collect()) == 1
    capsys.readouterr()
    corrected.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_corrected_table_matches_plain_python(spark, data_root):
    """Every corrected flight of a stored table against a plain-Python correction."""
    import os
    from zoneinfo import ZoneInfo

    from aeroflux.plans import flight_jobs, inputs

    folder = os.path.join(data_root, "odd")
    dim = {r.AIRPORT_SEQ_ID: r for r in inputs.dimension(spark, folder).collect()}
    raw = inputs.flights(spark, folder).collect()
    got = flight_jobs.correct_flight_times(spark, folder).collect()

    def airport(seq_text):
        try:
            r = dim[int(seq_text)]
            return r.LATITUDE, r.LONGITUDE, r.TIMEZONE
        except (KeyError, ValueError, TypeError):
            return 37.52, -92.17, "America/Chicago"

    def midnight(day, zone):
        z = ZoneInfo(zone)
        a = dt.datetime(day.year, day.month, day.day, tzinfo=z)
        b = a.replace(fold=1)
        off = a.utcoffset() if a.utcoffset() == b.utcoffset() or a.dst() == dt.timedelta(0) \
            else b.utcoffset()
        return dt.datetime(day.year, day.month, day.day) - off, off.total_seconds()

    def clock(day, text, zone):
        if not text or zone is None:
            return None, 0.0
        try:
            minutes = int(text[:2]) * 60 + int(text[2:])
        except ValueError:
            return None, 0.0
        m, off = midnight(day, zone)
        return m + dt.timedelta(minutes=minutes), off

    def num(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    want = []
    for f in raw:
        day = dt.date.fromisoformat(f.FL_DATE)
        olat, olon, oz = airport(f.ORIGIN_AIRPORT_SEQ_ID)
        dlat, dlon, dz = airport(f.DEST_AIRPORT_SEQ_ID)
        t = {c: clock(day, getattr(f, c), oz)[0] for c in ("CRS_DEP_TIME", "DEP_TIME", "WHEELS_OFF")}
        t.update({c: clock(day, getattr(f, c), dz)[0] for c in ("WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME")})
        for c in ("WHEELS_OFF", "WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"):
            if t[c] is not None and t["DEP_TIME"] is not None and t[c] < t["DEP_TIME"]:
                t[c] += dt.timedelta(hours=24)
        want.append((day, f.FL_NUM, f.ORIGIN, t["CRS_DEP_TIME"], t["DEP_TIME"], t["WHEELS_OFF"],
                     t["WHEELS_ON"], t["CRS_ARR_TIME"], t["ARR_TIME"], num(f.DEP_DELAY),
                     num(f.DISTANCE), olat, olon, clock(day, f.WHEELS_OFF, oz)[1], dlat, dlon,
                     clock(day, f.ARR_TIME, dz)[1]))
    have = [(r.FL_DATE, r.FL_NUM, r.ORIGIN, r.CRS_DEP_TIME, r.DEP_TIME, r.WHEELS_OFF, r.WHEELS_ON,
             r.CRS_ARR_TIME, r.ARR_TIME, r.DEP_DELAY, r.DISTANCE, r.DEP_AIRPORT_LAT,
             r.DEP_AIRPORT_LON, r.DEP_AIRPORT_TZOFFSET, r.ARR_AIRPORT_LAT, r.ARR_AIRPORT_LON,
             r.ARR_AIRPORT_TZOFFSET) for r in got]
    assert sorted(have, key=repr) == sorted(want, key=repr)
