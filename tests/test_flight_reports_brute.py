"""Flight-side reports without SQL, against plain-Python versions."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aeroflux.plans import flight_jobs, inputs, stream_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_unknown_airport_flights(spark, folder):
    known = {r.AIRPORT_SEQ_ID for r in inputs.dimension(spark, folder).collect()}
    want = defaultdict(lambda: [0, 0, set()])
    for f in inputs.flights(spark, folder).collect():
        for seq, code, side in ((f.ORIGIN_AIRPORT_SEQ_ID, f.ORIGIN, 0), (f.DEST_AIRPORT_SEQ_ID, f.DEST, 1)):
            try:
                seq = int(seq)
            except (TypeError, ValueError):
                continue
            if seq not in known:
                want[seq][side] += 1
                if code is not None:
                    want[seq][2].add(code)
    got = {r.AIRPORT_SEQ_ID: (r.N_AS_ORIGIN, r.N_AS_DEST, r.AIRPORT_CODES)
           for r in flight_jobs.unknown_airport_flights(spark, folder).collect()}
    assert got == {k: (a, b, sorted(c)) for k, (a, b, c) in want.items()}
    assert got


def test_dst_shift_is_the_difference_of_the_two_conversions(spark, folder):
    key = ["FL_DATE", "CARRIER", "FL_NUM", "CLOCK", "HHMM", "TIMEZONE"]
    a = flight_jobs.local_to_utc(spark, folder).collect()
    b = flight_jobs.local_to_utc_wall_clock(spark, folder).collect()
    want = sorted(
        (x.FL_DATE, x.CARRIER, x.FL_NUM, x.CLOCK, x.HHMM, x.TIMEZONE, x.UTC_TIME, y.UTC_TIME,
         int((x.UTC_TIME - y.UTC_TIME).total_seconds() // 60))
        for x, y in zip(a, b)
        if x.UTC_TIME is not None and y.UTC_TIME is not None and x.UTC_TIME != y.UTC_TIME)
    got = sorted(tuple(r) for r in flight_jobs.dst_day_time_shift(spark, folder).collect())
    assert got == want and got
    assert all([getattr(x, k) for k in key] == [getattr(y, k) for k in key] for x, y in zip(a, b))


def test_overnight_arrivals(spark, folder):
    import datetime as dt
    from zoneinfo import ZoneInfo

    dim = {r.AIRPORT_SEQ_ID: r.TIMEZONE for r in inputs.dimension(spark, folder).collect()}

    def zone(seq):
        try:
            return dim[int(seq)] if int(seq) in dim else "America/Chicago"
        except (TypeError, ValueError):
            return "America/Chicago"

    def utc(day, text, z):
        if not text or z is None:
            return None
        try:
            minutes = int(text[:2]) * 60 + int(text[2:])
        except ValueError:
            return None
        a = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(z))
        b = a.replace(fold=1)
        off = a.utcoffset() if a.utcoffset() == b.utcoffset() or a.dst() == dt.timedelta(0) \
            else b.utcoffset()
        return dt.datetime(day.year, day.month, day.day) - off + dt.timedelta(minutes=minutes)

    want = defaultdict(lambda: [0, 0])
    for f in inputs.flights(spark, folder).collect():
        day = dt.date.fromisoformat(f.FL_DATE)
        dep = utc(day, f.DEP_TIME, zone(f.ORIGIN_AIRPORT_SEQ_ID))
        arr = utc(day, f.ARR_TIME, zone(f.DEST_AIRPORT_SEQ_ID))
        want[f.ORIGIN][0] += 1
        want[f.ORIGIN][1] += int(dep is not None and arr is not None and arr < dep)
    got = {r.ORIGIN: (r.N_FLIGHTS, r.N_ROLLED)
           for r in flight_jobs.overnight_arrivals_by_origin(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in want.items()}
    assert sum(v[1] for v in got.values()) > 0


def test_stream_source_reads_two_topics(spark, folder):
    got = stream_jobs.stream_source_topics(spark, folder)
    raw = inputs.messages(spark, folder)
    want = raw.filter(F.col("TOPIC").isin("arrived", "departed"))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
