"""Clock conversion: known examples, daylight-saving edge cases, brute force."""

import datetime as dt
import os
from zoneinfo import ZoneInfo

import pytest
from aeroflux.plans import flight_jobs

T = dt.datetime

# date, hhmm, zone, midnight-rule UTC, offset, wall-clock UTC
CASES = [
    ("2015-01-01", "1259", "Australia/Melbourne", T(2015, 1, 1, 1, 59), 39600.0, T(2015, 1, 1, 1, 59)),
    ("2015-02-20", "1240", "America/Los_Angeles", T(2015, 2, 20, 20, 40), -28800.0, T(2015, 2, 20, 20, 40)),
    ("2014-02-01", "", "Australia/Melbourne", None, 0.0, None),
    ("2015-01-01", "2400", "America/New_York", T(2015, 1, 2, 5, 0), -18000.0, T(2015, 1, 2, 5, 0)),
    ("2015-01-01", "900", "America/New_York", T(2015, 1, 4, 23, 0), -18000.0, T(2015, 1, 4, 23, 0)),
    ("2015-01-01", "1200", "Asia/Kolkata", T(2015, 1, 1, 6, 30), 19800.0, T(2015, 1, 1, 6, 30)),
    ("2015-03-08", "1200", "America/New_York", T(2015, 3, 8, 17, 0), -18000.0, T(2015, 3, 8, 16, 0)),
    ("2015-11-01", "1200", "America/New_York", T(2015, 11, 1, 16, 0), -14400.0, T(2015, 11, 1, 17, 0)),
    ("2015-11-01", "1200", "America/Havana", T(2015, 11, 1, 17, 0), -18000.0, T(2015, 11, 1, 17, 0)),
    ("2015-10-18", "1200", "America/Sao_Paulo", T(2015, 10, 18, 15, 0), -10800.0, T(2015, 10, 18, 14, 0)),
    ("2015-01-01", "1200", None, None, 0.0, None),
    ("2015-01-01", None, "America/New_York", None, 0.0, None),
    ("2015-01-01", "12", "America/New_York", None, 0.0, None),
    ("2015-01-01", "ab12", "America/New_York", None, 0.0, None),
    (None, "1200", "America/New_York", None, None, None),
    (None, "", "America/New_York", None, 0.0, None),
]


def _midnight_offset(date: dt.date, zone: str) -> dt.timedelta:
    """Offset of local midnight; the standard offset when midnight is ambiguous or skipped."""
    z = ZoneInfo(zone)
    a = dt.datetime(date.year, date.month, date.day, tzinfo=z)
    b = a.replace(fold=1)
    if a.utcoffset() == b.utcoffset():
        return a.utcoffset()
    return a.utcoffset() if a.dst() == dt.timedelta(0) else b.utcoffset()


def _wall_clock(local: dt.datetime, zone: str) -> dt.datetime:
    z = ZoneInfo(zone)
    a = local.replace(tzinfo=z)
    b = a.replace(fold=1)
    if a.utcoffset() == b.utcoffset():
        return local - a.utcoffset()
    roundtrip = a.astimezone(dt.timezone.utc).astimezone(z).replace(tzinfo=None)
    if roundtrip != local:
        # skipped time: move forward by the gap, i.e. use the offset before it
        return local - a.utcoffset()
    # ambiguous time: the standard-time (later) instant
    return local - (a if a.dst() == dt.timedelta(0) else b).utcoffset()


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_clock_table_matches_brute_force(spark, data_root, folder):
    rows = flight_jobs.local_to_utc(spark, os.path.join(data_root, folder)).collect()
    assert rows
    checked = 0
    for r in rows:
        text = r.HHMM
        if not text or r.TIMEZONE is None:
            assert r.UTC_TIME is None and r.UTC_OFFSET == 0.0
            continue
        try:
            minutes = int(text[:2]) * 60 + int(text[2:])
        except ValueError:
            assert r.UTC_TIME is None
            continue
        off = _midnight_offset(r.FL_DATE, r.TIMEZONE)
        midnight = dt.datetime(r.FL_DATE.year, r.FL_DATE.month, r.FL_DATE.day)
        assert r.UTC_TIME == midnight - off + dt.timedelta(minutes=minutes)
        assert r.UTC_OFFSET == off.total_seconds()
        checked += 1
    assert checked > 1000


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_wall_clock_table_matches_brute_force(spark, data_root, folder):
    rows = flight_jobs.local_to_utc_wall_clock(spark, os.path.join(data_root, folder)).collect()
    checked = 0
    for r in rows:
        if r.UTC_TIME is None:
            continue
        minutes = int(r.HHMM[:2]) * 60 + int(r.HHMM[2:])
        local = dt.datetime(r.FL_DATE.year, r.FL_DATE.month, r.FL_DATE.day) + dt.timedelta(minutes=minutes)
        assert r.UTC_TIME == _wall_clock(local, r.TIMEZONE), r
        inst = r.UTC_TIME.replace(tzinfo=dt.timezone.utc)
        assert r.UTC_OFFSET == inst.astimezone(ZoneInfo(r.TIMEZONE)).utcoffset().total_seconds()
        checked += 1
    assert checked > 1000
