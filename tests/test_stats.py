"""Sliding-window statistics on the worked example of three events."""

import datetime as dt

from aeroflux.operators.stats import sliding_window_stats, tumbling_window_stats

T = dt.datetime
EVENTS = "EVENT_TYPE string, EVENT_TIME timestamp, ORIGIN string, DEST string, DEP_DELAY double, ARR_DELAY double"


def example(spark):
    return spark.createDataFrame([
        ("departed", T(2015, 1, 1, 10, 0), "XYZ", "OTH", -5.0, None),
        ("departed", T(2015, 1, 1, 10, 2), "XYZ", "OTH", 15.0, None),
        ("arrived", T(2015, 1, 1, 10, 30), "OTH", "XYZ", 99.0, 7.0),
        ("wheelsoff", T(2015, 1, 1, 10, 10), "XYZ", "OTH", 1.0, None),
    ], EVENTS)


def test_eighteen_windows(spark):
    rows = sorted(sliding_window_stats(example(spark)).collect(), key=lambda r: r.WINDOW_START)
    assert len(rows) == 18
    for r in rows:
        assert r.AIRPORT == "XYZ" and r.WINDOW_END - r.WINDOW_START == dt.timedelta(hours=1)
        start = r.WINDOW_START
        if start <= T(2015, 1, 1, 9, 30):
            assert (r.AVG_ARR_DELAY, r.AVG_DEP_DELAY, r.NUM_FLIGHTS) == (None, 5.0, 2)
            assert (r.START_TIME, r.END_TIME) == (T(2015, 1, 1, 10, 0), T(2015, 1, 1, 10, 2))
        elif start <= T(2015, 1, 1, 10, 0):
            assert (r.AVG_ARR_DELAY, r.AVG_DEP_DELAY, r.NUM_FLIGHTS) == (7.0, 5.0, 3)
            assert (r.START_TIME, r.END_TIME) == (T(2015, 1, 1, 10, 0), T(2015, 1, 1, 10, 30))
        else:
            assert (r.AVG_ARR_DELAY, r.AVG_DEP_DELAY, r.NUM_FLIGHTS) == (7.0, None, 1)
    assert rows[0].WINDOW_START == T(2015, 1, 1, 9, 5)
    assert rows[-1].WINDOW_START == T(2015, 1, 1, 10, 30)


def test_tumbling(spark):
    rows = tumbling_window_stats(example(spark)).collect()
    assert len(rows) == 1
    assert rows[0].WINDOW_START == T(2015, 1, 1, 10, 0) and rows[0].NUM_FLIGHTS == 3
