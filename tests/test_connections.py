"""Connections and delays at the destination against plain loops, on made-up flights."""

import random
from collections import Counter
from datetime import datetime, timedelta

from aeroflux.operators.connections import missed_connections
from aeroflux.operators.stats import destination_delays
from aeroflux.plans import flight_jobs
from aeroflux.schemas import CORRECTED_SCHEMA, EVENT_SCHEMA
from aeroflux.session import use_utc

START = datetime(2015, 3, 1)


def pairs(flights, shortest, longest):
    offered, missed = Counter(), Counter()
    code = lambda x: x.strip(" ").upper() if x is not None else None
    inbound = [(code(f["DEST"]), f["CRS_ARR_TIME"], f["ARR_DELAY"]) for f in flights if f["CRS_ARR_TIME"] and f["ARR_DELAY"] is not None]
    outbound = [(code(f["ORIGIN"]), f["CRS_DEP_TIME"], f["DEP_DELAY"]) for f in flights if f["CRS_DEP_TIME"] and f["DEP_DELAY"] is not None]
    for airport, due, late in inbound:
        for other, planned, later in outbound:
            gap = (planned - due).total_seconds() / 60
            if airport is not None and airport == other and shortest <= gap <= longest:
                offered[airport] += 1
                missed[airport] += gap + later - late < shortest
    return {a: (n, missed[a], missed[a] / n) for a, n in offered.items()}


def counted(df, *limits):
    rows = missed_connections(df, *limits).collect()
    return {r.AIRPORT: (r.N_CONNECTIONS, r.N_MISSED, r.SHARE_MISSED) for r in rows}


def test_connections_equal_those_of_all_pairs(spark):
    use_utc(spark)
    rng = random.Random(4)

    def flight(k):
        time = lambda: None if rng.random() < 0.05 else START + timedelta(minutes=5 * rng.randint(0, 500))
        delay = lambda: None if rng.random() < 0.05 else rng.choice([-5.0, 0.0, 2.5, 15.0, 60.0, 200.0, -150.0])
        place = lambda: rng.choice(["HUB", "hub", "HUB ", "AAA", "BBB", None])
        return {"FL_NUM": str(k), "ORIGIN": place(), "DEST": place(), "CRS_DEP_TIME": time(), "CRS_ARR_TIME": time(),
                "DEP_DELAY": delay(), "ARR_DELAY": delay()}

    flights = [flight(k) for k in range(700)]
    rows = [tuple(f.get(c) for c in CORRECTED_SCHEMA.fieldNames()) for f in flights + flights[:50]]  # exact repeats count once
    df = spark.createDataFrame(rows, CORRECTED_SCHEMA)
    for limits in ((30, 180), (0, 0), (10, 700)):
        want = pairs(flights, *limits)
        assert want and counted(df, *limits) == want
    assert counted(df.limit(0)) == {}


def test_alike_flights_count_each_in_any_batch(spark):
    use_utc(spark)
    inbound = [{"FL_NUM": f"in {k}", "DEST": "HUB", "CRS_ARR_TIME": START, "ARR_DELAY": 10.0 * (k % 3)} for k in range(40)]
    outbound = [{"FL_NUM": f"out {k}", "ORIGIN": "HUB", "CRS_DEP_TIME": START + timedelta(minutes=40), "DEP_DELAY": 5.0 * (k % 2)}
                for k in range(30)]
    flights = [{c: f.get(c) for c in CORRECTED_SCHEMA.fieldNames()} for f in inbound + outbound]
    df = spark.createDataFrame([tuple(f.values()) for f in flights], CORRECTED_SCHEMA)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    try:
        for rows in (1, 7, 1000):
            spark.conf.set(size, rows)
            assert counted(df) == pairs(flights, 30, 180)
    finally:
        spark.conf.set(size, usual)


def test_flights_are_shuffled_once_to_be_distinct_and_once_by_group(spark, capsys):
    missed_connections(spark.createDataFrame([], CORRECTED_SCHEMA).repartition(2)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 3  # the last one has a row for each airport and task


def test_connections_of_the_flight_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    distinct = [r.asDict() for r in flight_jobs.correct_flight_times(spark, folder).distinct().collect()]
    got = {r.AIRPORT: (r.N_CONNECTIONS, r.N_MISSED, r.SHARE_MISSED)
           for r in flight_jobs.missed_connections_by_airport(spark, folder).collect()}
    assert got and got == pairs(distinct, 30, 180)


def test_delays_at_destination_cover_exactly_the_past_hour(spark):
    use_utc(spark)
    take_off = START + timedelta(hours=5)

    def event(kind, minutes, dest, delay=None, seconds=0):
        row = {"FL_NUM": "1", "DEST": dest, "EVENT_TYPE": kind, "ARR_DELAY": delay,
               "EVENT_TIME": take_off + timedelta(minutes=minutes, seconds=seconds)}
        return tuple(row.get(c) for c in EVENT_SCHEMA.fieldNames())

    events = [event("wheelsoff", 0, "X"), event("wheelsoff", 0, "X"), event("wheelsoff", 0, None), event("wheelsoff", 0, "x"),
              event("wheelsoff", 0, "Y"), event("arrived", -60, "X", 10.0), event("arrived", -60, "X", 100.0, -1),
              event("arrived", 0, "X", 1000.0), event("arrived", 0, "X", 40.0, -1), event("arrived", -30, "X"),
              event("arrived", -30, "X", 10.0), event("arrived", -30, "X", 10.0), event("arrived", -1, "Y"), event("arrived", -1, None, 1.0),
              event("departed", -1, "X", 5.0)]
    rows = destination_delays(spark.createDataFrame(events, EVENT_SCHEMA)).collect()
    got = Counter((r.DEST, r.N_ARRIVALS, r.AVG_ARR_DELAY) for r in rows)
    assert got == {("X", 5, 17.5): 2, (None, 0, None): 1, ("x", 0, None): 1, ("Y", 1, None): 1}
