"""Flight status and arrival risk kept by streams, and the replayed feed, on made-up messages."""

import datetime as dt
import json
import random
import uuid

import pytest
from pyspark.sql import functions as F

from aeroflux.operators.ml import score_arrival_risk, train_arrival_risk
from aeroflux.operators.stats import sliding_window_stats
from aeroflux.plans import inputs
from aeroflux.plans.stream_jobs import replay_events, run_streaming_delay_job
from aeroflux.schemas import MESSAGE_SCHEMA
from aeroflux.session import use_utc
from aeroflux.streaming import delay_job, risk_job

T = dt.datetime


def message(number, kind, flight, minute, **fields):
    time = T(2015, 1, 1, 10) + dt.timedelta(minutes=minute)
    body = {"EVENT_TYPE": kind, "EVENT_TIME": time.isoformat(), "CARRIER": "XX", "FL_NUM": flight, "ORIGIN": "AAA", "DEST": "BBB",
            "FL_DATE": "2015-01-01", "CRS_DEP_TIME": "2015-01-01T10:00:00"} | fields
    return number, kind, bytearray(json.dumps(body).encode()), time, None


MESSAGES = [
    message(1, "departed", "1", 0, DEP_DELAY="5.00"), message(2, "wheelsoff", "1", 9, DEP_DELAY=5.0), message(3, "arrived", "1", 90, DEP_DELAY="", ARR_DELAY="-3.0"),
    message(4, "departed", "2", 0), message(5, "departed", "2", 30, DEP_DELAY=30), message(6, "wheelsoff", "3", 5),
    message(7, "arrived", "4", 5, FL_DATE="soon", CRS_DEP_TIME=""), message(8, "arrived", "4", 6, FL_DATE=None, CRS_DEP_TIME="10:00"),
    message(9, "cancelled", "5", 0), (10, "arrived", bytearray(b"{"), T(2015, 1, 1), None),
]


def expected():
    day, planned, at = dt.date(2015, 1, 1), T(2015, 1, 1, 10), lambda m: T(2015, 1, 1, 10) + dt.timedelta(minutes=m)
    return {
        (day, "XX", "1", "AAA", "BBB", planned, "arrived", at(0), at(9), at(90), 5.0, -3.0, 3),
        (day, "XX", "2", "AAA", "BBB", planned, "departed", at(30), None, None, 30.0, None, 2),
        (day, "XX", "3", "AAA", "BBB", planned, "wheelsoff", None, at(5), None, None, None, 1),
        (None, "XX", "4", "AAA", "BBB", None, "arrived", None, None, at(6), None, None, 2),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_a_restart_give_the_same_statuses(spark, tmp_path, seed):
    use_utc(spark)
    sent = MESSAGES * 2  # each message is delivered twice
    random.Random(seed).shuffle(sent)
    source, job = str(tmp_path / "source"), (str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    for part in (sent[:7], sent[7:]):
        spark.createDataFrame(part, MESSAGE_SCHEMA).repartition(3).write.mode("append").parquet(source)
        delay_job.run_flight_statuses(spark, source, *job, max_files_per_trigger=2)
    rows = delay_job.read_flight_statuses(spark, job[0]).collect()
    assert {tuple(r) for r in rows} == expected() and len(rows) == len(expected())


def test_arrival_risk_is_scored_from_the_stored_model(spark, data_root, tmp_path):
    folder, model = f"{data_root}/sf0.01", str(tmp_path / "model")
    train_arrival_risk(inputs.flights(spark, folder), model)
    odd = [message(1, "wheelsoff", "1", 0, DEP_DELAY=90, TAXI_OUT="20.00"), message(2, "wheelsoff", "2", 0, DEP_DELAY="", TAXI_OUT=15),
           message(3, "wheelsoff", "3", 0, FL_DATE="", CARRIER=None), message(4, "wheelsoff", "4", 0, DEP_DELAY="1e300"), message(5, "arrived", "5", 0)]
    source = str(tmp_path / "source")
    spark.createDataFrame(odd + odd[:2], MESSAGE_SCHEMA).write.parquet(source)
    for _ in range(2):  # nothing new in the second run
        risk_job.run_arrival_risk_job(spark, source, model, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    rows = spark.read.parquet(str(tmp_path / "table")).collect()
    risk = {r.MESSAGE_ID: r.PROB for r in rows}
    assert len(rows) == 4 and all(0 <= p <= 1 for p in risk.values()) and risk[1] > 0.8 > 0.3 > risk[2]

    # Flights that the model has not seen: late ones rank above others, and the mean risk is right.
    typed = {c: F.expr(f"try_cast(nullif({c}, '') AS double)") for c in ("DEP_DELAY", "TAXI_OUT", "ARR_DELAY")}
    unseen = inputs.flights(spark, folder).where("FL_DATE >= '2015-11-01'").withColumns(typed | {"FL_DATE": F.to_date("FL_DATE")})
    scored = score_arrival_risk(unseen.where("ARR_DELAY IS NOT NULL"), model).selectExpr("PROB", "ARR_DELAY >= 15 AS LATE").collect()
    late, other = ([r.PROB for r in scored if r.LATE == wanted] for wanted in (True, False))
    above = sum((a > b) + (a == b) / 2 for a in late for b in other) / (len(late) * len(other))
    assert above >= 0.85 and abs(sum(late + other) / len(scored) - len(late) / len(scored)) < 0.05


@pytest.mark.parametrize("file_format, options", [("parquet", None), ("json", {"multiLine": "false"})])
def test_a_replayed_feed_gives_the_statistics_of_its_events(spark, data_root, tmp_path, file_format, options):
    events = inputs.events(spark, f"{data_root}/sf0.001")
    source, job = str(tmp_path / "source"), {"file_format": file_format, "options": options, "stats_table": f"stats_{uuid.uuid4().hex}"}
    replay_events(events, source, seed=len(file_format), file_format=file_format)
    run_streaming_delay_job(spark, source, str(tmp_path / "job"), **job)
    last = message(-1, "departed", "0", 0, EVENT_TIME="2100-01-01T00:00:00")  # closes all windows before it
    spark.createDataFrame([last], MESSAGE_SCHEMA).write.mode("append").format(file_format).partitionBy("topic").save(source)
    got = run_streaming_delay_job(spark, source, str(tmp_path / "job"), **job)
    keyed = lambda df: {(r.AIRPORT, r.WINDOW_START): tuple(r) for r in df.collect()}
    want, found = keyed(sliding_window_stats(events)), keyed(got)
    assert found.keys() == want.keys() and got.count() == len(found)
    for key, row in want.items():
        assert found[key] == pytest.approx(row) if None not in row else found[key][5:] == row[5:]
    spark.sql(f"DROP TABLE {job['stats_table']}")
