"""Streaming delay job: equal to batch once drained, late data, restart."""

import datetime as dt
import json

from pyspark.sql import functions as F

from aeroflux.operators import messages as msg
from aeroflux.operators import stats as st
from aeroflux.plans.stream_jobs import run_streaming_delay_job
from aeroflux.schemas import MESSAGE_SCHEMA

T = dt.datetime


def message(i, topic, etime, origin, dest, dep=None, arr=None, lag_s=120):
    # made-up broker message for the test
    fields = {"EVENT_TYPE": topic, "EVENT_TIME": etime.strftime("%Y-%m-%dT%H:%M:%S"),
              "ORIGIN": origin, "DEST": dest}
    if dep is not None:
        fields["DEP_DELAY"] = dep
    if arr is not None:
        fields["ARR_DELAY"] = arr
    return (i, topic, bytearray(json.dumps(fields).encode()), etime + dt.timedelta(seconds=lag_s), None)


def land(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def closing(i):
    return message(i, "departed", T(2100, 1, 1), "~CLOSE", "~CLOSE", lag_s=60)


def batch_stats(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).select(
        *[F.col(c).alias(c.upper()) for c in MESSAGE_SCHEMA.fieldNames()])
    df = df.withColumn("PUBLISH_TIME", F.col("PUBLISH_TIME").cast("timestamp"))
    parsed = msg.parse_event_messages(msg.dedup_redelivered(df)).filter(
        F.col("EVENT_TYPE").isin("arrived", "departed"))
    return st.window_stats(st.key_by_airport(parsed))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_with_redeliveries_and_restart(spark, tmp_path):
    base = T(2015, 1, 1, 10, 0)
    first = [message(i, "departed" if i % 2 else "arrived", base + dt.timedelta(minutes=7 * i),
                     f"A{i % 3}", f"B{i % 2}", dep=str(i - 5), arr=i) for i in range(40)]
    first.append(first[3])  # redelivered copy
    second = [message(100 + i, "arrived", base + dt.timedelta(minutes=280 + 3 * i), "A0", "B1",
                      arr="") for i in range(20)]
    second.append(first[10])  # redelivered again after the stop
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    land(spark, first, source)
    run_streaming_delay_job(spark, source, root)
    land(spark, second, source)
    run_streaming_delay_job(spark, source, root)
    land(spark, [closing(999)], source)
    got = run_streaming_delay_job(spark, source, root)
    want = batch_stats(spark, first + second)
    assert rows_of(got) == rows_of(want)
    assert got.groupBy("AIRPORT", "WINDOW_START").count().filter("count > 1").count() == 0
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() == 0


def test_late_message_is_left_out(spark, tmp_path):
    base = T(2015, 1, 1, 10, 0)
    on_time = [message(i, "departed", base + dt.timedelta(minutes=10 * i), "AAA", "BBB", dep=1)
               for i in range(30)]
    late = [message(500, "departed", base, "AAA", "BBB", dep=100, lag_s=6 * 3600)]
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    land(spark, on_time, source)
    run_streaming_delay_job(spark, source, root)
    land(spark, late, source)
    run_streaming_delay_job(spark, source, root)
    land(spark, [closing(999)], source)
    got = run_streaming_delay_job(spark, source, root)
    assert rows_of(got) == rows_of(batch_stats(spark, on_time))


def test_running_totals_equal_batch_totals(spark, tmp_path):
    from aeroflux.streaming.delay_job import read_running_delays, run_running_delays

    base = T(2015, 1, 1, 10, 0)
    rows = [message(i, "arrived" if i % 3 else "departed", base + dt.timedelta(minutes=11 * i),
                    f"A{i % 4}", f"B{i % 3}", dep=i % 7, arr=str(i % 5)) for i in range(60)]
    rows += [rows[5], rows[17]]  # redelivered copies
    rows.append(message(900, "wheelsoff", base, "A1", "B1", dep=3))  # other topic, not read
    source, table = str(tmp_path / "src"), str(tmp_path / "table")
    land(spark, rows[:30], source)
    run_running_delays(spark, source, table, str(tmp_path / "ck"))
    land(spark, rows[30:], source)
    run_running_delays(spark, source, table, str(tmp_path / "ck"))
    got = read_running_delays(spark, table)
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).select(
        *[F.col(c).alias(c.upper()) for c in MESSAGE_SCHEMA.fieldNames()])
    df = df.withColumn("PUBLISH_TIME", F.col("PUBLISH_TIME").cast("timestamp"))
    parsed = msg.parse_event_messages(msg.dedup_redelivered(df)).filter(
        F.col("TOPIC").isin("arrived", "departed"))
    want = st.key_by_airport(parsed).groupBy("AIRPORT").agg(*st.delay_measures())
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_wrong_event_type_goes_to_rejects(spark, tmp_path):
    base = T(2015, 1, 1, 10, 0)
    rows = [message(1, "arrived", base, "AAA", "BBB", arr=3),
            message(2, "arrived", base, "AAA", "BBB", arr=3)]
    rows[1] = (2, "arrived", bytearray(rows[1][2].replace(b'"arrived"', b'"wheelsoff"')),
               rows[1][3], None)
    source, root = str(tmp_path / "src"), str(tmp_path / "job")
    land(spark, rows, source)
    run_streaming_delay_job(spark, source, root)
    rejects = {(r.MESSAGE_ID, r.REASON) for r in spark.read.parquet(f"{root}/rejects").collect()}
    assert rejects == {(2, "event_type")}
