"""Event feed: delay distribution, reproducibility, global order and routing."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aeroflux.operators.feed import delayed_event_messages, order_by_notify_time
from aeroflux.plans import event_jobs, inputs


def test_delay_distribution_and_reproducibility(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    events = inputs.events(spark, folder)
    feed = delayed_event_messages(events)
    d = feed.select((F.unix_seconds("NOTIFY_TIME") - F.unix_seconds("EVENT_TIME")).alias("d"))
    stats = d.agg(F.min("d"), F.max("d"), F.avg("d"), F.avg((F.col("d") <= 111).cast("double")),
                  F.count("d")).first()
    assert stats[0] >= 91 and stats[1] <= 229
    assert stats[4] >= 1000
    assert abs(stats[2] - 119.4) / 119.4 < 0.015
    assert abs(stats[3] - 0.51) < 0.03
    a = sorted(delayed_event_messages(events.repartition(3)).collect(), key=repr)
    b = sorted(delayed_event_messages(events.repartition(7)).collect(), key=repr)
    assert a == b
    row = feed.first()
    assert row.EVENT_TIME_STAMP == row.NOTIFY_TIME.strftime("%Y-%m-%dT%H:%M:%S-00:00")


def test_global_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    numbered = order_by_notify_time(delayed_event_messages(inputs.events(spark, folder).repartition(5)))
    rows = sorted(numbered.collect(), key=lambda r: r.SEQ)
    assert [r.SEQ for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.NOTIFY_TIME, r.EVENT_TYPE, bytes(r.VALUE)) for r in rows]
    assert keys == sorted(keys)


def test_routing(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "feed")
    routed = event_jobs.event_feed_job(spark, folder, "2015-01-01 00:00:00", "2015-03-01 00:00:00",
                                       output=out)
    events = inputs.events(spark, folder)
    expected = events.filter((F.col("EVENT_TIME") >= F.lit("2015-01-01").cast("timestamp"))
                             & (F.col("EVENT_TIME") < F.lit("2015-03-01").cast("timestamp")))
    assert routed.count() == expected.count() > 0
    assert routed.filter(F.col("TOPIC") != F.get_json_object(
        F.col("VALUE").cast("string"), "$.EVENT_TYPE")).count() == 0
    for topic_dir in os.listdir(out):
        if not topic_dir.startswith("TOPIC="):
            continue
        for f in os.listdir(os.path.join(out, topic_dir)):
            if f.endswith(".parquet"):
                times = pq.read_table(os.path.join(out, topic_dir, f)).column("NOTIFY_TIME").to_pylist()
                assert times == sorted(times)
