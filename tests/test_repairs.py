"""Odd inputs that must not lose or change data. All rows are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from aeroflux.operators import feed
from aeroflux.operators import messages as msg
from aeroflux.operators.analytics import row_digest
from aeroflux.sources.flight_csv import parse_lines, read_flight_csv_files
from aeroflux.streaming.delay_job import dedup_stream


def test_csv_fields_keep_their_place(spark):
    long_text = "x," * 25_000
    lines = spark.createDataFrame([(",b,c",), (",,",), (f'a,"{long_text}",c',), ("",)], "LINE string")
    assert [r.FIELDS for r in parse_lines(lines).collect()] == [["", "b", "c"], ["", "", ""], ["a", long_text, "c"], [""]]


def test_file_lines_survive_a_change_of_parallelism(spark, tmp_path):
    path = tmp_path / "flights.csv"
    path.write_text("".join(f"line {k} {'x' * 60}\n" for k in range(1, 60_001)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "700k")
        lines = read_flight_csv_files(spark, str(path))
        spark.conf.set(key, "500k")
        numbers = lines.select("LINE_NO", F.split("LINE", " ")[1].cast("long").alias("n"))
        assert numbers.where("LINE_NO = n").distinct().count() == 60_000
    finally:
        spark.conf.set(key, before)


def test_only_one_object_with_a_text_event_type_is_a_message(spark):
    good = '{"EVENT_TYPE":"arrived","EVENT_TIME":"2015-01-01T10:00:00"}'
    texts = [good, f"{good} junk", good + good, good.replace('"arrived"', "5"), f"  {good}  "]
    rows = [(k, "arrived", bytearray(t.encode()), datetime(2015, 1, 1, 10, 2), None) for k, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "MESSAGE_ID long, TOPIC string, VALUE binary, PUBLISH_TIME timestamp, EVENT_TIME_STAMP string")
    assert sorted(r.MESSAGE_ID for r in msg.parse_event_messages(messages).collect()) == [0, 4]


def test_copies_of_an_event_get_delays_of_their_own(spark):
    events = spark.range(1000).select(
        F.lit("arrived").alias("EVENT_TYPE"), F.lit(datetime(2015, 1, 1)).cast("timestamp").alias("EVENT_TIME"),
        F.lit("{}").alias("EVENT_DATA"))
    delays = [sorted(r.NOTIFY_TIME for r in feed.delayed_event_messages(e).collect()) for e in (events, events.repartition(7))]
    assert len(delays[0]) == 1000 and len(set(delays[0])) > 50
    assert delays[0] == delays[1]


def test_rows_a_microsecond_apart_differ(spark):
    rows = spark.sql("SELECT timestamp_micros(1) AS t UNION ALL SELECT timestamp_micros(2)")
    assert rows.select(row_digest(["t"])).distinct().count() == 2


def test_late_first_deliveries_are_counted(spark, tmp_path):
    schema = "MESSAGE_ID long, PUBLISH_TIME timestamp"
    for name, hour, ids in (("a", 12, (1, 2, 2)), ("b", 1, (2, 3, 4))):
        (spark.createDataFrame([(i, datetime(2015, 1, 1, hour)) for i in ids], schema).coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "in")))
    stream = dedup_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in")))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    assert query.awaitTermination(60)
    assert sorted(r.MESSAGE_ID for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2, 3, 4]
