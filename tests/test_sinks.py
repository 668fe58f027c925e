"""Event table overwrite, statistics append and JSON-lines round trip."""

import os

from pyspark.sql import functions as F

from aeroflux.plans import batch_job, event_jobs, flight_jobs, inputs


def test_overwrite_replaces_every_partition(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "events")
    table = event_jobs.sink_events_overwrite(spark, folder, output=out)
    arrived = inputs.events(spark, folder).filter(F.col("EVENT_TYPE") == "arrived")
    assert table.count() == arrived.count()
    assert table.filter(F.col("EVENT_TYPE") != "arrived").count() == 0
    dates = {r[0] for r in table.select(F.to_date("EVENT_TIME")).distinct().collect()}
    assert dates == {r[0] for r in table.select("EVENT_DATE").distinct().collect()}
    folders = {d for d in os.listdir(out) if d.startswith("EVENT_DATE=")}
    assert len(folders) == len(dates)


def test_append_keeps_earlier_rows(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "stats")
    n = event_jobs.sink_stats_append(spark, folder, output=out).count()
    assert n > 0
    # running the two appends again keeps the first rows and adds as many
    assert event_jobs.sink_stats_append(spark, folder, output=out).count() == 2 * n


def test_json_lines_round_trip(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    out = str(tmp_path / "flights")
    back = batch_job.corrected_flights_export(spark, folder, output=out)
    direct = flight_jobs.correct_flight_times(spark, folder)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
    n = direct.count()
    assert back.count() == n
    again = batch_job.corrected_flights_export(spark, folder, output=out)
    assert again.count() == n
    line = spark.read.text(out).first()[0]
    assert '"ARR_AIRPORT_LAT":' in line and '"CANCELLATION_CODE":' in line


def test_batch_job_from_raw_files(spark, data_root, tmp_path):
    from aeroflux.sources import tables

    folder = os.path.join(data_root, "sf0.001")
    lines = inputs.csv_lines(spark, folder).orderBy("FILE_NAME", "LINE_NO")
    raw = tmp_path / "raw"
    raw.mkdir()
    for i, (name, group) in enumerate(lines.toPandas().groupby("FILE_NAME")):
        (raw / f"part{i}.csv").write_text("\n".join(group.LINE) + "\n")
    airports = spark.read.parquet(tables.table_path(folder, "airport_master"))
    airports.write.option("quoteAll", "true").csv(str(tmp_path / "airports"))
    out = str(tmp_path / "out")
    events = batch_job.batch_job_from_files(
        spark, str(raw / "*.csv"), str(tmp_path / "airports"),
        tables.table_path(folder, "zone_polygons"), out)
    expected = batch_job.batch_flight_events_job(spark, folder, output=str(tmp_path / "ref"))
    cols = [c for c in expected.columns if c != "EVENT_DATA"]
    assert events.count() == expected.count() > 0
    assert events.select(*cols).exceptAll(expected.select(*cols)).count() == 0
