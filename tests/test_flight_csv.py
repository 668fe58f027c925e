"""CSV line parsing, header filtering and quarantine."""

from aeroflux.schemas import FLIGHT_FIELDS
from aeroflux.sources.flight_csv import (
    parse_lines,
    flight_line_rejects,
    ingest_file_summary,
    scan_flights_csv,
)

HEADER = ",".join(FLIGHT_FIELDS)
ROW = ",".join(f"v{i}" for i in range(27))


def lines(spark, texts):
    return spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(texts)],
                                 "FILE_NAME string, LINE_NO long, LINE string")


def test_parse_and_reject(spark):
    texts = [
        HEADER,
        ROW,
        ROW + "\r",
        ",".join(f"v{i}" for i in range(22)),          # short: kept with NULL tail
        ",".join(f"v{i}" for i in range(21)),          # too short: rejected
        ROW + ",extra",                                  # extra field dropped
        '"a,b",' + ",".join(f'"v{i}"' for i in range(1, 27)),   # quoted comma
        "",                                              # blank line
        "# junk line",
        ",".join(["x"] * 26 + ['"say ""hi"""']),
        HEADER,
    ]
    df = lines(spark, texts)
    kept = {r.LINE_NO: r for r in scan_flights_csv(df).collect()}
    assert sorted(kept) == [2, 3, 4, 6, 7, 10]
    assert kept[3].DISTANCE == "v26"
    assert kept[4].CANCELLED is None and kept[4].ARR_DELAY is None and kept[4].ARR_TIME == "v21"
    assert kept[6].DISTANCE == "v26"
    assert kept[7].FL_DATE == "a,b" and kept[7].UNIQUE_CARRIER == "v1"
    assert kept[10].DISTANCE == 'say "hi"'
    rejects = {r.LINE_NO: r.N_FIELDS for r in flight_line_rejects(df).collect()}
    assert rejects == {5: 21, 8: 1, 9: 1}
    s = ingest_file_summary(df).collect()[0]
    assert (s.N_LINES, s.N_KEPT, s.N_HEADERS, s.N_REJECTED, s.N_EXTRA_FIELDS, s.N_SHORT) == (
        11, 6, 2, 3, 1, 1)


def test_empty_fields_are_null(spark):
    text = ",".join(["2015-01-01", ""] + [f"v{i}" for i in range(2, 27)])
    row = scan_flights_csv(lines(spark, [text])).collect()[0]
    assert row.UNIQUE_CARRIER is None and row.FL_DATE == "2015-01-01"


def test_matches_python_csv_reader(spark, data_root):
    import csv
    import os

    from aeroflux.plans import inputs
    from aeroflux.schemas import MIN_FLIGHT_FIELDS

    folder = os.path.join(data_root, "odd")
    lines = inputs.csv_lines(spark, folder)
    got = {(r.FILE_NAME, r.LINE_NO): r for r in scan_flights_csv(lines).collect()}
    rejected = {(r.FILE_NAME, r.LINE_NO): r.N_FIELDS for r in flight_line_rejects(lines).collect()}
    for r in lines.collect():
        text = r.LINE[:-1] if r.LINE.endswith("\r") else r.LINE
        fields = next(csv.reader([text])) if text else [""]
        key = (r.FILE_NAME, r.LINE_NO)
        if len(fields) < MIN_FLIGHT_FIELDS:
            assert rejected[key] == len(fields)
        elif "FL_DATE" in fields:
            assert key not in got and key not in rejected
        else:
            row = got[key]
            want = (fields + [None] * 27)[:27]
            assert [row[i + 2] for i in range(27)] == [v if v != "" else None for v in want]


def test_file_summary_matches_python_csv_reader(spark, data_root):
    import csv
    import os
    from collections import defaultdict

    from aeroflux.plans import inputs

    folder = os.path.join(data_root, "odd")
    lines = inputs.csv_lines(spark, folder)
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in lines.collect():
        text = r.LINE[:-1] if r.LINE.endswith("\r") else r.LINE
        fields = next(csv.reader([text])) if text else [""]
        w = want[r.FILE_NAME]
        w[0] += 1
        if len(fields) < 22:
            w[3] += 1
        elif "FL_DATE" in fields:
            w[2] += 1
        else:
            w[1] += 1
            w[4] += len(fields) > 27
            w[5] += len(fields) < 27
    got = {r.FILE_NAME: [r.N_LINES, r.N_KEPT, r.N_HEADERS, r.N_REJECTED, r.N_EXTRA_FIELDS, r.N_SHORT]
           for r in ingest_file_summary(lines).collect()}
    assert got == dict(want)


def test_file_reader_numbers_lines_across_splits(spark, data_root, tmp_path):
    import os

    from aeroflux.plans import inputs
    from aeroflux.sources.flight_csv import read_flight_csv_files

    folder = os.path.join(data_root, "sf0.01")
    lines = inputs.csv_lines(spark, folder).toPandas()
    for i, (name, group) in enumerate(lines.groupby("FILE_NAME")):
        group = group.sort_values("LINE_NO")
        (tmp_path / f"part{i}.csv").write_text("\n".join(group.LINE) + "\n", newline="")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")  # force several splits per file
    try:
        df = read_flight_csv_files(spark, str(tmp_path / "*.csv"))
        got = sorted((os.path.basename(r.FILE_NAME), r.LINE_NO, r.LINE) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = []
    for i, (name, group) in enumerate(lines.groupby("FILE_NAME")):
        want += [(f"part{i}.csv", int(n), t) for n, t in zip(group.LINE_NO, group.LINE)]
    assert got == sorted(want)


def test_fields_keep_text_after_a_closing_quote(spark):
    # made-up lines with quotes in odd places
    lines = ['"abc"def,x', '"a"b",c', '"a""b","c,d"', '""', 'a"b,"', '"open,x']
    want = [['"abc"def', "x"], ['"a"b"', "c"], ['a"b', "c,d"], [""], ['a"b', '"'], ['"open', "x"]]
    rows = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "FILE_NAME string, LINE_NO long, LINE string")
    assert [r.FIELDS for r in parse_lines(rows).orderBy("LINE_NO").collect()] == want


def test_files_below_a_folder_are_read_line_by_line(spark, tmp_path):
    from aeroflux.plans.flight_jobs import flight_csv_files_scan

    row = lambda k: ",".join([f"r{k}", *["x"] * 26])
    files = {"a b+%41é.csv": [row(1), "junk", "", row(2) + "\r"], "2015/01/a.csv": ["FL_DATE" + "," * 26, row(3).replace("x", "y\rz", 1), row(4)]}
    for name, lines in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n", newline="")
    for path, rejects in ((str(tmp_path / "in"), "r1"), (f"{tmp_path}/in/*", "r2")):
        rows = flight_csv_files_scan(spark, path, str(tmp_path / rejects)).collect()
        assert {(r.FILE_NAME, r.LINE_NO, r.FL_DATE, r.UNIQUE_CARRIER, r.DISTANCE) for r in rows} == {
            ("a b+%41é.csv", 1, "r1", "x", "x"), ("a b+%41é.csv", 4, "r2", "x", "x"),
            ("2015/01/a.csv", 2, "r3", "y\rz", "x"), ("2015/01/a.csv", 3, "r4", "x", "x")}
        rejected = {(r.FILE_NAME, r.LINE_NO, r.LINE) for r in spark.read.parquet(str(tmp_path / rejects)).collect()}
        assert rejected == {("a b+%41é.csv", 2, "junk"), ("a b+%41é.csv", 3, "")}
