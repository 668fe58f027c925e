"""Spatial zone join: shapes with notches, holes and overlaps; brute force on the tables."""

import os

from aeroflux.operators.airports import project_airport_coords
from aeroflux.operators.geo import geo_timezone_join
from aeroflux.plans import flight_jobs, inputs

POLY = "polygon_id long, zone string, rings array<array<struct<lon:double,lat:double>>>"


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def shapes(spark):
    u_shape = ring((0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6))
    square_with_hole = [ring((10, 0), (20, 0), (20, 10), (10, 10)),
                        ring((13, 3), (17, 3), (17, 7), (13, 7))]
    inner = [ring((14, 4), (16, 4), (16, 6), (14, 6))]
    overlap_a = [ring((30, 0), (34, 0), (34, 4), (30, 4))]
    overlap_b = [ring((33, 3), (37, 3), (37, 7), (33, 7))]
    return spark.createDataFrame([
        (1, "Zone/U", [u_shape]), (2, "Zone/Outer", square_with_hole), (3, "Zone/Inner", inner),
        (4, "Zone/B", overlap_a), (5, "Zone/A", overlap_b),
    ], POLY)


def test_containment_cases(spark):
    points = spark.createDataFrame([
        (1, 1.0, 1.0), (2, 3.0, 4.0), (3, 5.0, 5.0), (4, 11.0, 1.0), (5, 14.0, 3.5),
        (6, 15.0, 5.0), (7, 33.5, 3.5), (8, 31.0, 1.0), (9, 50.0, 50.0), (10, None, 1.0),
        (10, None, 1.0), (11, 36.0, 6.0),
    ], "AIRPORT_SEQ_ID long, LONGITUDE double, LATITUDE double")
    got = sorted((r.AIRPORT_SEQ_ID, r.TIMEZONE) for r in
                 geo_timezone_join(points, shapes(spark), cell_degrees=1.0).collect())
    assert got == [
        (1, "Zone/U"), (2, None), (3, "Zone/U"), (4, "Zone/Outer"), (5, None), (6, "Zone/Inner"),
        (7, "Zone/A"), (8, "Zone/B"), (9, None), (10, None), (10, None), (11, "Zone/A"),
    ]


def test_cell_size_does_not_change_result(spark):
    points = spark.createDataFrame([(i, i * 0.37, (i * 0.53) % 8) for i in range(100)],
                                   "AIRPORT_SEQ_ID long, LONGITUDE double, LATITUDE double")
    a = sorted(geo_timezone_join(points, shapes(spark), cell_degrees=0.5).collect())
    b = sorted(geo_timezone_join(points, shapes(spark), cell_degrees=7.0).collect())
    assert a == b


def _inside(rings, x, y):
    crossings = 0
    for r in rings:
        for p, q in zip(r, r[1:]):
            if (p["lat"] > y) != (q["lat"] > y):
                if x < (q["lon"] - p["lon"]) * (y - p["lat"]) / (q["lat"] - p["lat"]) + p["lon"]:
                    crossings += 1
    return crossings % 2 == 1


def test_matches_brute_force_on_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    polys = [r.asDict(recursive=True) for r in inputs.polygons(spark, folder).collect()]
    points = project_airport_coords(inputs.airports(spark, folder)).collect()
    got = sorted((r.AIRPORT_SEQ_ID, r.LATITUDE, r.LONGITUDE, r.TIMEZONE)
                 for r in flight_jobs.geo_timezone_join(spark, folder).collect())
    want = []
    for p in points:
        zones = [] if p.LATITUDE is None or p.LONGITUDE is None else [
            q["zone"] for q in polys if _inside(q["rings"], p.LONGITUDE, p.LATITUDE)]
        want.append((p.AIRPORT_SEQ_ID, p.LATITUDE, p.LONGITUDE, min(zones) if zones else None))
    assert got == sorted(want, key=lambda t: tuple((v is None, v) for v in t)) or \
        sorted(got, key=repr) == sorted(want, key=repr)
    assert any(z for *_, z in got) and any(z is None for *_, z in got)


def test_dimension_one_row_per_id_prefers_zone(spark, data_root):
    folder = os.path.join(data_root, "odd")
    dim = flight_jobs.unique_airport_dim(spark, folder)
    rows = dim.collect()
    assert len(rows) == len({r.AIRPORT_SEQ_ID for r in rows})
    zoned = flight_jobs.geo_timezone_join(spark, folder).collect()
    by_id = {}
    for r in zoned:
        by_id.setdefault(r.AIRPORT_SEQ_ID, []).append(r)
    for r in rows:
        cands = by_id[r.AIRPORT_SEQ_ID]
        assert r.N_ROWS == len(cands)
        assert r.N_ZONES == len({c.TIMEZONE for c in cands if c.TIMEZONE is not None})
        if any(c.TIMEZONE for c in cands):
            assert r.TIMEZONE == max(c.TIMEZONE for c in cands if c.TIMEZONE)


def test_quality_report_counts(spark, data_root):
    import re

    import pandas as pd

    from aeroflux.plans import flight_reports

    folder = os.path.join(data_root, "odd")
    got = {r.CHECK: r.N for r in flight_reports.airport_dim_quality_report(spark, folder).collect()}
    am = pd.read_parquet(os.path.join(folder, "airport_master.parquet"))
    numeric = am.airport_seq_id.str.fullmatch(r"[0-9]+")
    lat, lon = am.latitude.str.strip(" "), am.longitude.str.strip(" ")
    number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")

    def bad(s):
        return (s != "") & ~s.map(lambda v: bool(number.fullmatch(v)))

    ids = am[numeric].airport_seq_id.astype("int64")
    dim = flight_jobs.unique_airport_dim(spark, folder).collect()
    assert got["header_lines"] == int((~numeric).sum())
    assert got["repeated_ids"] == int((ids.value_counts() > 1).sum())
    assert got["blank_coordinates"] == int((numeric & ((lat == "") | (lon == ""))).sum())
    assert got["bad_coordinates"] == int((numeric & (bad(lat) | bad(lon))).sum())
    assert got["no_zone"] == sum(1 for r in dim if r.TIMEZONE is None and r.LATITUDE is not None
                                 and r.LONGITUDE is not None)
    assert got["zone_conflicts"] == sum(1 for r in dim if r.N_ZONES > 1)
    assert len(got) == 6
