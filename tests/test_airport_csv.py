"""Airport CSV files with quoted commas, gzip, and repeated headers."""

import gzip

from aeroflux.operators.airports import project_airport_coords
from aeroflux.sources.airport_csv import AIRPORT_FIELDS, read_airport_csv


def _line(seq, name, city, lat, lon):
    values = [seq, seq[:-2], "HSG", name, city] + ["x"] * 16 + [lat] + ["y"] * 4 + [lon] + ["z"] * 5
    return ",".join(f'"{v}"' if ("," in v or '"' in v) else v for v in
                    [v.replace('"', '""') if '"' in v else v for v in values])


def test_reads_quoted_and_gzipped(spark, tmp_path):
    # made-up airport rows for the test
    rows = [",".join(AIRPORT_FIELDS),
            _line("1659101", "Saga Airport", "Saga, Japan", "33.14972222", "130.30222222"),
            _line("1000101", 'The "Big" Field', "Town, ST", "", "N/A"),
            ",".join(AIRPORT_FIELDS)]
    plain = tmp_path / "a.csv"
    plain.write_text("\n".join(rows) + "\n")
    packed = tmp_path / "b.csv.gz"
    with gzip.open(packed, "wt") as f:
        f.write("\n".join(rows[1:3]) + "\n")
    df = read_airport_csv(spark, str(tmp_path / "*.csv*"))
    assert df.count() == 6
    assert df.where("LATITUDE = '' OR AIRPORT_ID = ''").count() == 0 and df.where("LATITUDE IS NULL").count() == 2
    names = {r.DISPLAY_AIRPORT_NAME for r in df.collect()}
    assert 'The "Big" Field' in names and "Saga Airport" in names
    coords = sorted(project_airport_coords(df).collect())
    assert coords == [(1000101, None, None), (1000101, None, None),
                      (1659101, 33.14972222, 130.30222222), (1659101, 33.14972222, 130.30222222)]
