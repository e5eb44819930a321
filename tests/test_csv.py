"""CSV exports round-trip values, NULLs, empty strings, spaces and quotes."""

import os
import tempfile

from ballotlens.schemas import TURNOUT_COLUMNS
from ballotlens.sources.csv_io import read_turnout_csv, write_csv

SCHEMA = ", ".join(f"{c} string" for c in TURNOUT_COLUMNS[:7]) + \
    ", registered_count long, voted_count long, turnout_rate double"


def test_turnout_round_trip(spark):
    rows = [
        ("2024-11-05", " WAKE ", "DEM", "", None, 'say "hi"', "Age 18 - 25", 4, 2, 0.5),
        ("2024-11-05", "A,B", "REP", "W", "NL", "F", "Age 18 - 25", 0, 3, None),
        ("2024-11-05", "X", "UNA", "W", "NL", "M", "Age Over 66", 3, 1, 1 / 3),
        ("2024-11-05", "Y", "UNA", "W", "NL", "M", "Age Over 66", 20000, 1, 5.0e-5),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "turnout")
    write_csv(df, path, order_by=TURNOUT_COLUMNS[:7], single_file=True)
    assert len([n for n in os.listdir(path) if n.endswith(".csv")]) == 1
    back = read_turnout_csv(spark, path).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_lenient_counts(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(TURNOUT_COLUMNS)
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write(header + "\n")
        fh.write("2024-11-05,WAKE,DEM,W,NL,F,Age 18 - 25,12x,3.9,0.25\n")
        fh.write("2024-11-05,WAKE,DEM,W,NL,M,Age 18 - 25,,,\n")
    back = {r.sex_code: r for r in read_turnout_csv(spark, folder).collect()}
    assert (back["F"].registered_count, back["F"].voted_count, back["F"].turnout_rate) == (12, 3, 0.25)
    assert (back["M"].registered_count, back["M"].voted_count, back["M"].turnout_rate) == (0, 0, None)


def test_empty_frame_writes_header(spark):
    df = spark.createDataFrame([], "ncid string, voted_county_desc string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "empty")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, n)).read() for n in os.listdir(path) if n.endswith(".csv"))
    assert text.strip() == "ncid,voted_county_desc"
