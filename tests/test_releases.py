"""Published tables and map files, with results derived by hand.

Counties, counts and documents are made up for the test.
"""

import json
import tempfile

import pytest

from ballotlens.plans import releases
from ballotlens.schemas import KEY
from ballotlens.sources import map_features, read_map_documents
from helpers import history_rows, registry_rows, stats_rows, write_tables

FILE = "voter_stats_20241105.txt"
YOUNG, OLD = "Age 18 - 25", "Age Over 66"
SQUARE = {"type": "Polygon", "coordinates": [[[0, 0], [1.5, 0], [1, 1], [0, 0]]]}
NORTH = {"type": "FeatureCollection", "features": [
    {"id": 0, "properties": {"County": "Wake"}, "geometry": SQUARE},
    {"id": 1, "properties": {"County": " Durham"}, "geometry": None},
]}
SOUTH = {"features": [{"id": 0, "properties": None, "geometry": SQUARE}, {"id": 1, "properties": {"County": "Wake"}}]}


def published(date, county, party, registered, voted, age=YOUNG):
    return (date, county, party, "W", "NL", "F", age, registered, voted, "0.9")


@pytest.fixture(scope="module")
def folder(spark):
    path = write_tables(
        spark,
        registry=registry_rows([("A1", "WAKE", "DEM", "W", "NL", "F", "2004"), ("A2", "WAKE", "REP", "W", "NL", "F", "2004")]),
        history=history_rows([("11/05/2024", "A1", "WAKE"), ("11/05/2024", "A2", "WAKE")]),
        stats=stats_rows([
            (FILE, "WAKE", "11/05/2024", "voter", "DEM", "W", "NL", "F", YOUNG, "4"),
            (FILE, "WAKE", "11/05/2024", "voter", "REP", "W", "NL", "F", YOUNG, "5"),
            (FILE, "WAKE", "11/05/2024", "voter", None, "W", "NL", "F", YOUNG, "6"),
        ]),
        stats_files=[FILE],
    )
    rows = [
        published("2024-11-05", "WAKE", "DEM", "4", "1"),
        published("2024-11-05", "WAKE", "REP", "3x", "1"),
        published("2024-11-05", "WAKE", "REP", "2.9", None),
        published("2024-11-05", "WAKE", None, "6", "3"),
        published(" 2024-11-05 ", "DURHAM", "DEM", "10", "20"),
        published("2022-11-08", "WAKE", "DEM", "8", "2"),
        published(" ", "WAKE", "DEM", "100", "100"),
    ]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*KEY, "registered_count", "voted_count", "turnout_rate"))
                          ).write.parquet(f"{path}/published_turnout.parquet")
    documents = [(1, "north.geojson", json.dumps(NORTH, indent=2)), (2, "south.geojson", json.dumps(SOUTH)),
                 (3, "none.geojson", '{"features": []}')]
    spark.createDataFrame(documents, "doc_id long, file_name string, document string").write.parquet(f"{path}/map_documents.parquet")
    return path


def test_features_of_all_documents(spark, folder):
    rows = sorted(releases.map_document_features(spark, folder).collect())
    assert [tuple(r[:5]) for r in rows] == [
        (1, 0, "north.geojson", "Wake", "Polygon"), (1, 1, "north.geojson", " Durham", None),
        (2, 0, "south.geojson", None, "Polygon"), (2, 1, "south.geojson", "Wake", None),
    ]
    assert [r["geometry"] and json.loads(r["geometry"]) for r in rows] == [SQUARE["coordinates"], None, SQUARE["coordinates"], None]


@pytest.mark.parametrize("document", ['{"features": [', "", "no map", None])
def test_invalid_document_fails(spark, document):
    documents = spark.createDataFrame([(1, "broken.geojson", document)], "doc_id long, file_name string, document string")
    with pytest.raises(Exception, match="(?i)json|malformed"):
        map_features(documents).collect()


def test_map_files_have_ids_of_their_own(spark):
    path = tempfile.mkdtemp(prefix="ballotlens-maps-")
    for name, content in (("a.geojson", NORTH), ("b.geojson", SOUTH)):
        with open(f"{path}/{name}", "w", encoding="utf-8") as file:
            json.dump(content, file, indent=1)
    rows = map_features(read_map_documents(spark, path)).collect()
    assert len({(r["doc_id"], r["feature_no"]) for r in rows}) == 4
    assert {r["file_name"] for r in rows} == {"a.geojson", "b.geojson"}


def test_release_diff(spark, folder):
    rows = {(r["election_date"], r["county_desc"], r["party_cd"]): tuple(r[7:]) for r in
            releases.turnout_release_diff(spark, folder).collect()}
    assert rows == {
        ("2024-11-05", "WAKE", None): ("changed", 6, 3, 6, 0),
        (" 2024-11-05 ", "DURHAM", "DEM"): ("removed", 10, 20, None, None),
        ("2022-11-08", "WAKE", "DEM"): ("removed", 8, 2, None, None),
        (" ", "WAKE", "DEM"): ("removed", 100, 100, None, None),
    }


@pytest.mark.parametrize("chosen", [None, "2020-11-03"])
def test_dashboard_shows_newest_election(spark, folder, chosen):
    rows = sorted(releases.dashboard_from_published_files(spark, folder, chosen).collect())
    # Wake: 4 + 3 + 2 + 6 registered and 1 + 1 + 0 + 3 votes.  " DURHAM" isn't "DURHAM", so its feature has no figures.
    wake, total = (15, 5, 5 / 15, 5 / 15), (0.0, 1.0, 25, 25, 1.0)
    none = (None,) * 4
    assert [tuple(r) for r in rows] == [
        (1, 0, "2024-11-05", "Wake", *wake, *total), (1, 1, "2024-11-05", " Durham", *none, *total),
        (2, 0, "2024-11-05", None, *none, *total), (2, 1, "2024-11-05", "Wake", *wake, *total),
    ]


def test_dashboard_filters(spark, folder):
    rows = releases.dashboard_from_published_files(spark, folder, "2022-11-08", party="DEM", age=YOUNG).collect()
    assert {(r["election_date"], r["total_registered"], r["total_voted"]) for r in rows} == {("2022-11-08", 8, 2)}
    empty = releases.dashboard_from_published_files(spark, folder, "2022-11-08", age=OLD).collect()
    assert {(r["lo"], r["hi"], r["total_registered"], r["total_turnout"]) for r in empty} == {(0.0, 1.0, 0, None)}
