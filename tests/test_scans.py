"""Raw text lines: strict stats reads, lenient history and registry reads.

The lines are made up for the test; some are deliberately malformed or hold
invalid UTF-8 bytes.
"""

import pytest

from ballotlens.sources.extract_lines import scan_history_lines, scan_registry_lines, scan_stats_lines

STATS = "voter_stats_20251104.txt"


def lines(spark, rows):
    return spark.createDataFrame(
        [(i, name, line if isinstance(line, bytes) else line.encode("utf-8")) for i, (name, line) in enumerate(rows)],
        "line_id long, file_name string, line binary",
    )


def stats_line(*fields):
    return "\t".join(fields)


GOOD = stats_line("wake", "11/04/2025", "voter", "01", "01", "DEM", "W", "NL", "F", "Age 18 - 25", "3", "11/28/2025")


def test_stats_lines_parse_and_drop_headers(spark):
    header = stats_line("county_desc", "election_date", "stats_type", "precinct_abbrv", "vtd_abbrv", "party_cd",
                        "race_code", "ethnic_code", "sex_code", "age_group", "total_voters", "update_date")
    quoted = stats_line(' "wake" ', "11/04/2025", "voter", "", '""', "DEM", "W", "NL", "F", "Age 18 - 25", '"2"', "x")
    na = stats_line("wake", "11/04/2025", "voter", "01", "01", "DEM", "W", "NL", "F", "Age 18 - 25", "n/a", "x")
    df = lines(spark, [(STATS, header), (STATS, GOOD), (STATS, ""), (STATS, quoted), (STATS, na)])
    rows = scan_stats_lines(df).orderBy("line_id").collect()
    assert [(r.county_desc, r.total_voters) for r in rows] == [("WAKE", 3), ("WAKE", 2)]
    assert rows[1].precinct_abbrv is None and rows[1].vtd_abbrv == ""


@pytest.mark.parametrize("count", [11, 13])
def test_stats_line_with_wrong_width_fails(spark, count):
    bad = "\t".join(["x"] * count)
    df = lines(spark, [(STATS, GOOD), (STATS, bad)])
    with pytest.raises(Exception, match="12 fields"):
        scan_stats_lines(df).select("county_desc").collect()
    with pytest.raises(Exception):
        scan_stats_lines(df).count()


def test_stats_line_with_invalid_utf8_fails(spark):
    df = lines(spark, [(STATS, GOOD.encode() + b"\xd1")])
    with pytest.raises(Exception, match="UTF-8"):
        scan_stats_lines(df).collect()


def test_history_lines_are_lenient(spark):
    f = ["x"] * 15
    f[1], f[3], f[10] = "wake", "11/04/2025", "AA1"
    full = "\t".join(f)
    extra = "\t".join(f + ["extra"])
    short = "\t".join(f[:11])
    cut = "\t".join(f[:4])
    invalid = full.encode() + b"\xd1"
    quoted_tab = "\t".join(["x", '"wa\tke"', "x", "11/04/2025"] + ["x"] * 11)
    header = "\t".join(["county_id", "county_desc", "x", "election_lbl"] + ["x"] * 6 + ["ncid"] + ["x"] * 4)
    df = lines(spark, [("ncvhis_1.txt", full), ("ncvhis_1.txt", extra), ("ncvhis_1.txt", short),
                       ("ncvhis_1.txt", cut), ("ncvhis_1.txt", invalid), ("ncvhis_1.txt", ""),
                       ("ncvhis_1.txt", quoted_tab), ("ncvhis_1.txt", header), ("other.txt", full)])
    rows = {r.line_id: (r.election_lbl, r.ncid, r.county_desc) for r in scan_history_lines(df).collect()}
    # The tab inside quotes still splits: the county is cut and later
    # fields shift by one place.
    assert rows == {0: ("11/04/2025", "AA1", "WAKE"), 1: ("11/04/2025", "AA1", "WAKE"),
                    2: ("11/04/2025", "AA1", "WAKE"), 6: ("x", "x", "WA")}


def test_registry_line_cut_after_field_29_is_kept(spark):
    f = [""] * 67
    f[1], f[3], f[26], f[27], f[28], f[29], f[30] = "wake", "AA1", "W", "NL", "DEM", "F", "1984"
    full = "\t".join(f)
    cut = "\t".join(f[:30])
    df = lines(spark, [("ncvoter_1.txt", full), ("ncvoter_1.txt", cut)])
    rows = {r.line_id: tuple(r)[1:] for r in scan_registry_lines(df).collect()}
    assert rows[0] == ("AA1", "WAKE", "DEM", "W", "NL", "F", "1984")
    assert rows[1] == ("AA1", "WAKE", "DEM", "W", "NL", "F", None)
