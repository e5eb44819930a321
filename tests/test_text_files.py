"""Raw extract files on disk: line reading and the stats folder listing.

The files are made up for the test, one with a deliberately undecodable line.
"""

import os
import tempfile

from ballotlens.sources.extract_lines import read_text_lines, scan_history_lines, scan_stats_lines
from ballotlens.sources.listing import discover_elections, list_folder


def test_text_files_feed_the_scans(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    f = ["x"] * 15
    f[1], f[3], f[10] = "wake", "11/04/2025", "AA1"
    good = "\t".join(f).encode()
    with open(os.path.join(folder, "ncvhis_1.txt"), "wb") as fh:
        # A Windows line end, an undecodable line and an empty line.
        fh.write(good + b"\r\n" + good.replace(b"AA1", b"AA\xd12") + b"\n\n" + good.replace(b"AA1", b"AA3") + b"\n")
    stats = "\t".join(["wake", "11/04/2025", "voter", "1", "1", "DEM", "W", "NL", "F", "Age 18 - 25", "3", "x"])
    with open(os.path.join(folder, "voter_stats_20251104.txt"), "w") as fh:
        fh.write(stats + "\n")
    lines = read_text_lines(spark, folder)
    assert sorted(r.ncid for r in scan_history_lines(lines).collect()) == ["AA1", "AA3"]
    assert [r.total_voters for r in scan_stats_lines(lines).collect()] == [3]


def test_listing_keeps_empty_files(spark):
    folder = tempfile.mkdtemp(prefix="stats-")
    for name, body in [("voter_stats_20231107.txt", ""), ("voter_stats_20241105.txt", "x\n"),
                       ("voter_stats_2024.txt", "x\n")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    elections = discover_elections(list_folder(spark, folder))
    assert sorted(r.election_date for r in elections.collect()) == ["2023-11-07", "2024-11-05"]
