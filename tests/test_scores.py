"""Voter scores: what may influence them, and how good they are.

The voters of the small tables are made up for the test.
"""

from datetime import datetime

import pytest

from ballotlens.plans import scores
from helpers import history_rows, write_tables
from test_rolls import archives

ROLLS = ("2018-01-01", "2020-01-01", "2022-01-01", "2024-01-01")
GENERALS = {"11/06/2018": 2018, "11/03/2020": 2020, "11/08/2022": 2022}


def voters(spark, later=(), later_rolls=()):
    """Forty people: the first half votes in general elections, the second half hardly ever."""
    people = [f"A{n}" for n in range(40)]
    votes = []
    for label, year in GENERALS.items():
        named = [(label, who, "ASH") for n, who in enumerate(people) if (n < 20) != (n % 10 == year % 7)]
        votes += history_rows(named, datetime(year, 12, 1)) + history_rows(named[:3], datetime(year, 12, 9))
    folder = write_tables(spark, history=[*votes, *later])
    archives(spark, folder, [(day, who, "ASH", "DEM") for day in ROLLS for who in [*people, people[0], "ncid"]] + list(later_rolls))
    return folder


def test_habitual_voters_score_higher_and_everyone_has_one_score(spark):
    found = {row.ncid: row.score for row in scores.voter_turnout_scores(spark, voters(spark)).collect()}
    assert len(found) == 40 == scores.voter_turnout_scores(spark, voters(spark)).count()
    assert all(0 <= score <= 1 for score in found.values())
    assert min(found[f"A{n}"] for n in range(20)) > max(found[f"A{n}"] for n in range(20, 40))


def test_nothing_later_changes_a_score(spark):
    late = [*history_rows([("11/08/2022", "A30", "ASH"), ("11/05/2024", "A31", "ASH")], datetime(2024, 11, 5)),
            *history_rows([(None, "A1", None), ("11/5/2022", "A1", None), ("11/08/2022", None, "ASH")], datetime(2023, 1, 1))]
    changed = voters(spark, late, [("2024-11-05", "A1", "BAY", None), ("2025-01-01", "B1", "ASH", "REP")])
    score = lambda folder: {tuple(row) for row in scores.voter_turnout_scores(spark, folder).collect()}
    assert score(changed) == score(voters(spark))


def test_without_similar_elections_the_voting_share_is_the_score(spark):
    folder = write_tables(spark)
    archives(spark, folder, [("2024-01-01", "A1", "ASH", "DEM"), ("2024-01-01", None, "ASH", "DEM")])
    assert [tuple(row) for row in scores.voter_turnout_scores(spark, folder).collect()] == [("A1", 0.5)]
    assert scores.voter_score_quality(spark, folder).count() == 0
    assert scores.voter_turnout_scores(spark, folder, "2023-01-01").count() == 0


def test_run_offs_are_learned_from_run_offs(spark):
    dates = ["2020-03-03", "2020-06-23", "2020-11-03", "2022-05-17", "2022-07-26", "2024-03-05"]
    evidence = scores.Evidence(None, dates, ["2020-04-01"], "")
    assert evidence.similar_before("2024-05-14") == ["2020-06-23", "2022-07-26"]
    assert evidence.similar_before("2024-03-05") == ["2022-05-17"]
    with pytest.raises(ValueError):
        scores.score_voters(scores.gather_evidence(*inputs(spark, voters(spark)), "2024-11-05"), "2024-11-05", ["2016-11-08"])


def test_ranking_and_tenths_by_hand(spark):
    rows = [(0.1, False), (0.1, True), (0.4, False), (0.9, True), (0.9, True)]
    scored = spark.createDataFrame(rows, "score double, voted boolean")
    # Three voters against two others: one tie, one loss, four wins.
    assert scores.ranking(scored, "score") == 4.5 / 6
    assert scores.ranking(scored.where("voted"), "score") is None
    found = {row.tenth: (row.people, round(row.mean_score, 9), row.share_voted) for row in scores.score_quality(scored).collect()}
    assert found == {2: (2, 0.1, 0.5), 5: (1, 0.4, 0.0), 8: (2, 0.9, 1.0)}


def inputs(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("vote_history", "registry_snapshots")]


@pytest.mark.parametrize("day", ["2024-11-05", "2024-03-05"])
def test_scores_agree_with_who_voted(spark, data_dir, day):
    evidence = scores.gather_evidence(*inputs(spark, f"{data_dir}/sf0.1"), "2026-12-31")
    scored = scores.score_voters(evidence, day).checkpoint()
    assert scored.count() >= 20_000
    assert all(abs(row.mean_score - row.share_voted) < 0.05 for row in scores.score_quality(scored).collect())
    assert scores.ranking(scored, "score") > scores.ranking(scored, "earlier_votes")
