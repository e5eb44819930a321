"""Data-quality reports of the turnout build, as DataFrames.

Each report is one aggregation pass; several counts of the same rows are
``count_if`` terms of one aggregate.  Per-election reports start from the
elections table and left-join the figures, so an election without stats rows
or votes still gets its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.measures import ratio, ratio_or_zero
from ballotlens.functions.text import clean_field, is_present, whole_number

def _zero() -> Column:
    return F.lit(0).cast("long")


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), _zero()).alias(c)


def is_county_mismatch() -> Column:
    """Voted and registry counties both present and different."""
    return (
        F.col("voted_county_desc").isNotNull()
        & F.col("reg_county_desc").isNotNull()
        & (F.col("voted_county_desc") != F.col("reg_county_desc"))
    )


def qa_summary(enriched: DataFrame, elections: DataFrame) -> DataFrame:
    """Registry-join quality per election.

    ``total_voted_ncids`` counts enriched rows (a voter listed twice in the
    registry counts twice); ``join_mismatches_dropped`` those without a
    registry county; ``county_mismatches_kept`` those voting outside their
    registry county.  Rates are 0.0 when their divisor is 0.
    """
    counts = enriched.groupBy("election_date").agg(
        F.count(F.lit(1)).alias("total_voted_ncids"),
        F.count_if(F.col("reg_county_desc").isNull()).alias("join_mismatches_dropped"),
        F.count_if(is_county_mismatch()).alias("county_mismatches_kept"),
    )
    return qa_from_counts(counts, elections)


def qa_from_counts(counts: DataFrame, elections: DataFrame) -> DataFrame:
    """QA summary rows from per-election counts, one row per listed election."""
    joined = elections.select("election_date", "election_lbl").join(counts, "election_date", "left")
    total = F.coalesce(F.col("total_voted_ncids"), _zero())
    dropped = F.coalesce(F.col("join_mismatches_dropped"), _zero())
    kept = F.coalesce(F.col("county_mismatches_kept"), _zero())
    return joined.select(
        F.col("election_date"),
        F.col("election_lbl"),
        total.alias("total_voted_ncids"),
        dropped.alias("join_mismatches_dropped"),
        ratio_or_zero(dropped, total).alias("join_mismatch_rate"),
        kept.alias("county_mismatches_kept"),
        ratio_or_zero(kept, total - dropped).alias("county_mismatch_rate"),
    )


def unmatched_voters(enriched: DataFrame) -> DataFrame:
    """Voters whose registry county is missing (absent from the registry, or
    listed without a county)."""
    return enriched.where(F.col("reg_county_desc").isNull()).select("election_date", "ncid", "voted_county_desc")


def county_mismatches(enriched: DataFrame) -> DataFrame:
    """Voters who voted in a county other than their registry county."""
    return enriched.where(is_county_mismatch()).select(
        "election_date", "ncid", "voted_county_desc", "reg_county_desc"
    )


def reconciliation(pairs: DataFrame, elections: DataFrame) -> DataFrame:
    """Per-election cross-checks from the full bucket join (see
    :func:`ballotlens.operators.buckets.bucket_pairs`).

    Totals are NULL when the election has no turnout rows; orphan votes are
    NULL when every voted bucket found a denominator.
    """
    has_r = F.col("has_registered")
    has_v = F.col("has_voted")
    voted_in_turnout = F.when(has_r, F.coalesce(F.col("voted_count"), _zero()))
    figures = pairs.groupBy("election_date").agg(
        F.count_if(has_r).alias("bucket_count"),
        F.sum(F.when(has_r, F.col("registered_count"))).cast("long").alias("registered_total"),
        F.sum(voted_in_turnout).cast("long").alias("voted_total"),
        F.count_if(has_v).alias("voted_bucket_count"),
        F.count_if(has_r & has_v).alias("matched_bucket_count"),
        F.count_if(has_r & (F.col("registered_count") == 0)).alias("zero_denominator_buckets"),
        F.sum(F.when(has_v & ~has_r, F.col("voted_count"))).cast("long").alias("orphan_votes"),
    )
    joined = elections.select("election_date").join(figures, "election_date", "left")
    return joined.select(
        F.col("election_date"),
        _zero_if_null("bucket_count"),
        F.col("registered_total"),
        F.col("voted_total"),
        ratio(F.col("voted_total"), F.col("registered_total")).alias("statewide_turnout"),
        _zero_if_null("voted_bucket_count"),
        _zero_if_null("matched_bucket_count"),
        _zero_if_null("zero_denominator_buckets"),
        F.col("orphan_votes"),
    )


def conservation(qa: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Checks per election that every counted voter row is dropped as
    unmatched, counted in a bucket, or an orphan vote."""
    joined = qa.select("election_date", "total_voted_ncids", "join_mismatches_dropped").join(
        reconciled.select("election_date", "voted_total", "orphan_votes"), "election_date", "left"
    )
    counted = F.coalesce(F.col("voted_total"), _zero())
    orphans = F.coalesce(F.col("orphan_votes"), _zero())
    return joined.select(
        F.col("election_date"),
        F.col("total_voted_ncids"),
        F.col("join_mismatches_dropped"),
        counted.alias("counted_votes"),
        orphans.alias("orphan_votes"),
        (F.col("total_voted_ncids") == F.col("join_mismatches_dropped") + counted + orphans).alias("balanced"),
    )


def repeat_vote_records(votes_per_voter: DataFrame) -> DataFrame:
    """History rows per election that repeat a voter already recorded.

    Input: :func:`ballotlens.operators.voters.voter_votes`.  A voter
    conflicts when their rows name two or more distinct counties.
    """
    return votes_per_voter.groupBy("election_date").agg(
        F.sum("history_rows").cast("long").alias("history_rows"),
        F.count(F.lit(1)).alias("distinct_voters"),
        (F.sum("history_rows") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_if(F.col("voted_county_desc") != F.col("max_county_desc")).alias("conflicting_voters"),
    )


def label_profile(history: DataFrame) -> DataFrame:
    """Rows per exact election label of the cleaned history, all elections."""
    return history.groupBy("election_lbl").agg(F.count(F.lit(1)).alias("rows"))


def label_contains_count(history: DataFrame, match_text: str) -> DataFrame:
    """Cleaned history rows whose label contains ``match_text`` (case
    sensitive), all elections, repeats included."""
    return history.agg(F.count_if(F.col("election_lbl").contains(match_text)).alias("rows")).select(
        F.lit(match_text).alias("match_text"), F.col("rows")
    )


def history_rejects(raw_history: DataFrame, elections: DataFrame) -> DataFrame:
    """One-row validation report of the raw vote history.

    Every row is either dropped by cleaning, kept but labelled with no listed
    election, or used.
    """
    label = clean_field("election_lbl")
    ncid = clean_field("ncid")
    kept = is_present(label, "election_lbl") & is_present(ncid, "ncid")
    rows = raw_history.select(label.alias("election_lbl"), kept.alias("kept"))
    listed = elections.select("election_lbl", F.lit(True).alias("listed"))
    tagged = rows.join(listed, "election_lbl", "left")
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("kept")).alias("dropped_rows"),
        F.count_if(F.col("kept") & F.col("listed").isNull()).alias("unmatched_label_rows"),
        F.count_if(F.col("kept") & F.col("listed").isNotNull()).alias("election_rows"),
    )


def stats_rejects(raw_stats: DataFrame, elections: DataFrame) -> DataFrame:
    """Per source file of the raw stats: rows used and why the others were not.

    A row is rejected for its count first, then for its date (any date when
    the file is not a listed dated stats file), then for its type.
    """
    count = whole_number(clean_field("total_voters"))
    rows = raw_stats.select(
        F.col("source_file"),
        count.isNotNull().alias("countable"),
        clean_field("election_date").alias("date_raw"),
        F.lower(clean_field("stats_type")).alias("type_lower"),
    )
    listed = elections.select(F.col("file_name").alias("source_file"), F.col("election_lbl"))
    tagged = rows.join(listed, "source_file", "left")
    right_date = F.col("election_lbl").isNotNull() & (F.col("date_raw") == F.col("election_lbl"))
    right_date = F.coalesce(right_date, F.lit(False))
    voter = F.coalesce(F.col("type_lower") == F.lit("voter"), F.lit(False))
    c = F.col("countable")
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~c).alias("bad_count_rows"),
        F.count_if(c & ~right_date).alias("other_date_rows"),
        F.count_if(c & right_date & ~voter).alias("other_type_rows"),
        F.count_if(c & right_date & voter).alias("kept_rows"),
    )


def registry_repeats(registry: DataFrame) -> DataFrame:
    """Voter ids listed two or more times in the cleaned registry."""
    return (
        registry.groupBy("ncid")
        .agg(
            F.count(F.lit(1)).alias("registry_rows"),
            F.count_distinct("reg_county_desc").alias("distinct_counties"),
        )
        .where(F.col("registry_rows") >= 2)
    )
