"""Vote-history extracts as a stream: continuous dedupe and turnout upserts.

New history extracts land as Parquet files in a folder; Structured Streaming
picks them up in micro-batches and records its progress in a checkpoint
folder, so a restarted query resumes where it stopped.  No watermark is set:
votes may arrive years after election day and are never dropped.

Two jobs are offered.

``run_dedupe_stream`` keeps one row per (election, voter) with the smallest
non-NULL county seen so far.  That state is a log on disk, partitioned by
election and batch, so it may outgrow the executors' memory.  Each micro-batch
is compared with the log of earlier batches and appends the voters that are new
or whose county got smaller.  Because
``min`` is idempotent, a batch replayed after a failure may append the same
rows again without changing the table, which is the minimum over the log.

``run_turnout_upsert`` keeps the published turnout and QA tables current.
Each micro-batch finds the voters it brings that were not seen before (and
the seen voters whose county got smaller), turns them into per-bucket vote
increments, and merges those into the newest version of each election's
turnout rows on the seven key columns: buckets are updated, never added or
removed, since the denominator decides the rows.  Only elections that gain
voters are rewritten, so a batch of late votes for one election does not
rewrite the others.  Every output of batch ``b`` is computed only from
committed outputs of earlier batches and is written as a new version
``batch=b/attempt=<id>``; a replayed batch therefore recomputes the same
content.  After all outputs of a batch, a small table names the current version
of each election's turnout.  Readers and later batches start from the newest
such table, so a batch that stopped part-way counts for nothing.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotlens.functions.measures import ratio
from ballotlens.operators import buckets, quality
from ballotlens.operators.cleaning import clean_history
from ballotlens.operators.voters import REGISTRY_ATTRIBUTES, enrich_votes, matched_voters
from ballotlens.schemas import KEY, TURNOUT_COLUMNS
from ballotlens.sources.workspace import checkpoint_root, newest_complete

BATCH = "batch"
ATTEMPT = "attempt"
# Logs are read with their schema so partition values keep their types
# (an election date folder must stay text, not become a date).
VOTER_LOG_SCHEMA = f"ncid string, voted_county_desc string, election_date string, {BATCH} long"


def new_attempt_id() -> str:
    """Attempt ids sort by start time and always read back as text."""
    return f"t{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def read_history_stream(
    spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet extract files landing in ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def election_votes(history: DataFrame, elections: DataFrame) -> DataFrame:
    """Cleaned vote rows of listed elections (exact label match), with the
    election's ISO date and year."""
    listed = elections.select("election_lbl", "election_date", "election_year")
    return clean_history(history).join(listed, "election_lbl", "inner")


# -- continuous dedupe ---------------------------------------------------------


def _append_changes(log_dir: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "election_date", BATCH
        ).parquet(log_dir)

    return write


def changed_voters(spark: SparkSession, votes: DataFrame, log: DataFrame | None) -> DataFrame:
    """Voters of a batch that ``log`` doesn't hold yet, or holds with another county than the smallest now.

    ``votes`` come from :func:`election_votes`; ``log`` has the rows of earlier batches.
    Both meet in one aggregation, and only elections that the batch has votes for are read
    from the log.  Output: ``election_date, ncid, election_year, prior_county, seen,
    voted_county_desc``.
    """
    if log is None:
        log = spark.createDataFrame([], "election_date string, ncid string, voted_county_desc string")
    else:
        # One row per election.
        elections = [row["election_date"] for row in votes.select("election_date").distinct().collect()]
        log = log.where(F.col("election_date").isin(elections))
    keys = ("election_date", "ncid")
    # A stream's own session runs without adaptive execution.  The log comes first, as
    # a union runs in the session of its first table.
    rows = log.select(*keys, F.col("voted_county_desc").alias("prior_county"), F.lit(True).alias("seen")).unionByName(
        votes.select(*keys, "election_year", "county_desc", F.lit(True).alias("arrived")), allowMissingColumns=True
    )
    return (
        rows.groupBy(*keys)
        .agg(
            F.max("election_year").alias("election_year"),
            F.min("prior_county").alias("prior_county"),
            F.coalesce(F.max("seen"), F.lit(False)).alias("seen"),
            F.max("arrived").alias("arrived"),
            F.least(F.min("county_desc"), F.min("prior_county")).alias("voted_county_desc"),
        )
        .where(F.col("arrived") & (~F.col("seen") | ~F.col("voted_county_desc").eqNullSafe(F.col("prior_county"))))
        .drop("arrived")
    )


def run_dedupe_stream(
    history_stream: DataFrame,
    elections: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous per-voter dedupe.

    ``history_stream`` is a streaming vote-history DataFrame.  The state is
    the log in ``table_dir``, to which each batch appends its new and updated
    voters.  With ``available_now`` the query
    processes what has landed and stops; otherwise it keeps running.
    """
    spark = history_stream.sparkSession
    append = _append_changes(table_dir)

    def update(votes: DataFrame, batch_id: int) -> None:
        log = _dedupe_rows(spark, table_dir, None, upto=batch_id - 1) if batch_id else None
        append(changed_voters(spark, votes, log).select("election_date", "ncid", "voted_county_desc"), batch_id)

    votes = election_votes(history_stream, elections)
    writer = votes.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _committed_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Listing of the committed data files under ``folder`` with their
    partition columns, or None while nothing has been written there.  Only
    file names are read, never contents."""
    try:
        return spark.read.format("binaryFile").load(folder).drop("content")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _newest_logged_batch(spark: SparkSession, log_dir: str) -> int | None:
    """Largest batch number among the log's committed files."""
    files = _committed_files(spark, log_dir)
    return None if files is None else files.agg(F.max(F.col(BATCH).cast("long"))).first()[0]


def _newest_snapshot(spark: SparkSession, snapshot_dir: str) -> tuple[int, str] | None:
    """Last batch in the newest complete snapshot, and the snapshot's path.

    A compaction that was stopped has left no completion mark and counts for nothing.
    """
    name = newest_complete(spark, snapshot_dir)
    return None if name is None else (int(name[:12]), f"{snapshot_dir}/{name}")


def _dedupe_rows(spark: SparkSession, table_dir: str, snapshot_dir: str | None, upto: int | None = None) -> DataFrame:
    """Logged rows after the newest snapshot (through batch ``upto``), plus
    that snapshot's rows."""
    cols = ("election_date", "ncid", "voted_county_desc")
    log = spark.read.schema(VOTER_LOG_SCHEMA).parquet(table_dir)
    if upto is not None:
        log = log.where(F.col(BATCH) <= upto)
    snapshot = _newest_snapshot(spark, snapshot_dir) if snapshot_dir else None
    if snapshot is None:
        return log.select(*cols)
    covered, path = snapshot
    base = spark.read.schema("ncid string, voted_county_desc string, election_date string").parquet(path)
    return log.where(F.col(BATCH) > covered).select(*cols).unionByName(base.select(*cols))


def read_dedupe_table(spark: SparkSession, table_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Current per-voter table: the smallest county logged for each voter.

    With ``snapshot_dir``, the newest snapshot written by
    :func:`compact_dedupe_table` replaces the log batches it covers.
    """
    rows = _dedupe_rows(spark, table_dir, snapshot_dir)
    return rows.groupBy("election_date", "ncid").agg(F.min("voted_county_desc").alias("voted_county_desc"))


def compact_dedupe_table(spark: SparkSession, table_dir: str, snapshot_dir: str) -> str | None:
    """Fold the log into a snapshot so reads stop growing with the batches.

    A snapshot holds the current table through the batch in its name, the
    one before the newest batch logged when compaction starts; that newest batch
    may still be writing or be replayed, so it and later ones keep coming from
    the log.  Each attempt writes a folder of its own, and readers take only those
    that were completed, so a stopped compaction changes nothing and can be run
    again.  Nothing is deleted: old log batches and snapshots stay until an
    operator's retention removes them.  Returns the snapshot path, or None when
    there is nothing new to fold.
    """
    newest = _newest_logged_batch(spark, table_dir)
    previous = _newest_snapshot(spark, snapshot_dir)
    latest = None if newest is None else newest - 1
    if latest is None or latest < 0 or (previous is not None and previous[0] >= latest):
        return None
    rows = _dedupe_rows(spark, table_dir, snapshot_dir, upto=latest)
    current = rows.groupBy("election_date", "ncid").agg(F.min("voted_county_desc").alias("voted_county_desc"))
    path = f"{snapshot_dir}/{_marker(latest, new_attempt_id())}"
    current.write.mode("errorifexists").partitionBy("election_date").parquet(path)
    return path


# -- incremental turnout upsert ------------------------------------------------


@dataclass(frozen=True)
class UpsertTables:
    """Folders of the maintained tables."""

    root: str

    @property
    def voters(self) -> str:
        return f"{self.root}/voters"

    @property
    def voter_snapshots(self) -> str:
        """Where :func:`compact_dedupe_table` may fold the voter log of a running job."""
        return f"{self.root}/voter_snapshots"

    @property
    def turnout(self) -> str:
        return f"{self.root}/turnout"

    @property
    def qa(self) -> str:
        return f"{self.root}/qa_summary"

    @property
    def versions(self) -> str:
        """One small table for each completed batch: which version of each election's turnout is current."""
        return f"{self.root}/versions"


VERSION_SCHEMA = f"election_date string, {BATCH} long, {ATTEMPT} string"


def _marker(batch_id: int, attempt: str = "") -> str:
    """Names of completed batches sort by batch number."""
    return f"{batch_id:012d}{attempt}"


def _newest_batch(spark: SparkSession, tables: UpsertTables, batch_id: int | None = None) -> tuple[int, str] | None:
    """Number and attempt of the newest completed batch (before ``batch_id``)."""
    name = newest_complete(spark, tables.versions, None if batch_id is None else _marker(batch_id))
    return None if name is None else (int(name[:12]), name[12:])


def _version_path(table_dir: str, version: tuple[int, str]) -> str:
    return f"{table_dir}/{BATCH}={version[0]}/{ATTEMPT}={version[1]}"


def read_upsert_qa(spark: SparkSession, tables: UpsertTables) -> DataFrame:
    """The QA table as the newest completed batch left it."""
    version = _newest_batch(spark, tables)
    if version is None:
        raise FileNotFoundError(f"no completed batch under {tables.root}")
    return spark.read.parquet(_version_path(tables.qa, version))


TURNOUT_VERSION_SCHEMA = (
    "county_desc string, party_cd string, race_code string, ethnic_code string, sex_code string, "
    f"age_group string, registered_count long, voted_count long, turnout_rate double, {BATCH} long, "
    f"{ATTEMPT} string, election_date string"
)


def _election_versions(spark: SparkSession, tables: UpsertTables, newest: tuple[int, str] | None) -> list[tuple[str, int, str]]:
    """Per election, the turnout version that was current after batch ``newest``.

    There is one entry per election, so the list is bounded by the elections listing.
    """
    if newest is None:
        return []
    rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{tables.versions}/{_marker(*newest)}").collect()
    return sorted((r["election_date"], r[BATCH], r[ATTEMPT]) for r in rows)


def current_election_versions(spark: SparkSession, tables: UpsertTables) -> list[tuple[str, int, str]]:
    """Per election with turnout rows, the batch and attempt that wrote its current ones."""
    return _election_versions(spark, tables, _newest_batch(spark, tables))


def read_election_versions(spark: SparkSession, table_dir: str, versions: list[tuple[str, int, str]]) -> DataFrame:
    """Turnout rows of the given versions: election, batch and attempt."""
    paths = [f"{table_dir}/{BATCH}={b}/{ATTEMPT}={a}/election_date={e}" for e, b, a in versions]
    rows = spark.read.option("basePath", table_dir).schema(TURNOUT_VERSION_SCHEMA).parquet(*paths)
    return rows.select(*TURNOUT_COLUMNS)


def read_upsert_turnout(spark: SparkSession, tables: UpsertTables) -> DataFrame:
    """The maintained turnout table: each election's rows as the newest completed batch left them."""
    versions = current_election_versions(spark, tables)
    if not versions:
        raise FileNotFoundError(f"no completed batch under {tables.root}")
    return read_election_versions(spark, tables.turnout, versions)


def _initial_turnout(registered: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return registered.select(
        *KEY,
        "registered_count",
        zero.alias("voted_count"),
        ratio(zero, F.col("registered_count")).alias("turnout_rate"),
    )


def _mismatch(county: str) -> F.Column:
    c = F.col(county)
    r = F.col("reg_county_desc")
    return F.when(c.isNotNull() & r.isNotNull() & (c != r), 1).otherwise(0)


class TurnoutUpsert:
    """The per-batch merge of the incremental turnout job."""

    def __init__(self, spark: SparkSession, tables: UpsertTables, registered: DataFrame, registry: DataFrame,
                 elections: DataFrame):
        self.spark = spark
        self.tables = tables
        self.registered = registered
        self.registry = registry.select("ncid", *REGISTRY_ATTRIBUTES)
        self.elections = elections

    def _voter_log(self, batch_id: int) -> DataFrame | None:
        """What earlier batches logged, if there are any."""
        if _newest_batch(self.spark, self.tables, batch_id) is None:
            return None
        return _dedupe_rows(self.spark, self.tables.voters, self.tables.voter_snapshots, upto=batch_id - 1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt_id()
        votes = election_votes(batch, self.elections)
        # Checkpoints keep the few partitions that adaptive execution leaves, cached tables don't;
        # every partition adds a file for each election to the log.
        checkpoint_root(self.spark)
        changes = changed_voters(self.spark, votes, self._voter_log(batch_id)).checkpoint()
        self._write_outputs(changes, enrich_votes(changes, self.registry).checkpoint(), batch_id, attempt)

    def _write_outputs(self, changes: DataFrame, enriched: DataFrame, batch_id: int, attempt: str) -> None:
        spark = self.spark
        new_rows = enriched.where(~F.col("seen"))
        newest = _newest_batch(spark, self.tables, batch_id)

        # Turnout: new voters add one vote per registry row to their bucket.
        # The first batch writes every election; later batches rewrite only
        # the elections that gain voters, each from its newest version.
        delta = buckets.voted_buckets(matched_voters(new_rows)).withColumnRenamed("voted_count", "delta")
        existing = _election_versions(spark, self.tables, newest)
        if not existing:
            touched = [row["election_date"] for row in self.registered.select("election_date").distinct().collect()]
            base = _initial_turnout(self.registered)
        else:
            gained = {r[0] for r in changes.where(~F.col("seen")).select("election_date").distinct().collect()}
            prev = [v for v in existing if v[0] in gained]
            fresh = gained - {v[0] for v in prev}
            if fresh:
                # Votes for an election without registrations make no turnout rows.
                listed = self.registered.where(F.col("election_date").isin(*fresh)).select("election_date").distinct()
                fresh = {row["election_date"] for row in listed.collect()}
            touched = sorted({v[0] for v in prev} | fresh)
            if not touched:
                base = None
            else:
                parts = []
                if prev:
                    parts.append(read_election_versions(spark, self.tables.turnout, prev))
                if fresh:
                    parts.append(_initial_turnout(self.registered).where(F.col("election_date").isin(*fresh)))
                base = reduce(DataFrame.unionByName, parts)
        if base is not None:
            voted = F.col("voted_count") + F.coalesce(F.col("delta"), F.lit(0).cast("long"))
            turnout = base.join(delta, list(KEY), "left").select(
                *KEY, "registered_count", voted.alias("voted_count"),
                ratio(voted, F.col("registered_count")).alias("turnout_rate"),
            )
            turnout.select(*TURNOUT_COLUMNS).write.mode("errorifexists").partitionBy("election_date").parquet(
                _version_path(self.tables.turnout, (batch_id, attempt))
            )

        # QA: new voters add their rows; a smaller county can change a mismatch.
        counts = enriched.groupBy("election_date").agg(
            F.sum(F.when(~F.col("seen"), 1).otherwise(0)).cast("long").alias("d_total"),
            F.sum(F.when(~F.col("seen") & F.col("reg_county_desc").isNull(), 1).otherwise(0))
            .cast("long")
            .alias("d_dropped"),
            F.sum(_mismatch("voted_county_desc") - F.when(F.col("seen"), _mismatch("prior_county")).otherwise(0))
            .cast("long")
            .alias("d_kept"),
        )
        listed = self.elections.select("election_date")
        totals = ("total_voted_ncids", "join_mismatches_dropped", "county_mismatches_kept")
        if newest is None:
            prev_counts = listed.select("election_date", *[F.lit(0).cast("long").alias(c) for c in totals])
        else:
            # Elections listed since the last batch start from nothing.
            before = spark.read.parquet(_version_path(self.tables.qa, newest)).select("election_date", *totals).distinct()
            prev_counts = listed.join(before, "election_date", "left").fillna(0, list(totals))
        zero = F.lit(0).cast("long")
        new_counts = prev_counts.join(counts, "election_date", "left").select(
            "election_date",
            (F.col("total_voted_ncids") + F.coalesce("d_total", zero)).alias("total_voted_ncids"),
            (F.col("join_mismatches_dropped") + F.coalesce("d_dropped", zero)).alias("join_mismatches_dropped"),
            (F.col("county_mismatches_kept") + F.coalesce("d_kept", zero)).alias("county_mismatches_kept"),
        )
        quality.qa_from_counts(new_counts, self.elections).write.mode("errorifexists").parquet(
            _version_path(self.tables.qa, (batch_id, attempt))
        )

        # Later batches read only voters of batches before their own.
        changes.select("election_date", "ncid", "voted_county_desc").withColumn(
            BATCH, F.lit(batch_id).cast("long")
        ).write.mode("append").partitionBy("election_date", BATCH).parquet(self.tables.voters)

        # The versions come last: without them nothing of this batch counts.
        current = {e: (e, b, a) for e, b, a in existing} | {e: (e, batch_id, attempt) for e in touched}
        marked = spark.createDataFrame(sorted(current.values()), VERSION_SCHEMA).coalesce(1)
        marked.write.parquet(f"{self.tables.versions}/{_marker(batch_id, attempt)}")


def run_turnout_upsert(
    history_stream: DataFrame,
    registered: DataFrame,
    registry: DataFrame,
    elections: DataFrame,
    tables: UpsertTables,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental turnout job.

    ``registered`` is the denominator table (``KEY`` + ``registered_count``),
    ``registry`` the cleaned registry, ``elections`` the listed elections;
    all three are read whole, and denominators are fixed by the first batch.
    After each micro-batch the QA table holds a new version and every
    election that gained voters has new turnout rows; read them with
    :func:`read_upsert_turnout` and :func:`read_upsert_qa`.  The registry and the
    denominators are written once at the start, so no batch computes them again, and
    :func:`compact_dedupe_table` can fold the voter log at any time.
    """
    spark = history_stream.sparkSession

    def staged(table: DataFrame, name: str) -> DataFrame:
        path = f"{tables.root}/{name}/{new_attempt_id()}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    upsert = TurnoutUpsert(spark, tables, staged(registered, "registered"), staged(registry, "registry"), elections)
    # A batch is read with all columns of its stream, whichever are used.
    history_stream = history_stream.select("election_lbl", "ncid", "county_desc")
    writer = history_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
