"""Access to the raw extract tables stored as Parquet.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: nothing is scanned until an action runs, and Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "vote_history",
    "voter_registry",
    "voter_stats",
    "extract_lines",
    "stats_files",
    "county_shapes",
    "code_labels",
)


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the raw tables of one folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def vote_history(self) -> DataFrame:
        return self.read("vote_history")

    @property
    def voter_registry(self) -> DataFrame:
        return self.read("voter_registry")

    @property
    def voter_stats(self) -> DataFrame:
        return self.read("voter_stats")

    @property
    def extract_lines(self) -> DataFrame:
        return self.read("extract_lines")

    @property
    def stats_files(self) -> DataFrame:
        return self.read("stats_files")

    @property
    def county_shapes(self) -> DataFrame:
        return self.read("county_shapes")

    @property
    def code_labels(self) -> DataFrame:
        return self.read("code_labels")


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Readers for the tables in ``folder``."""
    return Tables(spark, folder)
