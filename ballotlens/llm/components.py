"""Groups of linked rows: connected components on Spark and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.sources.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph.

    ``links`` has two bigint columns, ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node that can be reached; null ends and loops are
    ignored, so nodes without a link to another are absent.  Alternating large-star
    and small-star steps turn each component into a star around its smallest node
    in a logarithmic number of rounds.  Smallest neighbours are found by partial
    aggregation and written before they are joined, so that adaptive execution can split
    the links of a node that has very many.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.checkpoint()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).checkpoint()
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = large.checkpoint()
        smallest = large.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        joined = large.join(smallest, "a")
        small = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            joined.select("a", F.col("least").alias("b"))
        )
        stars = small.where("a <> b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now


def in_cells(rows: DataFrame, group: str, rows_in_group: str, key: str, block: int) -> DataFrame:
    """``rows`` with ``cell`` and ``block``, so that any two rows of a group share a cell of bounded size.

    A group of up to ``block`` rows is one cell.  A larger one is cut into blocks by
    ``key``, and each pair of blocks is a cell, as is each block alone; its rows are
    repeated once a block.
    """
    blocks = F.ceil(F.col(rows_in_group) / F.lit(float(block)))
    own = F.pmod(F.xxhash64(key), F.col("__blocks"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("__blocks") - 1),
        lambda other: F.least(F.col("block"), other) * F.col("__blocks") + F.greatest(F.col("block"), other),
    )
    spread = rows.withColumn("__blocks", blocks).withColumn("block", own)
    whole = spread.where("__blocks <= 1").withColumn("cell", F.lit(0).cast("long"))
    parted = spread.where("__blocks > 1").withColumn("cell", F.explode(cells))
    return whole.unionByName(parted).drop("__blocks")


def merge(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Labels after the nodes ``one[i]`` and ``other[i]`` have been joined, for every i.

    A label is the place of a node, at most the node's own; equal labels mean one group.
    """
    while True:
        a, b = labels[one], labels[other]
        differ = a != b
        if not differ.any():
            return labels
        one, other, a, b = one[differ], other[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter
