"""Near-duplicate embeddings by spherical-cap filters.

Filter directions form a random product code: each half of the dimensions has
its own random codewords, and every pair of codewords is a direction.  A vector
is kept under its closest direction and looks for partners under all directions
that it exceeds by nearly as much, since a close neighbour's closest direction
must be among them.  The product structure lists these directions without
scoring them all.  Vectors that meet under a direction are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.components import connected_components, in_cells, merge
from ballotlens.llm.jaccard import whole_runs
from ballotlens.operators.sizing import broadcast_if_small
from ballotlens.sources.workspace import checkpoint_root

SMALL_TABLE = 3_000_000
BLOCK = 1_000
# How many standard deviations of a neighbour's score the lists allow for.
MARGIN = 5.0


class ProductCode:
    """Directions made of one codeword for each half of the dimensions."""

    def __init__(self, dimensions: int, codewords: int, seed: int):
        draw = np.random.default_rng(seed)
        self.halves = (slice(0, dimensions, 2), slice(1, dimensions, 2))
        self.codes = []
        for half in self.halves:
            code = draw.standard_normal((len(range(dimensions)[half]), codewords))
            self.codes.append(code / np.linalg.norm(code, axis=0) / np.sqrt(2))

    def decode(self, unit: np.ndarray, slack: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each unit vector its closest direction, and all within ``slack`` of it."""
        one, two = (unit[:, half] @ code for half, code in zip(self.halves, self.codes))
        width = one.shape[1]
        best = one.argmax(axis=1) * width + two.argmax(axis=1)
        top_one, top_two = one.max(axis=1), two.max(axis=1)
        lists = []
        for a, b, high, other in zip(one, two, top_one, top_two):
            first = np.flatnonzero(a >= high - slack)
            second = np.flatnonzero(b >= other - slack)
            i, j = np.nonzero(a[first][:, None] + b[second][None, :] >= high + other - slack)
            lists.append(first[i] * width + second[j])
        return best, lists


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    margin: float = MARGIN, seed: int = 11,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``similarity``.

    Returns one row for each row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by links) and
    ``kept`` (whether that is its own).  A row whose label or vector is null, whose
    vector is zero, empty or holds null or non-finite components, links with
    nothing.  Equal vectors are treated as one and counted as many.  Vectors of
    different lengths never link.
    """
    checkpoint_root(vectors.sparkSession)
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col(label).isNotNull() & finite & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"), sound.alias("sound"))
    node = F.when(F.col("sound"), F.xxhash64("label", "vector"))
    rows = rows.withColumn("node", node)
    distinct = rows.where("sound").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
        F.min("vec_id").alias("first"),
    ).checkpoint()
    codewords = int(np.sqrt(distinct.count())) + 1

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                code = codes.setdefault(length, ProductCode(max(2, length), codewords, seed))
                unit = np.stack(part["vector"].to_numpy()).astype(np.float64)
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                if length == 1:
                    unit = np.pad(unit, ((0, 0), (0, 1)))
                slack = (1 - similarity) + margin * np.sqrt((1 - similarity**2) / max(2, length))
                best, lists = code.decode(unit, slack)
                yield pd.DataFrame({"node": part["node"], "best": best, "listed": lists})

    coded = distinct.select("node", "vector").mapInPandas(decode, "node long, best long, listed array<long>").checkpoint()
    coded = coded.join(distinct.select("node", "label", F.size("vector").alias("length")), "node")
    place = lambda direction: F.xxhash64("label", "length", direction)
    listed = coded.select("node", "best", "label", "length", F.explode("listed").alias("direction")).select(
        "node", place("direction").alias("place"), (F.col("direction") == F.col("best")).alias("stored")
    )
    used = coded.select(place("best").alias("place")).distinct().checkpoint()
    met = listed.join(broadcast_if_small(used, SMALL_TABLE), "place").checkpoint()
    crowd = met.groupBy("place").agg(F.count("*").alias("crowd")).where("crowd > 1")
    cells = in_cells(met.join(crowd, "place"), "place", "crowd", "node", BLOCK)
    cells = cells.join(distinct.select("node", "vector", "copies"), "node").repartition("place", "cell")

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in whole_runs(batches, ["place", "cell"], 5_000):
            for (_, cell), group in held.groupby(["place", "cell"], sort=False):
                vector = np.stack(group["vector"].to_numpy()).astype(np.float64)
                vector = vector / np.abs(vector).max(axis=1, keepdims=True)
                length = np.linalg.norm(vector, axis=1)
                stored = np.flatnonzero(group["stored"])
                linked = (vector[stored] @ vector.T) / np.outer(length[stored], length) >= similarity
                linked[np.arange(len(stored)), stored] = False
                # Two blocks of a crowd meet once, but each block meets itself once for every other.
                nodes, copies, block = group["node"].to_numpy(), group["copies"].to_numpy(), group["block"].to_numpy()
                mixed = block.min() != block.max()
                if mixed:
                    linked &= block[stored][:, None] != block[None, :]
                i, j = np.nonzero(linked)
                labels = merge(np.arange(len(nodes)), stored[i], j)
                yield pd.DataFrame({"node": nodes[stored], "root": nodes[labels[stored]], "links": linked @ copies})
                others = np.setdiff1d(np.flatnonzero(labels != np.arange(len(nodes))), stored)
                yield pd.DataFrame({"node": nodes[others], "root": nodes[labels[others]], "links": 0})

    found = cells.sortWithinPartitions("place", "cell").select("place", "cell", "block", "node", "stored", "vector", "copies")
    found = found.mapInPandas(compare, "node long, root long, links long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = distinct.select("node", "copies", "first").join(groups, "node", "left").join(links, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = rows.select("vec_id", "node").join(named, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
