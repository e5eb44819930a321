"""Clusters and codes of embeddings against plain Python, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotlens.llm.centroids import cluster_vectors
from ballotlens.llm.part_codes import Tree, assign, encode_parts
from ballotlens.llm.queries import clustered_embeddings, coded_embeddings

VECTORS = "vec_id long, label string, embedding array<float>, cells string, vector string, `at` int"


def made_up(count: int, length: int, seed: int) -> list[tuple]:
    """Vectors with ties, copies and every kind of incomplete vector; the last columns have names the operators use."""
    draw = random.Random(seed)
    rows = []
    for k in range(count):
        components = [draw.choice([-1.0, -0.3, 0.0, 0.25, draw.gauss(0, 1)]) for _ in range(length)]
        if rows and draw.random() < 0.2:
            components = list(rows[-1][2] or components)
        if draw.random() < 0.2:
            components = draw.choice([None, [], components[1:], [None, *components[1:]], [math.nan, *components[1:]], [math.inf, *components[1:]]])
        rows.append((draw.randrange(10**6) * 1000 + k, draw.choice(["a", "b", None]), components, "x", "y", 1))
    return rows


def complete(rows: list[tuple], length: int, steps: int) -> dict[int, tuple[str, list[int]]]:
    """Label and whole-number vector of the rows that count."""
    sound = lambda v: v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)
    return {key: (label, [math.floor(steps * float(np.float32(x))) for x in v]) for key, label, v, *_ in rows if sound(v)}


def squared(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def lloyd(points: dict[int, list[int]], books: list[list[int]], rounds: int) -> tuple[dict[int, int], list[list[int]]]:
    """Plain rounds of assignment and floor means, and one last assignment."""
    for number in range(rounds + 1):
        nearest = {key: min(range(len(books)), key=lambda k: (squared(p, books[k]), k)) for key, p in points.items()}
        if number < rounds:
            for k in range(len(books)):
                members = [points[key] for key, own in nearest.items() if own == k]
                if members:
                    books[k] = [sum(column) // len(members) for column in zip(*members)]
    return nearest, books


def digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def stored(spark, rows, folder) -> str:
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("count", [0, 9, 260])
def test_clusters_equal_plain_rounds(spark, tmp_path, count):
    rows = made_up(count, 64, seed=count)
    points = {key: vector for key, (_, vector) in complete(rows, 64, 256).items()}
    order = sorted(points, key=lambda key: hashlib.sha256(f"2:{key}".encode()).hexdigest())
    nearest, centroids = lloyd(points, [points[key] for key in order[:40]], 5)
    away = {key: squared(points[key], centroids[k]) for key, k in nearest.items()}
    within = lambda k: sum(away[key] for key, own in nearest.items() if own == k)
    expected = {(key, k, away[key], within(k), sum(away.values()), digest(centroids[k])) for key, k in nearest.items()}
    found = clustered_embeddings(spark, stored(spark, rows, tmp_path)).collect()
    assert len(found) == len(points) and {tuple(row) for row in found} == expected


@pytest.mark.parametrize("count", [0, 9, 260])
def test_codes_equal_plain_rounds(spark, tmp_path, count):
    rows = made_up(count, 64, seed=count + 1)
    kept = complete(rows, 64, 4096)
    codes, errors, books = {key: [] for key in kept}, dict.fromkeys(kept, 0), []
    for part in range(8):
        points = {key: vector[8 * part : 8 * part + 8] for key, (_, vector) in kept.items()}
        nearest, book = lloyd(points, [points[key] for key in sorted(points)[:16]], 6)
        books += [x for entry in book for x in entry]
        for key, entry in nearest.items():
            codes[key].append(f"{entry:02x}")
            errors[key] += squared(points[key], book[entry])
    of_label = lambda label: sum(errors[key] for key, (own, _) in kept.items() if own == label)
    expected = {(key, "".join(codes[key]), errors[key], of_label(kept[key][0]), digest(books)) for key in kept}
    found = coded_embeddings(spark, stored(spark, rows, tmp_path)).collect()
    assert len(found) == len(kept) and {tuple(row) for row in found} == expected


def test_trees_assign_whole_nodes_and_keep_ties():
    draw = np.random.default_rng(4)
    middles = draw.integers(-900, 900, (7, 3))
    points = np.concatenate([middles[draw.integers(0, 7, 3_000)] + draw.integers(-9, 9, (3_000, 3)), draw.integers(-900, 900, (500, 3))])
    entries = np.concatenate([middles, middles[:2]])  # the repeated ones never win
    tree = Tree.build(points, 16)
    codes, members, sums = assign(Tree.unpack(tree.pack(), 3, 16), Tree.build(entries, 1))
    nearest = ((tree.points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (codes == nearest).all() and (tree.points == points[tree.order]).all()
    assert (members == np.bincount(nearest, minlength=9)).all()
    assert all((sums[k] == tree.points[nearest == k].sum(axis=0)).all() for k in range(9))


def test_components_beyond_the_grid_stop_the_job(spark):
    rows = spark.createDataFrame([(1, "a", [1e30, 0.0])], "vec_id long, label string, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(rows, clusters=2, rounds=1, steps=256, length=2, first=F.col("vec_id"))
    with pytest.raises(ValueError):
        encode_parts(rows, parts=3, entries=2, rounds=1, steps=256, length=2)
