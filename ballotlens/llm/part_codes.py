"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt by Lloyd's rounds over two trees.  Each block of vectors
keeps, for every part position, a tree over its parts whose nodes know their
bounds and the sum of what they hold; the codebook's entries form another tree.
Both are walked down together.  Bounds on the distance between two nodes rule
out entries for whole nodes of parts; a node left with a single entry is assigned
at once, by its stored sum.  Only leaves that stay uncertain are compared entry
by entry, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.grid import as_matrix, floor_means, on_grid
from ballotlens.sources.workspace import checkpoint_root

# Vectors that share a tree at most, and parts that its leaves hold at least.
BLOCK = 8_192
LEAF = 16


@dataclass(frozen=True)
class Tree:
    """Points in an order in which every node of a balanced tree is a range.

    Nodes are numbered level by level from the root; ``levels`` has the starts of each level's
    ranges and their end.
    """

    points: np.ndarray
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    levels: list[np.ndarray]

    @staticmethod
    def cuts(count: int, leaf: int) -> list[np.ndarray]:
        """Ranges of each level for ``count`` points: 1, 2, 4, ... ranges of ``leaf`` points at least."""
        nodes = [1]
        while count >= 2 * nodes[-1] * leaf:
            nodes.append(2 * nodes[-1])
        if leaf == 1 and nodes[-1] != count:
            nodes.append(count)
        return [np.arange(n + 1) * count // n for n in nodes]

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> Tree:
        """Split each node at the middle of its widest dimension."""
        levels, order = cls.cuts(len(points), leaf), np.arange(len(points))
        low, high, sums = [], [], []
        for cuts in levels:
            held, starts = points[order], cuts[:-1]
            widest = (np.maximum.reduceat(held, starts) - np.minimum.reduceat(held, starts)).argmax(axis=1)
            node = np.repeat(np.arange(len(starts)), np.diff(cuts))
            order = order[np.lexsort((held[np.arange(len(held)), widest[node]], node))]
            low.append(np.minimum.reduceat(held, starts))
            high.append(np.maximum.reduceat(held, starts))
            sums.append(np.add.reduceat(held, starts))
        return cls(points[order], order, *map(np.concatenate, (low, high, sums)), levels)

    def pack(self) -> dict[str, bytes]:
        """The arrays as bytes, for a table's row."""
        small = {name: getattr(self, name).astype(np.int32).tobytes() for name in ("points", "order", "low", "high")}
        return small | {"sums": self.sums.tobytes()}

    @classmethod
    def unpack(cls, row: dict[str, bytes], width: int, leaf: int) -> Tree:
        number = lambda name, kind=np.int32: np.frombuffer(row[name], kind).astype(np.int64)
        order = number("order")
        vectors = [number(name).reshape(-1, width) for name in ("points", "low", "high")]
        return cls(vectors[0], order, *vectors[1:], number("sums", np.int64).reshape(-1, width), cls.cuts(len(order), leaf))

    def level(self, depth: int) -> slice:
        """Numbers of the nodes at ``depth``."""
        before = sum(len(cuts) - 1 for cuts in self.levels[:depth])
        return slice(before, before + len(self.levels[depth]) - 1)

    def parents(self, depth: int) -> np.ndarray:
        """For each node at ``depth``, its parent's place in the level above."""
        return np.searchsorted(self.levels[depth - 1], self.levels[depth][:-1], "right") - 1


def assign(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every part, in the tree's order; ties go to the entry that came first.

    Also returns how many parts each entry has won, and the sum of these parts.
    """
    count = len(entries.order)
    codes = np.zeros(len(parts.order), np.int64)
    members, sums = np.zeros(count, np.int64), np.zeros((count, parts.points.shape[1]), np.int64)
    nodes, possible = np.zeros(1, np.int64), np.ones((1, 1), bool)
    depth = other = 0
    while True:
        own, theirs = parts.level(depth), entries.level(other)
        low, high = parts.low[own][nodes][:, None], parts.high[own][nodes][:, None]
        entry_low, entry_high = entries.low[theirs][None], entries.high[theirs][None]
        least = (np.maximum(np.maximum(entry_low - high, low - entry_high), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(entry_high - low, high - entry_low) ** 2).sum(axis=2)
        bound = np.where(possible, greatest, np.iinfo(np.int64).max).min(axis=1, keepdims=True)
        possible &= least <= bound
        if other == len(entries.levels) - 1:
            single = possible.sum(axis=1) == 1
            winner = entries.order[possible[single].argmax(axis=1)]
            starts, ends = parts.levels[depth][nodes[single]], parts.levels[depth][nodes[single] + 1]
            np.add.at(members, winner, ends - starts)
            np.add.at(sums, winner, parts.sums[own][nodes[single]])
            for start, end, entry in zip(starts, ends, winner):
                codes[start:end] = entry
            nodes, possible = nodes[~single], possible[~single]
            if depth == len(parts.levels) - 1 or not len(nodes):
                break
        else:
            other += 1
            possible = possible[:, entries.parents(other)]
        if depth < len(parts.levels) - 1:
            depth += 1
            above = parts.parents(depth)
            place = np.full(len(parts.levels[depth - 1]), -1)
            place[nodes] = np.arange(len(nodes))
            below = np.flatnonzero(place[above] >= 0)
            nodes, possible = below, possible[place[above[below]]]
    starts, ends = parts.levels[depth][nodes], parts.levels[depth][nodes + 1]
    node = np.repeat(np.arange(len(nodes)), ends - starts)
    rows = np.arange(len(node)) + np.repeat(starts - np.append(0, np.cumsum(ends - starts))[:-1], ends - starts)
    candidate = np.zeros(possible.shape, bool)
    candidate[:, entries.order] = possible
    row, entry = np.nonzero(candidate[node])
    in_order = np.empty_like(entries.points)
    in_order[entries.order] = entries.points
    distance = np.full((len(rows), count), np.iinfo(np.int64).max)
    distance[row, entry] = ((parts.points[rows][row] - in_order[entry]) ** 2).sum(axis=1)
    codes[rows] = distance.argmin(axis=1)
    np.add.at(members, codes[rows], 1)
    np.add.at(sums, codes[rows], parts.points[rows])
    return codes, members, sums


def encode_parts(
    vectors: DataFrame, parts: int, entries: int, rounds: int, steps: int, length: int,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each of ``parts`` equal parts of the vectors, and encode all vectors by them.

    Components x become ``floor(steps * x)``; rows whose vector is null, hasn't ``length``
    components or holds null or non-finite ones are left out.  Codebooks start as the
    parts of the ``entries`` smallest keys (all, if there are fewer).  In each round every
    part joins its nearest entry, then entries with members move to the floor of their
    mean.  Repeated rows count as often as they occur.

    Returns ``vec_id, label, codes`` (entry numbers in part order) and ``error`` (squared
    distances summed over the parts), one row for each vector, and the codebooks.
    """
    if length % parts:
        raise ValueError("vectors can't be cut into equal parts")
    checkpoint_root(vectors.sparkSession)
    width = length // parts
    grid = on_grid(vectors, steps, length, vector, vec_id=F.col(key), label=F.col(label))
    start = grid.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    books = np.array([row["vector"] for row in start], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    key_type, label_type = (grid.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    coded = f"vec_id {key_type}, label {label_type}, codes array<int>, error long"
    if not len(start):
        return vectors.sparkSession.createDataFrame([], coded), books

    def plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                cut = as_matrix(rows.column("vector"), length).reshape(-1, parts, width)
                trees = [Tree.build(cut[:, part], LEAF).pack() for part in range(parts)]
                whole = lambda name: pa.ListArray.from_arrays([0, rows.num_rows], rows.column(name))
                packed = pa.array([trees], pa.list_(pa.struct({name: pa.binary() for name in trees[0]})))
                yield pa.RecordBatch.from_arrays([whole("vec_id"), whole("label"), packed], ["vec_id", "label", "trees"])

    tree = "struct<points:binary,order:binary,low:binary,high:binary,sums:binary>"
    blocks = grid.mapInArrow(plant, f"vec_id array<{key_type}>, label array<{label_type}>, trees array<{tree}>").checkpoint()

    def trees_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Tree]]]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                yield row, [Tree.unpack(tree, width, LEAF) for tree in row.column("trees")[0].as_py()]

    def shares(books: np.ndarray) -> Callable:
        def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entry_trees = [Tree.build(book, 1) for book in books]
            members, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for _, held in trees_of(batches):
                for part, (tree, entry_tree) in enumerate(zip(held, entry_trees)):
                    _, won, total = assign(tree, entry_tree)
                    members[part] += won
                    totals[part] += total
            part, entry = np.nonzero(members)
            columns = [part, entry, members[part, entry], list(totals[part, entry])]
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["part", "entry", "members", "sums"])

        return sums

    for _ in range(rounds):
        found = blocks.select("trees").mapInArrow(shares(books), "part int, entry int, members long, sums array<long>")
        books = floor_means(found, ["part", "entry"], books)

    def last(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_trees = [Tree.build(book, 1) for book in books]
        for row, held in trees_of(batches):
            codes = np.zeros((len(held[0].order), parts), np.int32)
            error = np.zeros(len(codes), np.int64)
            for part, (tree, entry_tree) in enumerate(zip(held, entry_trees)):
                code, _, _ = assign(tree, entry_tree)
                codes[tree.order, part] = code
                error[tree.order] += ((tree.points - books[part][code]) ** 2).sum(axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays(
                [row.column("vec_id").flatten(), row.column("label").flatten(), lists, pa.array(error)], ["vec_id", "label", "codes", "error"]
            )

    return blocks.mapInArrow(last, coded), books
