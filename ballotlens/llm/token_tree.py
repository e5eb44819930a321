"""Token counts that follow edits without counting whole documents again.

A document is cut into leaves where the split pattern always starts a new
pre-token: before a single space between two letters.  Leaves therefore count
their tokens independently.  A segment tree over the leaves holds the sums of
characters and tokens of every subtree.  An edit finds the leaves it touches by
descending the tree, encodes these anew together with a leaf on either side if
the edit reaches a boundary, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.bpe import SPLIT_PATTERN, read_ranks, ship

# Characters that a leaf holds at least, if the text goes on.
LEAF = 256
_CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def cut_leaves(text: str, least: int = LEAF) -> list[str]:
    """Consecutive parts of ``text`` whose token counts add up to its own."""
    leaves, start = [], 0
    while len(text) - start > least:
        cut = _CUT.search(text, start + least)
        if cut is None:
            break
        leaves.append(text[start : cut.start()])
        start = cut.start()
    leaves.append(text[start:])
    return leaves


class TokenTree:
    """Subtree sums over a document's leaves; node 1 is the root and node ``k`` has children ``2k`` and ``2k + 1``."""

    def __init__(self, text: str, count: Callable[[str], int], least: int = LEAF):
        self._count, self._least = count, least
        self.encoded = 0
        self._build([(leaf, self._tokens_of(leaf)) for leaf in cut_leaves(text, least)])

    def _tokens_of(self, leaf: str) -> int:
        self.encoded += len(leaf)
        return self._count(leaf)

    def _build(self, leaves: list[tuple[str, int]]) -> None:
        self._width = 1 << max(0, len(leaves) - 1).bit_length()
        self._leaves = [leaf for leaf, _ in leaves] + [""] * (self._width - len(leaves))
        self.characters = [0] * self._width + [len(leaf) for leaf in self._leaves]
        self.tokens = [0] * self._width + [n for _, n in leaves] + [0] * (self._width - len(leaves))
        for node in range(self._width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.characters[node] = self.characters[2 * node] + self.characters[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @classmethod
    def restore(cls, text: str, characters: list[int], tokens: list[int], count: Callable[[str], int], least: int = LEAF) -> TokenTree:
        """The tree whose leaves are known by their lengths and token counts; nothing is encoded."""
        tree = cls("", count, least)
        ends = list(accumulate(characters, initial=0))
        tree._build([(text[a:b], n) for a, b, n in zip(ends, ends[1:], tokens)])
        return tree

    def leaves(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of each leaf that holds text, in order."""
        held = [k for k in range(self._width, 2 * self._width) if self.characters[k]]
        return [self.characters[k] for k in held], [self.tokens[k] for k in held]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where the leaf starts."""
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if position >= start + self.characters[node] and self.characters[node + 1]:
                start += self.characters[node]
                node += 1
        return node - self._width, start

    def edit(self, position: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``position`` on by ``inserted``.

        A position or length beyond the end of the text is cut back to it.
        """
        size = self.characters[1]
        position = min(max(position, 0), size)
        removed = min(max(removed, 0), size - position)
        # A cut depends on the letter before it and on the space and letter after it.
        first, start = self._find(max(0, position - 2))
        last, _ = self._find(min(size, position + removed + 1))
        old = "".join(self._leaves[first : last + 1])
        at = position - start
        new = old[:at] + inserted + old[at + removed :]
        leaves = [(leaf, self._tokens_of(leaf)) for leaf in cut_leaves(new, self._least)]
        if len(leaves) > last + 1 - first:
            kept = list(zip(self._leaves, self.tokens[self._width :]))
            self._build([x for x in kept[:first] if x[0]] + leaves + [x for x in kept[last + 1 :] if x[0]])
            return
        leaves += [("", 0)] * (last + 1 - first - len(leaves))
        for k, (leaf, tokens) in enumerate(leaves, first):
            self._leaves[k] = leaf
            self.characters[self._width + k], self.tokens[self._width + k] = len(leaf), tokens
        low, high = (self._width + first) // 2, (self._width + last) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


@lru_cache(maxsize=2)
def _counter(name: str, pattern: str) -> Callable[[str], int]:
    ranks = {token: rank for rank, token in enumerate(read_ranks(SparkFiles.get(name)))}
    encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def build_trees(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``n_tokens`` and the leaves of its token tree, ``leaf_characters`` and ``leaf_tokens``.

    A null text counts as empty.
    """
    name = ship(docs, rank_file)

    @F.arrow_udf("n_tokens long, leaf_characters array<int>, leaf_tokens array<int>")
    def built(texts: pa.Array) -> pa.Array:
        rows = []
        for held in texts:
            tree = TokenTree(held.as_py() or "", _counter(name, pattern))
            rows.append((tree.n_tokens, *tree.leaves()))
        return _struct(rows, ["n_tokens", "leaf_characters", "leaf_tokens"])

    return docs.withColumn("__tree", built(text)).select("*", "__tree.*").drop("__tree")


def apply_edits(trees: DataFrame, rank_file: str, edits: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Apply edits to documents with trees and bring their counts up to date.

    ``edits`` names an array of ``position, removed, inserted``, applied in order; null
    stands for no edit, and so does a null field.  Replaces the text and the columns of
    ``build_trees`` and adds ``encoded_characters``: how much text had to be encoded.
    """
    name = ship(trees, rank_file)
    made = ["n_tokens", "leaf_characters", "leaf_tokens", "encoded_characters", text]

    @F.arrow_udf(f"n_tokens long, leaf_characters array<int>, leaf_tokens array<int>, encoded_characters long, `{text}` string")
    def edited(texts: pa.Array, characters: pa.Array, tokens: pa.Array, changes: pa.Array) -> pa.Array:
        rows = []
        for held, sizes, counts, steps in zip(texts, characters, tokens, changes):
            tree = TokenTree.restore(held.as_py() or "", sizes.as_py(), counts.as_py(), _counter(name, pattern))
            for step in steps.as_py() or ():
                tree.edit(step["position"] or 0, step["removed"] or 0, step["inserted"] or "")
            rows.append((tree.n_tokens, *tree.leaves(), tree.encoded, tree.text))
        return _struct(rows, made)

    kept = [c for c in trees.columns if c not in made]
    return trees.withColumn("__tree", edited(text, "leaf_characters", "leaf_tokens", edits)).select(*kept, "__tree.*")


def _struct(rows: list[tuple], names: list[str]) -> pa.Array:
    kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.string()]
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in zip(range(len(names)), kinds)]
    return pa.StructArray.from_arrays(columns, names)
