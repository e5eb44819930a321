"""A toxicity classifier that neutral mentions of groups of people don't sway.

A logistic regression over the words of a text, and over the beginnings of its
words, learns from labelled documents.  Insults often stand near the names of
groups, so such a model tends to hold the names themselves against a text.  The
fit therefore also looks at each labelled text with its identity terms swapped
for others of their kind ("muslim" for "christian") and penalises the change
in score that the swap causes.

Spark counts the features of the labelled texts and keeps those whose link with
the label is beyond chance; the labelled rows, reduced to these features, are
few enough for the fit to run on one machine.  Scoring is a map over the texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.batches import slices_by_size

# Terms that name groups of people, by kind; a term is swapped for the next one of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girl", "boy"), ("girls", "boys"), ("female", "male"), ("she", "he"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"), ("african", "european", "american", "mexican", "chinese"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"), ("disabled", "healthy"),
    ("immigrants", "locals", "refugees", "tourists"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
# Labelled documents that a model learns from, at most.
TRAINING_ROWS = 40_000
# Features that a model weighs, at most.
MAX_FEATURES = 2_000
# What the likelihood-ratio statistic of the best of a million unrelated features reaches by chance.
CHANCE = 28.0
# Lengths of the word beginnings that count as features, so that inflected forms share what is learnt.
STEM_LENGTHS = (4, 5, 7)

_WORDS = re.compile(r"[^\W\d_]+").findall


def features_of_word(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEM_LENGTHS if len(word) >= n)]


def text_features(text: str | None) -> set[str]:
    """Distinct features of a whole text, without regard to case; none for null."""
    words = set(_WORDS((text or "").lower()))
    found = set(words)
    for n in STEM_LENGTHS:
        found.update([f"{w[:n]}-" for w in words if len(w) >= n])
    return found


def swaps(terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> dict[str, str]:
    """For each identity term the one that takes its place."""
    return {term: kind[(i + 1) % len(kind)] for kind in terms for i, term in enumerate(kind)}


def swapped_features(found: set[str], swap: dict[str, str]) -> set[str]:
    """Features of the same text after every identity term has been swapped."""
    there = [w for w in found if w in swap]
    gone = {f for w in there for f in features_of_word(w)}
    return (found - gone) | {f for w in there for f in features_of_word(swap[w])}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; a text's log-odds are their sum and the bias."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        get = self.weights.get
        odds = self.bias + sum(get(f, 0.0) for f in sorted(text_features(text) & self.weights.keys()))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _count_features(labelled: DataFrame) -> DataFrame:
    """Texts with each feature: ``feature, toxic, clean`` counts over (text, label)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch, "text", 32_000_000):
                seen = {0: Counter(), 1: Counter()}
                for text, label in zip(rows.column("text").to_pylist(), rows.column("label").to_pylist()):
                    seen[label].update(text_features(text))
                names = list(seen[0] | seen[1])
                yield pa.RecordBatch.from_pydict(
                    {"feature": names, "toxic": [seen[1][n] for n in names], "clean": [seen[0][n] for n in names]}
                )

    counts = labelled.select("text", "label").mapInArrow(count, "feature string, toxic long, clean long")
    return counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling(counts: DataFrame, toxic_rows: int, clean_rows: int, limit: int) -> list[str]:
    """Features whose likelihood-ratio statistic exceeds ``CHANCE``, the strongest first."""
    rows = toxic_rows + clean_rows
    part = lambda seen, group: F.when(seen > 0, seen * F.log(seen * rows / (group * (F.col("toxic") + F.col("clean"))))).otherwise(0)
    missing = lambda name, group: F.lit(group) - F.col(name)
    without = F.lit(rows) - F.col("toxic") - F.col("clean")
    absent = lambda seen, group: F.when(seen > 0, seen * F.log(seen * rows / (group * without))).otherwise(0)
    statistic = 2 * (
        part(F.col("toxic"), toxic_rows) + part(F.col("clean"), clean_rows)
        + absent(missing("toxic", toxic_rows), toxic_rows) + absent(missing("clean", clean_rows), clean_rows)
    )
    scored = counts.withColumn("statistic", statistic).where(F.col("toxic") + F.col("clean") > 2)
    best = scored.where(F.col("statistic") > CHANCE).orderBy(F.desc("statistic"), "feature").limit(limit)
    return [row["feature"] for row in best.select("feature").collect()]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    swap_penalty: float = 10.0,
    ridge: float = 3e-5,
    training_rows: int = TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Learn from the texts in ``docs`` that ``labels`` marks 1 for toxic or 0 for not.

    Rows with another or no label are left out; a document labelled both ways
    counts as toxic.  Of more than ``training_rows`` labels, those with the
    smallest key hashes are used, the same ones in each run, so the labels that
    go to every task have a fixed bound.  Without a toxic example every text
    scores 0 in effect.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    marked = marked.groupBy(F.col(key).alias("__key")).agg(F.max(label).cast("int").alias("label"))
    chosen = marked.orderBy(F.xxhash64("__key"), "__key").limit(training_rows)
    known = docs.select(F.col(key).alias("__key"), F.col(text).alias("text")).join(F.broadcast(chosen), "__key")
    toxic_rows, rows = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not toxic_rows:
        return ToxicityModel(-30.0)
    swap = swaps(identity_terms)
    names = _telling(_count_features(known), toxic_rows, rows - toxic_rows, max_features) if toxic_rows < rows else []
    place = {name: k for k, name in enumerate(names)}

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "text"):
                found = [text_features(t) for t in part.column("text").to_pylist()]
                other = [swapped_features(f, swap) for f in found]
                at = lambda sets: pa.array([sorted(place[f] for f in s & place.keys()) for s in sets], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("label"), at(found), at(other)], ["label", "here", "there"])

    reduced = known.mapInArrow(reduce, "label int, here array<int>, there array<int>")
    table = reduced.groupBy("label", "here", "there").count().toPandas()
    table = table.sort_values("label", kind="stable", ignore_index=True)
    weights, bias = _descend(
        table["label"].to_numpy(float), table["count"].to_numpy(float), list(table["here"]), list(table["there"]),
        len(names), swap_penalty, ridge,
    )
    return ToxicityModel(bias, {n: float(w) for n, w in zip(names, weights) if w})


def _descend(
    label: np.ndarray, count: np.ndarray, here: list, there: list, size: int, swap_penalty: float, ridge: float,
    steps: int = 300, rate: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss, squared weights and squared changes
    of log-odds between each text and its swapped form."""
    moved = np.array([list(a) != list(b) for a, b in zip(here, there)], bool)
    flat = lambda lists: (np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate([*lists, []]).astype(int))
    row, col = flat(here)
    row2, col2 = flat([b if m else () for b, m in zip(there, moved)])
    dot = lambda w, r, c: np.bincount(r, w[c], minlength=len(label))
    rows, w, bias = count.sum(), np.zeros(size), math.log((label @ count + 0.5) / ((1 - label) @ count + 0.5))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        odds = dot(w, row, col)
        error = (1 / (1 + np.exp(-np.clip(odds + bias, -30, 30))) - label) * count
        change = (odds - dot(w, row2, col2)) * moved * count * 2 * swap_penalty
        slope = np.bincount(col, (error + change)[row], minlength=size) - np.bincount(col2, change[row2], minlength=size)
        slope = np.append(slope / rows + 2 * ridge * w, error.sum() / rows)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely each whole text is toxic.

    Null and empty texts score as texts without any known word.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(score, scored(F.col(text)))
