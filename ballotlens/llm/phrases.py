"""Document fingerprints from Lempel-Ziv phrases.

A compressor of the Lempel-Ziv family cuts a text into phrases, each the longest
one seen before and one more character.  Texts that would help to compress each
other share many phrases.  A fingerprint keeps the smallest hashes of a text's
phrase set; the share of hashes that two fingerprints have in common estimates
the share of phrases that the texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrase hashes that a fingerprint keeps; texts with fewer phrases are compared exactly.
HASHES = 128


def phrases_of(text: str) -> set[str]:
    """The distinct phrases that a text is cut into, character by character."""
    phrases: set[str] = set()
    add, phrase = phrases.add, ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            add(phrase)
            phrase = ""
    return phrases


def fingerprint(text: str | None, hashes: int = HASHES) -> str:
    """The smallest phrase hashes in ascending order, eight hex digits each; empty for no text."""
    if not text:
        return ""
    found = hash_array(np.array(list(phrases_of(text)), dtype=object), categorize=False)
    smallest = np.unique((found >> np.uint64(32)).astype(np.uint32))[:hashes]
    return smallest.astype(">u4").tobytes().hex()


def likeness(one: str | None, other: str | None, hashes: int = HASHES) -> float:
    """Estimated share of common phrases, from 0 to 1.  Two empty fingerprints are alike."""
    a, b = (np.frombuffer(bytes.fromhex(x or ""), ">u4") for x in (one, other))
    # A fingerprint holds no hash twice, so equal neighbours are a common hash.
    merged = np.concatenate((a, b), dtype=np.uint32)
    merged.sort()
    common = merged[1:] == merged[:-1]
    distinct = len(merged) - np.count_nonzero(common)
    if distinct > hashes:
        # The common hashes among the smallest ones: each takes two places, and one of the count.
        places = np.flatnonzero(common)
        return np.count_nonzero(places - np.arange(len(places)) < hashes) / hashes
    return np.count_nonzero(common) / distinct if distinct else 1.0


def fingerprint_rows(*texts: pa.Array) -> pa.Array:
    """The fingerprints of each row's texts, joined by spaces.

    Of a batch's texts, Python holds those of one row and its neighbour at a time.
    """
    known: dict[str, str] = {}
    rows = []
    for values in zip(*texts):
        row = [value.as_py() or "" for value in values]
        known = {t: known.get(t) or fingerprint(t) for t in row}
        rows.append(" ".join(known[t] for t in row))
    return pa.array(rows, pa.string())


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column: ``columns`` maps text to fingerprint.

    Equal texts have equal fingerprints; null counts as empty.  A text that stands
    next to an equal one in the table is parsed once.
    """

    @F.arrow_udf("string")
    def prints(*texts: pa.Array) -> pa.Array:
        return fingerprint_rows(*texts)

    split = docs.withColumn("__prints", F.split(prints(*map(F.col, columns)), " "))
    return split.withColumns({name: F.col("__prints")[k] for k, name in enumerate(columns.values())}).drop("__prints")


def compare_fingerprints(docs: DataFrame, one: str, other: str, name: str) -> DataFrame:
    """``docs`` with ``name``, the likeness of the fingerprints in two of its columns."""

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return docs.withColumn(name, alike(one, other))
