"""Removing passages that earlier documents hold already.

Every window of consecutive words gets a Rabin-Karp hash.  Tasks first settle
windows that repeat among the texts they hold and send each other one once, to
the bucket that its hash belongs to.  A bucket sees all documents a window
occurs in and marks it for all but the one with the smallest id.  Marks travel to
their documents, where overlapping windows merge into the longest intervals
of words to remove.

A window that very many documents share reaches its bucket once for each piece
of text, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.batches import slices_by_size
from ballotlens.sources.workspace import checkpoint_root

# Bytes of text whose windows share a bucket, and whose documents are cut in one step.
BUCKET_BYTES = 8_000_000
# Bytes of text whose words Python holds at one time; a longer text comes alone.
PIECE_BYTES = 4_000_000

_U = np.uint64
# The base of the hash, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_LONGS = pa.list_(pa.int64())
_CUT = pa.schema({
    "doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string(),
    "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
})


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (count - 1)`` modulo 2 ** 64."""
    steps = np.full(count, base, _U)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each place where so many are left.

    Sums of the words' hashes times falling powers of the base are kept for every
    place, so that a window's hash is the difference of two of them.
    """
    if len(words) < length:
        return np.zeros(0, _U)
    hashes = hash_array(np.array(words, dtype=object), categorize=False)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(hashes * _powers(INVERSE, len(words)), dtype=_U)])
    return (sums[length:] - sums[:-length]) * _powers(BASE, len(words) - length + 1)


def _mark(doc: np.ndarray, window: np.ndarray) -> np.ndarray:
    """A number that stands for a window in one document."""
    return (window ^ (doc.astype(_U) * _U(BASE))) * _U(INVERSE)


def _lists(rows: np.ndarray, count: int, values: np.ndarray) -> pa.ListArray:
    """``values``, ordered by ``rows``, as one list for each of ``count`` rows."""
    ends = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))


def _marks_by_home(doc: np.ndarray, window: np.ndarray, buckets: int) -> tuple[np.ndarray, pa.ListArray]:
    """The buckets in which the documents lie, and the marks for each."""
    home = doc % buckets
    order = np.argsort(home, kind="stable")
    homes, row = np.unique(home[order], return_inverse=True)
    return homes, _lists(row, len(homes), _mark(doc, window)[order])


def _longest_intervals(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the intervals that windows at ``starts`` cover, those that touch put together."""
    apart = np.diff(starts) > length
    return starts[np.append(True, apart)[: len(starts)]], starts[np.append(apart, True)[: len(starts)]] + length


def _texts_with_windows(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, list[list[bytes]], np.ndarray, np.ndarray]]:
    """Pieces of a batch: the places of their rows, all words of each, all window hashes, and the row of each window."""
    at = 0
    for rows in slices_by_size(batch, "text", PIECE_BYTES):
        split = [(text or "").encode().split() for text in rows.column("text").to_pylist()]
        counts = np.array([len(words) for words in split])
        flat = [word for words in split for word in words]
        hashes = window_hashes(flat, length)
        owner = np.repeat(np.arange(len(split)), counts)[: len(hashes)]
        # Windows over the end of a text belong to no document.
        inside = np.arange(len(hashes)) + length <= np.cumsum(counts)[owner]
        yield at + np.arange(rows.num_rows), split, hashes[inside], owner[inside]
        at += rows.num_rows


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove the words of each window that also starts in a document with a smaller ``doc_id``.

    A window is ``length`` consecutive words of one text; words are runs of anything
    but ASCII white space and compare exactly.  Windows are judged on the texts as they
    came, not on what is left of them.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    Returns one row for each of its rows: ``doc_id, n_words, n_removed``, ``kept``
    (the other words, joined by one space) and ``removed`` (the intervals of places
    taken out, ``start`` counted from 0 and ``end`` exclusive).  A null text has no
    words.  A row without ``doc_id`` keeps all its words and takes none from others.
    Rows that repeat a ``doc_id`` take nothing from each other.

    Windows are told apart by 64 bits; the chance that a window is taken for another one is
    the number of different windows divided by 2 ** 64.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES | 1  # odd, so that ids in steps of two use all of them

    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for places, _, window, owner in _texts_with_windows(batch, length):
                doc = ids[places][owner]
                order = np.lexsort((doc, window))
                sorted_window, sorted_doc = window[order], doc[order]
                new = np.append(True, sorted_window[1:] != sorted_window[:-1])[: len(order)]
                smallest = sorted_doc[new][np.cumsum(new) - 1]
                later = sorted_doc > smallest
                homes, marks = _marks_by_home(sorted_doc[later], sorted_window[later], buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(homes), pa.nulls(len(homes), _LONGS), pa.nulls(len(homes), _LONGS), marks],
                    ["bucket", "docs", "windows", "marks"],
                )
                first = np.sort(order[new])
                bucket = (((window[first] >> _U(32)) * _U(buckets)) >> _U(32)).astype(np.int64)
                by_bucket = np.argsort(bucket, kind="stable")
                used, row = np.unique(bucket[by_bucket], return_inverse=True)
                first = first[by_bucket]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), _lists(row, len(used), doc[first]), _lists(row, len(used), window[first]), pa.nulls(len(used), _LONGS)],
                    ["bucket", "docs", "windows", "marks"],
                )

    def settle(held: pa.Table) -> pa.Table:
        flat = lambda name: held.column(name).combine_chunks().flatten().to_numpy()
        doc, window = flat("docs"), flat("windows").view(_U)
        order = np.lexsort((doc, window))
        doc, window = doc[order], window[order]
        new = np.append(True, window[1:] != window[:-1])[: len(order)]
        later = doc > doc[new][np.cumsum(new) - 1]
        homes, marks = _marks_by_home(doc[later], window[later], buckets)
        known = held.filter(held.column("marks").is_valid()).select(["bucket", "marks"]).rename_columns(["home", "marks"])
        return pa.concat_tables([known, pa.table({"home": pa.array(homes, pa.int64()), "marks": marks}).cast(known.schema)])

    windows = rows.where("doc_id is not null").mapInArrow(
        scatter, "bucket long, docs array<long>, windows array<long>, marks array<long>"
    )
    marks = windows.groupBy("bucket").applyInArrow(settle, "home long, marks array<long>")

    def cut(texts: pa.Table, marked: pa.Table) -> pa.Table:
        known = np.unique(marked.column("marks").combine_chunks().flatten().to_numpy().view(_U))
        results = []
        for batch in texts.combine_chunks().to_batches():
            for places, split, window, owner in _texts_with_windows(batch, length):
                ids = batch.column("doc_id").take(pa.array(places))
                doc = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                repeated = np.isin(_mark(doc[owner], window), known) & ids.is_valid().to_numpy(zero_copy_only=False)[owner]
                ends = np.searchsorted(owner, np.arange(len(split) + 1))
                kept, removed, counts = [], [], []
                for words, a, b in zip(split, ends, ends[1:]):
                    firsts, lasts = _longest_intervals(np.flatnonzero(repeated[a:b]), length)
                    gaps = zip(np.append(0, lasts), np.append(firsts, len(words)))
                    kept.append(b" ".join(word for start, end in gaps for word in words[start:end]))
                    removed.append([{"start": start, "end": end} for start, end in zip(firsts.tolist(), lasts.tolist())])
                    counts.append(int((lasts - firsts).sum()))
                kept = pa.array(kept, pa.binary()).cast(pa.string())
                results.append(pa.table([ids, list(map(len, split)), counts, kept, removed], schema=_CUT))
        return pa.concat_tables([_CUT.empty_table(), *results])

    # Rows without an id get no marks, so they may lie anywhere.
    home = F.coalesce(F.pmod("doc_id", F.lit(buckets)), F.pmod(F.xxhash64("text"), F.lit(buckets))).alias("home")
    return rows.select(home, "doc_id", "text").groupBy("home").cogroup(marks.groupBy("home")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string, removed array<struct<start:long,end:long>>"
    )

