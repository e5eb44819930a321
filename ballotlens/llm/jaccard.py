"""Documents whose word shingles overlap: an exact Jaccard join by partition and pigeonhole.

Two sets of sizes r and s with a similarity of at least t differ in at most
``(1 - t) / (1 + t) * (r + s)`` shingles.  Sets are dealt into bands by size.
Within a pair of neighbouring bands, all shingles are hashed into more segments
than two similar sets can spoil, so two similar sets agree on some segment.  A
segment may also be indexed with its one-deletion neighbourhood (the segment
without each of its shingles in turn).  It then stands for two segments, because
it still finds its match after one difference.  How many segments are treated so
is decided for each band by cost: more rows to index against fewer chance matches.

Sets that share a segment are compared by parity sketches, which bound their
difference from below and so never part similar sets.  What remains falls into
small groups, inside which the shingles themselves are compared.  Sets that are
equal count as one all the way; copies join at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.batches import slices_by_size
from ballotlens.llm.components import connected_components, in_cells, merge
from ballotlens.operators.sizing import broadcast_if_small, join_in_parts
from ballotlens.sources.workspace import work_folder

# Rows of two numbers that may be sent to every task (about 50 MB).
SMALL_TABLE = 3_000_000
# Sets that are compared with each other in one step.
BLOCK = 2_000
# What the sets compared by their shingles in one step may weigh together, and what a set weighs at least.
CELL_WEIGHT, LEAST_WEIGHT = 2_000_000, 1_000
# Sets that all others of a large component are compared with first.
REPRESENTATIVES = 4
# Cost of comparing two sketches, where indexing one row costs 1.
COMPARISON_COST = 0.01
# Band numbers take the last byte of a segment's hash.
BAND_BITS = 8

_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all texts, and the text that each belongs to.

    Letters A to Z are lower-cased and words are runs of anything but ASCII white
    space.  A text of fewer than ``words`` words has its whole sequence as its one
    shingle; without words it has none.
    """
    split = [(t or "").encode().lower().split() for t in texts]
    counts = np.array([len(s) for s in split], dtype=np.int64)
    flat = [w for s in split for w in s]
    if not flat:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    hashes = hash_array(np.array(flat, dtype=object), categorize=False)
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - (np.arange(len(flat)) - start)
    value = np.zeros(len(flat), _U)
    padded = np.concatenate([hashes, np.zeros(words, _U)])
    for k in range(words):
        value = value * _U(0x9E3779B97F4A7C15) + np.where(left > k, padded[k : k + len(flat)], _U(k + 1))
    firsts = (left >= words) | (np.arange(len(flat)) == start)
    value, owner = _mix(value[firsts]), owner[firsts]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(ends, ends[1:]):
        value[a:b].sort()
    new = np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))
    return value[new], owner[new]


@dataclass(frozen=True)
class Bands:
    """Size bands for one threshold, and how each pair of neighbouring bands is indexed.

    Pair of bands ``b`` covers sets of band ``b`` and those of band ``b + 1``.  It has
    ``segments[b]`` segments, the first ``doubled[b]`` of them with deletions.
    """

    lows: np.ndarray
    segments: np.ndarray
    doubled: np.ndarray

    @classmethod
    def plan(cls, percent: int, documents: int, longest: int) -> Bands:
        """Bands for similarities of at least ``percent`` / 100 among sets of up to ``longest`` shingles."""
        lows = [1]
        while lows[-1] <= longest:
            lows.append(lows[-1] * 100 // percent + 1)
        lows.append(lows[-1] * 100 // percent + 1)
        if len(lows) > 1 << BAND_BITS:
            raise ValueError("similarity is too close to 1 for sets of this size")
        per_band = documents / max(1.0, np.log(1000) / np.log(100 / percent))
        segments, doubled = [], []
        for low, high in zip(lows, lows[1:]):
            small = high - 1
            differ = (100 - percent) * (small + small * 100 // percent) // (100 + percent)
            twice = np.arange((differ + 1) // 2 + 1)
            count = differ + 1 - twice
            tokens = low / count
            chance = np.exp(-2 * tokens) * (count - twice) + np.exp(-2 * tokens) * 4 * tokens**2 * twice
            cost = count + twice * tokens + COMPARISON_COST * per_band * chance
            best = int(np.argmin(cost))
            segments.append(int(count[best]))
            doubled.append(int(twice[best]))
        return cls(np.array(lows), np.array(segments), np.array(doubled))

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of the segments of one set, for both pairs of bands that it belongs to."""
        band = int(np.searchsorted(self.lows, len(shingles), "right")) - 1
        return np.concatenate([self._of_pair(shingles, b) for b in ((band - 1, band) if band else (band,))])

    def _of_pair(self, shingles: np.ndarray, pair: int) -> np.ndarray:
        count, twice = int(self.segments[pair]), int(self.doubled[pair])
        segment = (((_mix(shingles + _U(pair + 1)) >> _U(32)) * _U(count)) >> _U(32)).astype(np.int64)
        part = _mix(shingles ^ _U(0x5851F42D4C957F2D))
        # Sums of 32-bit halves stay exact in floating point.
        low = np.bincount(segment, part & _U(0xFFFFFFFF), count).astype(_U)
        high = np.bincount(segment, part >> _U(32), count).astype(_U)
        total = low + (high << _U(32))
        place = np.arange(count, dtype=np.int64)
        if twice:
            deleted = segment < twice
            total = np.concatenate([total, total[segment[deleted]] - part[deleted]])
            place = np.concatenate([place, segment[deleted]])
        hashed = _mix(total + _mix(place.astype(_U) + _U(pair << 40)))
        return (hashed << _U(BAND_BITS)) | _U(pair)


def set_key(shingles: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(_mix(np.sum(_mix(shingles + _U(1)), keepdims=True, dtype=_U) + _U(len(shingles))).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each cell of a hash table: whether it holds an odd number of shingles.

    There are about as many bits as shingles, 64 or a power of 2 above.
    """
    bits = 64
    while bits < len(shingles):
        bits *= 2
    odd = np.bincount((shingles >> _U(7)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _sketch_table(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, the longer ones folded to the length of the shortest."""
    width = min(map(len, sketches)) // 8
    fold = lambda s: np.bitwise_xor.reduce(np.frombuffer(s, _U).reshape(-1, width), axis=0)
    return np.stack([fold(s) for s in sketches])


def _groups_by_sketch(table: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between sets that share a segment and may be similar by size and sketch.

    ``table`` holds whole buckets in order.  Each set is linked to the first of its group.
    """
    keys, node = np.unique(table["key"].to_numpy(), return_inverse=True)
    labels = np.arange(len(keys))
    words = np.array([len(s) // 8 for s in table["sketch"]])
    bucket = table["bucket"].to_numpy()
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    narrow = np.repeat(np.minimum.reduceat(words, first), np.diff(np.append(first, len(bucket))))
    for width in np.unique(narrow):
        rows = np.flatnonzero(narrow == width)
        sketch = _sketch_table([*table["sketch"].iloc[rows], bytes(int(width) * 8)])[:-1]
        size, own, of = table["size"].to_numpy()[rows], bucket[rows], node[rows]
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        place = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(own))))
        at, step = np.arange(len(rows)), 1
        while True:
            at = at[at + step < len(rows)]
            at = at[own[at] == own[at + step]]
            if not len(at):
                break
            new = at[labels[of[at]] != labels[of[at + step]]]
            a, b = size[new], size[new + step]
            new = new[100 * np.minimum(a, b) >= percent * np.maximum(a, b)]
            a, b = size[new], size[new + step]
            differ = np.bitwise_count(sketch[new] ^ sketch[new + step]).sum(axis=1, dtype=np.int64)
            close = new[differ * (100 + percent) <= (100 - percent) * (a + b)]
            labels = merge(labels, of[close], of[close + step])
            # Buckets that have become one group are done.
            group = labels[of]
            at = at[(np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts))[place[at]]]
            step += 1
    linked = np.flatnonzero(labels != np.arange(len(keys)))
    return pd.DataFrame({"a": keys[linked], "b": keys[labels[linked]]})


def _links_by_shingles(sizes: np.ndarray, sets: list[np.ndarray], asked: np.ndarray, percent: int) -> np.ndarray:
    """For each set the place of the first set of its group, by exact comparison of the ``asked`` ones with all."""
    labels = np.arange(len(sets))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(labels, sizes)
    shared = count[column] > 1
    places = np.cumsum(count > 1) - 1
    row, column = row[shared], places[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(asked), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[row[a:b], column[a:b] - start] = 1
        common += present[asked] @ present.T
    inter = common.astype(np.int64)
    similar = 100 * inter >= percent * (sizes[asked][:, None] + sizes[None, :] - inter)
    one, other = np.nonzero(similar)
    return merge(labels, asked[one], other)


def whole_runs(batches: Iterable[pd.DataFrame], keys: list[str], least: int = 20_000) -> Iterator[pd.DataFrame]:
    """Sorted rows regrouped so that rows with equal ``keys`` come together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= least:
            rows = pd.concat(held, ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = len(rows) - int(np.argmin(last[::-1])) if not last.all() else 0
            if cut:
                yield rows.iloc[:cut].reset_index(drop=True)
            held = [rows.iloc[cut:]]
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def _index(docs: DataFrame, words: int, bands: Bands) -> DataFrame:
    """``doc_id, key, size, sketch, segments`` of each row: the set's identity and its index entries."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # sets whose entries this task has already given
        for batch in batches:
            for rows in slices_by_size(batch, "text"):
                shingles, owner = shingle_sets(rows.column("text").to_pylist(), words)
                ends = np.searchsorted(owner, np.arange(rows.num_rows + 1))
                keys, sketches, segments = [], [], []
                for start, end in zip(ends, ends[1:]):
                    own = shingles[start:end]
                    key = set_key(own)
                    fresh = len(own) and key not in done
                    done.add(key)
                    keys.append(key if len(own) else None)
                    sketches.append(parity_sketch(own) if fresh else None)
                    segments.append(bands.signatures(own).view(np.int64) if fresh else None)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(keys, pa.int64()), pa.array(np.diff(ends), pa.int64()),
                     pa.array(sketches, pa.binary()), pa.array(segments, pa.list_(pa.int64()))],
                    ["doc_id", "key", "size", "sketch", "segments"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index, "doc_id long, key long, size long, sketch binary, segments array<long>"
    )


def _shingles_of(docs: DataFrame, words: int) -> DataFrame:
    """``places, key, shingles`` for the rows of ``docs`` whose text has the set named by ``key``.

    Rows that only share their ``doc_id`` with such a text are left out.
    """

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch, "text"):
                found, owner = shingle_sets(rows.column("text").to_pylist(), words)
                ends = np.searchsorted(owner, np.arange(rows.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, found.view(np.int64))
                named = rows.column("key").to_pylist()
                right = [set_key(found[a:b]) == key for a, b, key in zip(ends, ends[1:], named)]
                columns = [rows.column("places"), rows.column("key"), lists]
                yield pa.RecordBatch.from_arrays(columns, ["places", "key", "shingles"]).filter(pa.array(right))

    return docs.select("text", "places", "key").mapInArrow(
        shingles, "places array<struct<component:long,cell:long,asked:boolean>>, key long, shingles array<long>"
    )


def _compared(texts: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between sets of the same cell, each from a set to the first of its group.

    ``cells`` has ``component, cell, key, first`` and ``asked``: of two sets at least one is asked,
    or they aren't compared.
    """

    def by_shingles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, ["component", "cell"], 1):
            for _, group in rows.sort_values("asked", ascending=False).drop_duplicates(["component", "cell", "key"]).groupby(["component", "cell"], sort=False):
                keys = group["key"].to_numpy()
                lists = [np.asarray(s) for s in group["shingles"]]
                labels = _links_by_shingles(np.array([len(s) for s in lists]), lists, np.flatnonzero(group["asked"]), percent)
                linked = np.flatnonzero(labels != np.arange(len(keys)))
                yield pd.DataFrame({"a": keys[linked], "b": keys[labels[linked]]})

    # Each text is read once, however many cells it goes to.
    places = cells.groupBy("key", "first").agg(F.collect_list(F.struct("component", "cell", "asked")).alias("places"))
    places = places.checkpoint()
    if places.count() > SMALL_TABLE // 10:
        # Only the texts that are compared are shuffled.
        texts = join_in_parts(texts, places.select("first").distinct().checkpoint(), "first", SMALL_TABLE)
    held = _shingles_of(texts.join(broadcast_if_small(places, SMALL_TABLE // 10), "first"), words)
    held = held.select("key", "shingles", F.inline("places")).repartition("component", "cell")
    return held.sortWithinPartitions("component", "cell", "key").mapInPandas(by_shingles, "a long, b long")


def _similar_sets(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join all similar sets among the ``members`` of each component, by their shingles.

    A component of bounded weight is one cell, in which all sets are compared.  A larger
    one is mostly a crowd of near copies.  Its sets are dealt into blocks and compared with
    a few representatives.  Only sets that this leaves outside the component's largest group
    are then compared with all others; if they are many themselves, blocks are compared pair by pair.
    """
    total = members.groupBy("component").agg(F.sum("weight").alias("total"), *(
        F.min_by("key", F.xxhash64("key", F.lit(k))).alias(f"chosen{k}") for k in range(REPRESENTATIVES)))
    sized = members.join(total, "component").checkpoint()
    once = sized.where(F.col("total") <= CELL_WEIGHT).withColumn("cell", F.lit(0).cast("long")).withColumn("asked", F.lit(True))
    columns = ["component", "cell", "key", "first", "asked"]
    links = _compared(texts, once.select(columns), words, percent)
    large = sized.where(F.col("total") > CELL_WEIGHT).withColumn("blocks", F.ceil(F.col("total") / CELL_WEIGHT))
    if large.isEmpty():
        return links

    def blocks_with(rows: DataFrame, asked: Column) -> DataFrame:
        """Every row in its own block, and those asked in all blocks."""
        own = F.array(F.pmod(F.xxhash64("key"), "blocks"))
        cell = F.explode(F.when(asked, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own))
        return rows.withColumn("asked", asked).withColumn("cell", cell).select(columns)

    chosen = F.col("key").isin(*(F.col(f"chosen{k}") for k in range(REPRESENTATIVES)))
    found = _compared(texts, blocks_with(large, chosen), words, percent).checkpoint()
    joined = large.join(connected_components(found).select(F.col("node").alias("key"), F.col("component").alias("joined")), "key", "left")
    joined = joined.withColumn("joined", F.coalesce("joined", "key")).checkpoint()
    parts = joined.groupBy("component", "joined").agg(F.sum("weight").alias("part"))
    main = parts.groupBy("component").agg(F.max_by("joined", F.struct("part", "joined")).alias("main"), (F.sum("part") - F.max("part")).alias("apart"))
    open_ones = joined.join(main.where("apart > 0"), "component").checkpoint()
    few = blocks_with(open_ones.where(F.col("apart") <= CELL_WEIGHT), F.col("joined") != F.col("main"))
    many = in_cells(open_ones.where(F.col("apart") > CELL_WEIGHT).withColumn("asked", F.lit(True)), "component", "total", "key", CELL_WEIGHT)
    return links.unionByName(found).unionByName(_compared(texts, few.unionByName(many.select(columns)), words, percent))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row for each of its rows:
    ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` reachable by
    links.  Texts that are null or without words have no shingles and link with
    nothing.  Other columns are ignored.  No rows give no rows.
    """
    spark = docs.sparkSession
    size = docs.agg(F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("longest")).first()
    bands = Bands.plan(percent, size["rows"], (size["longest"] or 0) // 2 + 1)
    folder = work_folder(spark, "shingle_index")
    _index(docs, words, bands).write.parquet(folder)
    sets = spark.read.parquet(folder)

    # Tasks that met the same set have each indexed it; one of these rows is enough.
    indexed = sets.where("segments is not null")
    repeated = indexed.groupBy("key").agg(F.count("*").alias("times"), F.min("doc_id").alias("chosen")).where("times > 1")
    indexed = indexed.join(broadcast_if_small(repeated.checkpoint(), SMALL_TABLE), "key", "left")
    indexed = indexed.where("times is null or doc_id <=> chosen")
    entries = indexed.select("key", "size", "sketch", F.explode("segments").alias("segment"))
    shared = entries.groupBy("segment").agg(F.count("*").alias("sets")).where("sets > 1").checkpoint()
    buckets = in_cells(join_in_parts(entries, shared, "segment", SMALL_TABLE), "segment", "sets", "key", BLOCK)
    buckets = buckets.select("segment", "cell", "key", "size", "sketch").repartition("segment", "cell")

    def by_sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, ["segment", "cell"]):
            new = (rows[["segment", "cell"]] != rows[["segment", "cell"]].shift()).any(axis=1)
            rows = rows.assign(bucket=new.cumsum()).drop_duplicates(["bucket", "key"])
            yield _groups_by_sketch(rows, percent)

    maybe = buckets.sortWithinPartitions("segment", "cell", "key").mapInPandas(by_sketch, "a long, b long")
    groups = connected_components(maybe).withColumnRenamed("node", "key")
    first = sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"), F.max("size").alias("size"))
    weight = F.greatest("size", F.lit(LEAST_WEIGHT)).alias("weight")
    members = groups.join(first, "key").select("component", "key", "first", weight).checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("first"), "text")
    similar = connected_components(_similar_sets(texts, members, words, percent)).withColumnRenamed("node", "key")

    grouped = first.join(similar, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    named = grouped.join(smallest, "component").select("key", "smallest")
    return sets.select("doc_id", "key", "size").join(named, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
