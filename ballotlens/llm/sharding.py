"""Even shards of documents by balanced label propagation.

Documents with equal texts are linked.  All linked documents start in shards that are
filled evenly.  In each round every group of them prefers the shard that already holds
most of it, and its other members move there, as far as the shards' quotas allow: moves
are dealt into lots, and lots into shards that would overflow are taken back.
Rounds go on until they unite no more groups.  Only numbers of members per group and
shard take part, so copies cost nothing.

Propagation can't place a group that fills a good part of a shard or more, nor swap the
last few groups that stand in each other's way.  These are placed one by one, the largest
first, each where it fits most tightly.  Documents without a partner go last and fill
every shard to its exact quota, so row counts differ by one at most.

Everything is DataFrame operations.  Only counts per shard and lot, and the sizes of the
groups placed one by one, of which there is a fixed number per shard at most, reach
the driver.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.llm.positions import chunk_of, hash_share, running_total
from ballotlens.operators.sizing import broadcast_if_small
from ballotlens.sources.workspace import checkpoint_root

# A group with more than this part of a shard's rows is placed by itself.
LARGE_PART = 16
# Lots that the moves to a shard are dealt into in each round, and rounds at most.
LOTS = 32
ROUNDS = 12
# Groups per shard that are placed one by one when propagation has ended.
LEFT_OVER = 100
PLACES = "array<struct<group: bigint, shards: array<int>, ends: array<bigint>>>"


def _by_shard(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), shard + 1)


def pack(groups: list[tuple[int, int]], room: list[int]) -> list[dict]:
    """Shards for each ``(group, members)``, and how many members lie in them up to each one's end.

    ``room`` has the free rows of every shard and shrinks by what is placed.
    """
    places = []
    for group, left in sorted(groups, key=lambda g: (-g[1], g[0])):
        shards, taken = [], []
        while left:
            fitting = [s for s, free in enumerate(room) if free >= left]
            shard = min(fitting, key=room.__getitem__) if fitting else max(range(len(room)), key=room.__getitem__)
            shards.append(shard)
            taken.append(min(left, room[shard]))
            room[shard] -= taken[-1]
            left -= taken[-1]
        places.append({"group": group, "shards": shards, "ends": list(accumulate(taken))})
    return places


def admit(moves: dict[tuple[int, int], dict[int, int]], load: list[int], room: list[int]) -> set[tuple[int, int]]:
    """Lots of moves that leave no shard with more rows than it has room for.

    ``moves`` has for each lot, named by its target and a number, the rows that come from every other
    shard.  ``load``, the rows of each shard, is changed to what it is after the moves.
    """
    size = {lot: sum(sources.values()) for lot, sources in moves.items()}

    def shift(lot: tuple[int, int], sign: int) -> None:
        load[lot[0]] += sign * size[lot]
        for source, rows in moves[lot].items():
            load[source] -= sign * rows

    admitted = set(moves)
    for lot in moves:
        shift(lot, 1)
    while load[over := max(range(len(room)), key=lambda s: load[s] - room[s])] > room[over]:
        own = sorted((size[lot], lot) for lot in admitted if lot[0] == over)
        taken_back = next((lot for rows, lot in own if rows >= load[over] - room[over]), own[-1][1])
        admitted.remove(taken_back)
        shift(taken_back, -1)
    return admitted


def propagate(cells: DataFrame, load: list[int], room: list[int]) -> tuple[DataFrame, DataFrame]:
    """Move the members of groups together, in rounds.

    ``cells`` has ``group, shard`` and ``held``, the members that lie there.  Returns the cells of
    groups that are united and of those that aren't, and updates ``load``.
    """
    united, torn, left = [], cells.checkpoint(), None
    for number in range(ROUNDS):
        sizes = torn.groupBy("group").agg(F.count("*").alias("parts"), F.max_by(
            "shard", F.struct("held", F.xxhash64("group", "shard", F.lit(number)))).alias("target"))
        parts = torn.join(sizes, "group").withColumn("lot", F.pmod(F.xxhash64("group", F.lit(-number)), F.lit(LOTS))).checkpoint()
        united.append(parts.where("parts = 1").select("group", "shard", "held"))
        moves: dict[tuple[int, int], dict[int, int]] = {}
        wanted = parts.where("shard <> target").groupBy("target", "lot", "shard").agg(F.sum("held").alias("rows"), F.count("*").alias("parts")).collect()
        for row in wanted:
            moves.setdefault((row["target"], row["lot"]), {})[row["shard"]] = row["rows"]
        before, left = left, sum(row["parts"] for row in wanted)
        torn = parts.where("parts > 1")
        if not left or (before is not None and left >= before):
            break
        admitted = admit(moves, load, room)
        joins = F.concat_ws("/", "target", "lot").isin([f"{target}/{lot}" for target, lot in admitted])
        torn = torn.withColumn("shard", F.when(joins, F.col("target")).otherwise(F.col("shard")))
        torn = torn.groupBy("group", "shard").agg(F.sum("held").alias("held")).checkpoint()
    return reduce(DataFrame.unionByName, united), torn.select("group", "shard", "held")


def _place_groups(rows: DataFrame, groups: DataFrame, quota: list[int], total: int) -> tuple[DataFrame, list[int]]:
    """Rows of the groups with more than one member, with their ``shard``, and the room left in each shard."""
    pairs = lambda found: [(row["group"], row["members"]) for row in found.select("group", "members").collect()]
    large = F.col("members") > max(1, min(quota) // LARGE_PART)
    room = list(quota)
    places = pack(pairs(groups.where(large)), room)

    # The others start in a random order, which is cut in proportion to the room of the shards.
    small = rows.join(groups.where(~large & (F.col("members") > 1)).select("group"), "group").withColumn("one", F.lit(1).cast("long"))
    small = small.withColumn("chunk", chunk_of(hash_share("doc_id", "group"), total))
    small = running_total(small, [], "chunk", ["doc_id", "group"], "one", "start").select("group", "start").checkpoint()
    length = small.count()
    cuts = [length * filled // max(1, sum(room)) for filled in accumulate(room)]
    load = [end - start for start, end in zip([0, *cuts], cuts)]
    start = sum((F.col("start") >= F.lit(cut)).cast("int") for cut in cuts)
    united, torn = propagate(small.groupBy("group", start.alias("shard")).agg(F.count("*").alias("held")), load, room)
    room = [free - held for free, held in zip(room, load)]

    members = torn.groupBy("group").agg(F.sum("held").alias("members")).limit(LEFT_OVER * len(quota)).checkpoint()
    one_by_one = pairs(members)
    for row in torn.join(F.broadcast(members), "group").groupBy("shard").agg(F.sum("held").alias("held")).collect():
        room[row["shard"]] += row["held"]
    places += pack(one_by_one, room)
    listed = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(places)), PLACES)))

    # What is left stays where its last round has put it.
    rest = united.unionByName(torn.join(F.broadcast(members), "group", "left_anti"))
    rest = rest.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("shard", "held"))).alias("parts"))
    ends = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda k: F.aggregate(
        F.slice("parts", F.lit(1), k), F.lit(0).cast("long"), lambda rows, part: rows + part["held"]))
    placed = listed.unionByName(rest.select("group", F.col("parts.shard").alias("shards"), ends.alias("ends"))).checkpoint()

    found = rows.join(broadcast_if_small(placed), "group")
    whole = found.where("size(shards) = 1").withColumn("shard", F.col("shards")[0])
    cut = found.where("size(shards) > 1").withColumn("one", F.lit(1).cast("long"))
    cut = cut.withColumn("chunk", chunk_of(hash_share("doc_id", "group"), total))
    cut = running_total(cut, ["group"], "chunk", ["doc_id"], "one", "place")
    cut = cut.withColumn("shard", F.expr("shards[size(filter(ends, e -> e <= place))]"))
    columns = [*rows.columns, "shard"]
    return whole.select(columns).unionByName(cut.select(columns)), room


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all rows of ``docs`` to shards 0 to ``shards`` - 1.

    Returns ``doc_id, size`` (bytes of the text and 8 for the key), ``text_crc32,
    shard`` and ``slot``, the row's place in its shard, gapless from 0.  A null
    text counts as an empty one, and empty texts are equal to each other.
    Repeated rows are dealt out like any others; no rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(whole) + 8).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
        F.xxhash64(whole).alias("group"),
    ).checkpoint()
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    groups = rows.groupBy("group").agg(F.count("*").alias("members")).checkpoint()
    linked, room = _place_groups(rows, groups, quota, total)
    one = F.lit(1).cast("long")
    linked = linked.checkpoint().withColumn("one", one).withColumn("chunk", chunk_of(hash_share("doc_id", "group"), total))
    linked = running_total(linked, ["shard"], "chunk", ["group", "doc_id"], "one", "slot")

    single = rows.join(groups.where("members > 1"), "group", "left_anti")
    single = single.withColumn("one", one).withColumn("chunk", chunk_of(hash_share("doc_id", "group"), total))
    single = running_total(single, [], "chunk", ["group", "doc_id"], "one", "place")
    ends = list(accumulate(room))
    shard = sum((F.col("place") >= F.lit(end)).cast("int") for end in ends)
    first = [end - free for end, free in zip(ends, room)]
    filled = [q - free for q, free in zip(quota, room)]
    single = single.withColumn("shard", shard).withColumn(
        "slot", F.col("place") - _by_shard(first, F.col("shard")) + _by_shard(filled, F.col("shard"))
    )
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return linked.select(columns).unionByName(single.select(columns))
