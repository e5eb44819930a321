"""Mixing sources to target weights by repeating and sampling whole documents.

Each source gets a share of the mix by its weight, but no more than a given
number of passes over its documents; what it can't use goes to the others by
weight.  A source's documents are first taken in whole epochs.  What its target
still lacks is sampled without replacement by the method of Efraimidis and
Spirakis: every document draws an exponential key scaled by its quality weight,
and documents are taken in order of their keys while they fit the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.llm.positions import chunk_of, hash_share, running_total
from ballotlens.operators.sizing import broadcast_if_small
from ballotlens.sources.workspace import checkpoint_root

# Times that documents which still fit are looked for after the budget's first overrun.
FILL_PASSES = 3


def word_count(text: Column) -> Column:
    """Words of a text, which are runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """``sources`` (``source, source_size``) with ``target``, the size to take of each.

    In the order of their names by code point, null last, sources weigh
    ``weights``, repeated as needed.  Together they are to yield ``share`` times
    their size, and none more than ``passes`` times its own.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(passes)
    weighed = sources.withColumn("weight", weight).withColumn("cap", cap)
    # Sources reach their caps in the order of cap by weight; each is full if an even
    # share of what the ones before it leave would exceed its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(every) * float(share)
    left = budget - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    full = weighed.withColumn("budget", budget).withColumn(
        "full", left * F.col("weight") >= F.col("cap") * F.sum("weight").over(onwards)
    )
    unit = (F.col("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every)) / F.sum(
        F.when(~F.col("full"), F.col("weight"))
    ).over(every)
    target = F.when(F.col("full"), F.col("cap")).otherwise(unit * F.col("weight"))
    return full.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float, passes: float = 2, quality: DataFrame | None = None, seed: int = 7
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id, text, source``; ``quality`` may give a positive weight
    (``doc_id, quality``) to some of them, the others weigh 1.  Returns one row for
    each row of ``docs``: ``doc_id, source, size`` (words), ``source_size, target,
    copies`` and ``taken`` (``copies`` times ``size``).  The draw depends on
    ``doc_id`` and ``seed`` alone, so reruns agree.  A null text has no words; null
    is a source like any other.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    if quality is not None:
        known = quality.where("doc_id is not null and quality > 0").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        sized = sized.join(known, "doc_id", "left")
    else:
        sized = sized.withColumn("quality", F.lit(1.0))
    sized = sized.checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, passes).withColumn("epochs", F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
    targets = targets.withColumn("slot", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())).checkpoint()

    draw = -F.log1p(-hash_share("doc_id", F.lit(seed))) / F.coalesce("quality", F.lit(1.0))
    rows = (
        sized.withColumnRenamed("source", "__source")
        .join(broadcast_if_small(targets), F.col("__source").eqNullSafe(F.col("source")))
        .drop("__source")
        .withColumn("draw", draw)
        .withColumn("chunk", chunk_of(1 - F.exp(-F.col("draw")), sized.count()))
        .withColumn("picked", F.lit(False))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    for _ in range(FILL_PASSES):
        rows = _fill(rows).checkpoint()
    copies = (F.col("epochs") + F.col("picked").cast("int")).cast("int")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _fill(rows: DataFrame) -> DataFrame:
    """Pick, in order of their draws, documents that fit what is left of their source's budget."""
    could = ~F.col("picked") & (F.col("size") > 0) & (F.col("size") <= F.col("budget"))
    rows = rows.withColumn("asks", F.when(could, F.col("size")).otherwise(F.lit(0)))
    rows = running_total(rows, ["slot"], "chunk", ["draw", "doc_id", "size"], "asks", "before")
    now = (F.col("asks") > 0) & (F.col("before") + F.col("asks") <= F.col("budget"))
    rows = rows.withColumn("now", now)
    spent = rows.groupBy("slot").agg(F.sum(F.when(F.col("now"), F.col("asks")).otherwise(0)).alias("spent"))
    return (
        rows.join(broadcast_if_small(spent), "slot")
        .withColumn("picked", F.col("picked") | F.col("now"))
        .withColumn("budget", F.col("budget") - F.col("spent"))
        .drop("asks", "before", "now", "spent")
    )
