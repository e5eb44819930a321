"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and returns a DataFrame; the folder
holds ``documents, labels, embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm import bpe, toxicity
from ballotlens.llm.cap_filters import near_duplicate_vectors
from ballotlens.llm.centroids import cluster_vectors
from ballotlens.llm.host_paths import extract_main_text
from ballotlens.llm.jaccard import similar_documents
from ballotlens.llm.mixture import mix_sources
from ballotlens.llm.part_codes import encode_parts
from ballotlens.llm.passages import remove_repeated_passages
from ballotlens.llm.sharding import shard_documents
from ballotlens.operators.sizing import broadcast_if_small
from ballotlens.sources.tables import open_tables

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# A fifth of the documents is held out of training, by the remainder of their id's checksum.
FOLDS = 5
SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_PASSES = 2
DIMENSIONS = 64


def rank_file() -> str:
    """Path of the vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text that they decode to."""
    docs = open_tables(spark, folder).read("documents").select("doc_id", "text")
    ids = bpe.encode_texts(docs, rank_file()).select("doc_id", "ids")
    return bpe.decode_ids(ids, rank_file()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's labels are kept from training."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(FOLDS)) == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is by a model learnt from the labels that aren't held out."""
    tables = open_tables(spark, folder)
    docs = tables.read("documents").select("doc_id", "text")
    model = toxicity.fit(docs, tables.read("labels").where(~held_out()))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label that nearly coincide, as links, groups and the one to keep."""
    return near_duplicate_vectors(open_tables(spark, folder).read("embeddings"), similarity=0.98)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, with row counts one apart at most and equal texts together."""
    placed = shard_documents(open_tables(spark, folder).read("documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(open_tables(spark, folder).read("documents"), words=3, percent=90)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix that is half again as large as the corpus.

    Documents labelled as good are twice as likely to be sampled as others.
    """
    tables = open_tables(spark, folder)
    quality = tables.read("labels").select("doc_id", (F.col("quality") + 1.0).alias("quality"))
    mixed = mix_sources(tables.read("documents"), SOURCE_WEIGHTS, MIX_SHARE, MIX_PASSES, quality)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    texts = extract_main_text(open_tables(spark, folder).read("pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _digest(components: np.ndarray) -> str:
    """SHA-256 of whole numbers, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, components.ravel().tolist())).encode()).hexdigest()


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in forty clusters, with how tight each cluster and the whole are."""
    vectors = open_tables(spark, folder).read("embeddings")
    draw = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = cluster_vectors(vectors, clusters=40, rounds=5, steps=256, length=DIMENSIONS, first=draw)
    assigned = assigned.checkpoint()
    spread = {row["cluster"]: row["distance"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    clusters = [(k, spread.get(k, 0), sum(spread.values()), _digest(centroid)) for k, centroid in enumerate(centroids)]
    described = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as eight entry numbers each, with the error that this costs, also by label."""
    vectors = open_tables(spark, folder).read("embeddings")
    coded, books = encode_parts(vectors, parts=8, entries=16, rounds=6, steps=4096, length=DIMENSIONS)
    coded = coded.checkpoint()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    code = F.array_join(F.transform("codes", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    joined = coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    cut = remove_repeated_passages(open_tables(spark, folder).read("documents"), length=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
