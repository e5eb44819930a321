"""County map features as a county dimension.

The map document holds one feature per county with a ``properties.County``
name and a geometry.  Only the name is data; the geometry is carried as
opaque text for drawing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def county_features(shapes: DataFrame) -> DataFrame:
    """Feature table (one row per feature) to
    ``(feature_id, county_name, geometry_type, geometry)``.

    The county name is kept exactly as stored: case, spaces and NULL.
    """
    return shapes.select(
        F.col("feature_id"),
        F.col("properties.County").alias("county_name"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("geometry"),
    )


# Polygon and MultiPolygon nest differently, so coordinates stay as JSON text.
GEOJSON_SCHEMA = (
    "features array<struct<properties: struct<County: string>, geometry: struct<type: string, coordinates: string>>>"
)


def read_map_documents(spark: SparkSession, path: str) -> DataFrame:
    """Map files below ``path`` as ``(doc_id, file_name, document)``, one row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("doc_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("document"),
    )


def map_features(documents: DataFrame) -> DataFrame:
    """Features of GeoJSON ``FeatureCollection`` documents, one row each.

    ``documents`` has ``doc_id, file_name, document``.  ``feature_no`` is the
    feature's place in its document, from 0.  A missing name or geometry is NULL;
    a document that is not valid JSON fails the job.
    """
    invalid = F.raise_error(F.concat(F.lit("not a JSON document: "), F.coalesce("file_name", F.lit("unnamed"))))
    collection = F.coalesce(F.from_json("document", GEOJSON_SCHEMA, {"mode": "FAILFAST"}), invalid)
    features = documents.select("doc_id", "file_name", F.posexplode(collection["features"]).alias("feature_no", "feature"))
    return features.select(
        "doc_id",
        "feature_no",
        "file_name",
        F.col("feature.properties.County").alias("county_name"),
        F.col("feature.geometry.type").alias("geometry_type"),
        F.col("feature.geometry.coordinates").alias("geometry"),
    )
