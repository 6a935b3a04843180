"""GeoJSON feature collections: one row per feature, joined to a table by name.

The collection text is parsed with ``from_json``; each feature's
``properties`` become a string map and its ``geometry`` stays as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLLECTION_SCHEMA = ("struct<type:string,features:array<struct<type:string,"
                     "properties:map<string,string>,geometry:string>>>")


def feature_rows(collections: DataFrame, text: str = "geojson",
                 keep: list[str] | None = None) -> DataFrame:
    """Explode every collection into ``feature_index, name, properties, geometry``.

    Unparsable text and collections without features yield no rows.
    """
    keep = keep or []
    parsed = collections.select(*keep, F.from_json(text, COLLECTION_SCHEMA).alias("c"))
    exploded = parsed.select(*keep, F.posexplode("c.features").alias("feature_index", "f"))
    return exploded.select(
        *keep, "feature_index", F.col("f.properties")["name"].alias("name"),
        F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry"))


def join_by_name(features: DataFrame, table: DataFrame, name: str = "name",
                 how: str = "inner") -> DataFrame:
    """Join feature rows to ``table`` on the feature's name property."""
    return features.join(table, features["name"] == table[name], how).drop(table[name])
