"""GeoJSON collections exploded into features and joined by name."""

from __future__ import annotations

import json

from scorewell.sources import geojson


def test_features_explode_and_join(spark):
    # Made-up feature collections for the test.
    text = json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": "A", "pop": 3},
         "geometry": {"type": "Point", "coordinates": [1.5, 2]}},
        {"type": "Feature", "properties": {"name": "B"}, "geometry": None},
        {"type": "Feature", "properties": {"name": "Z"}, "geometry": {"type": "Point", "coordinates": [0, 0]}}]})
    cols = spark.createDataFrame([(1, text), (2, "not json"), (3, '{"type": "FeatureCollection"}')],
                                 "cid long, geojson string")
    feats = geojson.feature_rows(cols, keep=["cid"])
    rows = {(r.cid, r.feature_index): (r.name, r.geometry) for r in feats.collect()}
    assert rows[(1, 0)] == ("A", '{"type":"Point","coordinates":[1.5,2]}')
    assert rows[(1, 1)] == ("B", None) and len(rows) == 3
    table = spark.createDataFrame([("A", 10), ("B", 20), ("B", 21)], "nation string, v long")
    joined = geojson.join_by_name(feats, table, name="nation")
    assert sorted((r.name, r.v) for r in joined.collect()) == [("A", 10), ("B", 20), ("B", 21)]
