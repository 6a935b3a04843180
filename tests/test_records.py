"""Mark sheets, nation series and event series."""

from __future__ import annotations

import json

import numpy as np
import pytest
from scorewell.operators import series as SR
from scorewell.sources.tables import SCHEMAS


def _sheet(spark, name, lines):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["gradebook_lines"])


def test_resample_holds_ends_and_interpolates(spark):
    payload = json.dumps({"name": "x",
                          "income": [[1801, 10], [1802, 20], [1802, 20], [1803, 30], [1804, 40]],
                          "lifeExpectancy": [[1801, 1], [1802, 2], [1803, 3], [1804, 4], [1805, 5]],
                          "population": [[1800, 0], [1801, 1], [1802, 2], [1803, 3], [1804, 4]]})
    short = json.dumps({"name": "y", "income": [[1801, 1]], "lifeExpectancy": [[1801, 1]],
                        "population": [[1801, 1]]})
    df = spark.createDataFrame([(1, payload), (2, "not json"), (3, short)], SCHEMAS["country_series"])
    out = SR.resample_yearly(SR.parse_nations(df), first=1800, last=1806).toPandas()
    out = out.sort_values("year")
    assert list(out.income) == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0, 40.0]
    assert set(out.series_id) == {1}


def test_running_sum_with_skewed_user_and_ties(spark):
    import datetime as dt
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=7 * i), 1, "e", 1.0, None) for i in range(500)]
    rows += [(900, base, 2, "e", 2.0, None), (901, base, 2, "e", 3.0, None),
             (902, base + dt.timedelta(hours=5), 2, "e", None, None),
             (903, base, None, "e", 4.0, None)]
    df = spark.createDataFrame(rows, SCHEMAS["events"])
    got = {(r.user_id, r.ts): (r.value_sum, r.running_value)
           for r in SR.running_sum(df, bucket_seconds=600).collect()}
    assert got[(1, base + dt.timedelta(minutes=7 * 499))] == (1.0, 500.0)
    assert got[(2, base)] == (5.0, 5.0)
    assert got[(2, base + dt.timedelta(hours=5))] == (0.0, 5.0)
    assert got[(None, base)] == (4.0, 4.0)
