"""Location texts repaired so that spelling does not cost a match."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.operators.features import LOCATION
from scorewell.operators.joins import broadcast_if_small, null_safe_left_join


@F.pandas_udf(T.StringType())
def normal_form(texts: pd.Series) -> pd.Series:
    """Composed accents, no white space at either end, lower case; null stays null."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t).strip().lower(), na_action="ignore")


def match_locations(rows: DataFrame, costs: DataFrame) -> DataFrame:
    """``ID, match, cost_country, cost_state, cost_city``: the cost key of every row.

    A key counts as 'exact' as written, else as 'repaired' if the normal forms
    of its parts agree; of several such keys the first by country, state and
    city is taken. Each different location is looked up once.
    """
    found = [f"cost_{c}" for c in LOCATION]
    keys = costs.select(*LOCATION).distinct()
    normal = [normal_form(c).alias(c) for c in LOCATION]
    repaired = (keys.select(F.struct(*LOCATION).alias("key"), *(n.alias(f"n_{c}") for n, c in zip(normal, LOCATION)))
                .groupBy(*(F.col(f"n_{c}").alias(c) for c in LOCATION)).agg(F.min("key").alias("repaired")))
    places = rows.select(*LOCATION).distinct()
    exact = null_safe_left_join(places, broadcast_if_small(keys.withColumn("exact", F.struct(*LOCATION))), LOCATION)
    named = exact.select(F.struct(*LOCATION).alias("place"), "exact", *normal)
    both = null_safe_left_join(named, broadcast_if_small(repaired), LOCATION)
    key = F.coalesce("exact", "repaired")
    match = F.when(F.col("exact").isNotNull(), "exact").when(F.col("repaired").isNotNull(), "repaired").otherwise("none")
    looked_up = both.select("place.*", match.alias("match"), *(key[c].alias(f) for c, f in zip(LOCATION, found)))
    return null_safe_left_join(rows.select("ID", *LOCATION), looked_up, LOCATION).select("ID", "match", *found)
