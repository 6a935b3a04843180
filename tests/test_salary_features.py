"""Salary enrichment and encoders against DuckDB, plus fit-leakage properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.operators import features as FE
from scorewell.operators.quantiles import exact_group_median
from scorewell.plans import salary_features as S
from scorewell.sources.tables import COST_COLUMNS, SCHEMAS, read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    ("cost_enrich", S.cost_enrich, S.COST_ENRICH_SQL, ["ID", "col_1", "col_2"]),
    ("state_rollup_enrich", S.state_rollup_enrich, S.STATE_ROLLUP_ENRICH_SQL, ["ID"]),
    ("cost_index_fallback", S.cost_index_fallback, S.COST_INDEX_FALLBACK_SQL, ["ID"]),
    ("macro_enrich", S.macro_enrich, S.MACRO_ENRICH_SQL, ["ID"]),
    ("role_department", S.role_department, S.ROLE_DEPARTMENT_SQL, ["ID"]),
    ("cost_indices", S.cost_indices, S.COST_INDICES_SQL, ["country", "state", "city", "cost_basic"]),
    ("median_impute", S.median_impute, S.MEDIAN_IMPUTE_SQL, ["ID", "col_1", "col_2", "col_3"]),
    ("frequency_encode", S.frequency_encode, S.FREQUENCY_ENCODE_SQL, ["ID"]),
    ("count_encode", S.count_encode, S.COUNT_ENCODE_SQL, ["ID"]),
    ("one_hot_roles", S.one_hot_roles, S.ONE_HOT_ROLES_SQL, ["ID"]),
    ("enrichment_coverage", S.enrichment_coverage, S.ENRICHMENT_COVERAGE_SQL, ["level"]),
    ("salary_medians", S.salary_medians, S.SALARY_MEDIANS_SQL, ["country", "state"]),
    ("role_shares", S.role_shares, S.ROLE_SHARES_SQL, ["role"]),
    ("city_salary_index", S.city_salary_index, S.CITY_SALARY_INDEX_SQL, ["country", "state", "city"]),
    ("role_salary_gap", S.role_salary_gap, S.ROLE_SALARY_GAP_SQL, ["country", "role"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_dir, name, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir).sql(sql).df(), key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).sql(sql).df(), key)


def test_exact_median_on_skewed_groups(spark):
    rng = np.random.default_rng(1)
    hot = rng.lognormal(10, 1, 20001)            # one group holds most rows
    rows = [("hot", float(v)) for v in hot] + [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0)]
    rows += [("b", 5.0)] * 7 + [("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_group_median(df, ["k"], "v", accuracy=500).collect()}
    assert got["a"] == (4, 2.5) and got["b"] == (7, 5.0) and "c" not in got
    assert got["hot"] == (20001, pytest.approx(float(np.median(hot)), abs=0))


def test_median_fill_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert FE.column_medians(df, ["x"]) == {"x": 2.5}


def test_medians_count_rows_that_stand_for_several(spark):
    rows = spark.createDataFrame([(1.0, 3), (2.0, 1), (None, 50), (7.0, 4)], "x double, rows long")
    assert FE.column_medians(rows, ["x"], bounded=True, times="rows") == {"x": 4.5}


def test_frequency_encoder_defaults_to_median_share(spark):
    train = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "role string")
    test = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "ID long, role string")
    enc = FE.FrequencyEncoder("role").fit(train)
    got = {r.ID: r.f for r in enc.transform(test, "f").collect()}
    assert got == {1: 0.75, 2: 0.5, 3: 0.5}


def test_fits_ignore_test_rows(spark, sf_dir):
    """Changing every test row never changes what was fitted on training rows."""
    a = S.frequency_encode(spark, sf_dir).orderBy("ID").limit(50).collect()
    test = read_table(spark, sf_dir, "salary_test")
    train = FE.labelled(read_table(spark, sf_dir, "salary_train"))
    enc = FE.FrequencyEncoder("role").fit(train)
    shifted = enc.transform(test.withColumn("country", F.lit("nowhere")), "role_freq")
    b = {r.ID: r.role_freq for r in shifted.collect()}
    assert all(b[r.ID] == r.role_freq for r in a)


def test_one_hot_unseen_is_all_zero(spark):
    v = FE.one_hot(F.col("r"), ["a", "b"])
    df = spark.createDataFrame([("a",), ("z",), (None,)], "r string")
    assert [r.v for r in df.select(v.alias("v")).collect()] == [[1.0, 0.0], [0.0, 0.0], [0.0, 0.0]]


def test_standard_scale_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, c double")
    sc = FE.MedianScaler(["x", "c"]).fit(df)
    got = df.select(sc.scaled("x").alias("x"), sc.scaled("c").alias("c")).collect()
    assert [(r.x, r.c) for r in got] == [(-1.0, 0.0), (1.0, 0.0)]


def test_holdout_and_folds_are_repeatable_and_balanced(spark, sf_dir):
    a = {r.ID: r.split for r in S.holdout_split(spark, sf_dir).collect()}
    b = {r.ID: r.split for r in S.holdout_split(spark, sf_dir).repartition(3).collect()}
    assert a == b
    share = sum(v == "validation" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.03
    folds = S.kfold_assign(spark, sf_dir).toPandas()
    assert folds.ID.is_unique and set(folds.fold) == {0, 1, 2, 3, 4}
    assert (folds.fold.value_counts(normalize=True) - 0.2).abs().max() < 0.03


def test_holdout_share_on_large_id_set(spark):
    ids = spark.range(100_000).withColumnRenamed("id", "ID")
    share = ids.select(FE.holdout_column("ID").alias("s")).where("s = 'validation'").count() / 1e5
    assert abs(share - 0.2) < 0.01
    folds = ids.groupBy(FE.fold_column("ID").alias("f")).count().collect()
    assert all(abs(r["count"] / 1e5 - 0.2) < 0.01 for r in folds)


def test_cost_pca_matches_numpy(spark, sf_dir):
    got = S.cost_pca(spark, sf_dir).toPandas()
    costs = read_table(spark, sf_dir, "cost_of_living").toPandas()
    X = costs[COST_COLUMNS].astype(float)
    X = X.fillna(X.median()).to_numpy()
    Xc = X - X.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(Xc, rowvar=False, bias=True))
    comps = vecs[:, np.argsort(vals)[::-1][:5]].T
    comps *= np.sign(comps[np.arange(5), np.abs(comps).argmax(1)])[:, None]
    ref = Xc @ comps.T
    assert np.allclose(got[[f"col_pca_{i}" for i in range(1, 6)]].to_numpy(), ref, atol=1e-6)


def test_city_clusters_cover_every_cost_row(spark, sf_dir):
    got = S.city_clusters(spark, sf_dir, starts=2).toPandas()
    assert len(got) == read_table(spark, sf_dir, "cost_of_living").count()
    assert set(got.cluster) <= set(range(8)) and got.cluster.nunique() > 1


def test_feature_matrix_width_and_scaling(spark, sf_dir):
    got = S.feature_matrix(spark, sf_dir).toPandas()
    train = FE.labelled(read_table(spark, sf_dir, "salary_train"))
    roles = FE.sorted_levels(train, "role", missing="missing")
    countries = FE.sorted_levels(train, "country", missing="missing")
    assert got.features.map(len).eq(10 + len(roles) + len(countries)).all()
    onehots = np.array(got.features.tolist())[:, 10:]
    assert set(np.unique(onehots)) <= {0.0, 1.0}


def test_enhanced_features_are_filled(spark, sf_dir):
    got = S.enhanced_features(spark, sf_dir).toPandas()
    test_ids = {r.ID for r in read_table(spark, sf_dir, "salary_test").select("ID").collect()}
    assert set(got.ID) == test_ids
    assert got[S.ENHANCED_FEATURES].notna().all().all()


def test_approx_quantiles_within_one_percent(spark, sf_dir):
    got = S.approx_salary_quantiles(spark, sf_dir).toPandas()
    train = read_table(spark, sf_dir, "salary_train").where("salary_average IS NOT NULL").toPandas()
    for r in got.itertuples():
        grp = train[train.role.isna()] if r.role is None else train[train.role == r.role]
        vals = np.sort(grp.salary_average.to_numpy())
        n = len(vals)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert q in vals
            ranks = np.nonzero(vals == q)[0]
            assert np.min(np.abs(ranks - p * n)) <= max(1, 0.01 * n) + 1
        assert r.p25 <= r.p50 <= r.p75


def test_cost_enrich_keeps_duplicate_keys(spark):
    train = spark.createDataFrame([(1, "X", None, "c", "r", 1.0)], SCHEMAS["salary_train"])
    costs = spark.createDataFrame(
        [("X", None, "c", *([1.0] * 24)), ("X", None, "c", *([2.0] * 24))], SCHEMAS["cost_of_living"])
    assert FE.cost_enrich(train, costs).count() == 2


def test_state_median_fill_sources(spark):
    rows = [("X", "a", "c1", 1.0), ("X", "a", "c2", 3.0), ("X", "b", "c3", None),
            ("Y", "c", "c4", 10.0), ("Y", None, "c5", 100.0)]
    costs = spark.createDataFrame(rows, "country string, state string, city string, col_1 double")
    by_states = {(r.country, r.state): r.col_1 for r in FE.state_medians(costs, ["col_1"]).collect()}
    by_rows = {(r.country, r.state): r.col_1
               for r in FE.state_medians(costs, ["col_1"], fill_from="rows").collect()}
    assert by_states[("X", "b")] == 6.0        # median of state medians 2 and 10
    assert by_rows[("X", "b")] == 6.5          # median of 1, 3, 10, 100
    assert by_states[("X", "a")] == by_rows[("X", "a")] == 2.0
