"""Salary feature jobs: enrichment, roll-ups, encoders, splits and profiles.

Every fit uses training rows only (rows of ``salary_train`` with a target)
and is applied unchanged to test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewell.operators import features as FE
from scorewell.operators.locations import match_locations as matched_locations
from scorewell.operators.quantiles import exact_group_median
from scorewell.operators.unsupervised import CentredPCA, assign_clusters, best_kmeans
from scorewell.sources.tables import COST_COLUMNS, read_table

STATE_COLUMNS_10 = [f"col_{i}" for i in range(1, 11)]
STATE_COLUMNS_15 = [f"col_{i}" for i in range(1, 16)]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cost_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _t(spark, data_dir, "salary_train")
    return FE.cost_enrich(train, _t(spark, data_dir, "cost_of_living")).select(
        *train.columns, *COST_COLUMNS)


def state_rollup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _t(spark, data_dir, "salary_test")
    out = FE.state_rollup_enrich(test, _t(spark, data_dir, "cost_of_living"), STATE_COLUMNS_10)
    return out.select("ID", *STATE_COLUMNS_10)


def cost_index_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _t(spark, data_dir, "salary_test")
    index = FE.cost_index_table(_t(spark, data_dir, "cost_of_living"))
    return FE.hierarchical_value(test, index, "col_index").select("ID", "col_index", "level")


def macro_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _t(spark, data_dir, "salary_test")
    return FE.macro_enrich(test, _t(spark, data_dir, "country_facts")).select(
        "ID", "gdp_ppp", "tech_score", "wealth_index")


def role_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "salary_test").select("ID", FE.department("role").alias("department"))


def cost_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.cost_indices(_t(spark, data_dir, "cost_of_living"))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill test rows' city prices with medians fitted on joined training rows."""
    costs = _t(spark, data_dir, "cost_of_living")
    train = FE.cost_enrich(FE.labelled(_t(spark, data_dir, "salary_train")), costs)
    # Prices come from the cost table, so their distinct values are bounded by it.
    medians = FE.column_medians(train, COST_COLUMNS, bounded=True)
    test = FE.cost_enrich(_t(spark, data_dir, "salary_test"), costs)
    return FE.fill_with(test, medians).select("ID", *COST_COLUMNS)


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train = FE.labelled(_t(spark, data_dir, "salary_train"))
    out = _t(spark, data_dir, "salary_test")
    for col in ["role", "country", "state"]:
        out = FE.FrequencyEncoder(col).fit(train).transform(out, f"{col}_freq")
    return out.select("ID", "role_freq", "country_freq", "state_freq")


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train = FE.labelled(_t(spark, data_dir, "salary_train"))
    enc = FE.FrequencyEncoder("role", counts=True).fit(train)
    return enc.transform(_t(spark, data_dir, "salary_test"), "role_count").select(
        "ID", F.col("role_count").cast("long"))


def one_hot_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    train = FE.labelled(_t(spark, data_dir, "salary_train"))
    levels = FE.sorted_levels(train, "role")
    lv = F.array(*[F.lit(x) for x in levels]) if levels else F.array().cast("array<string>")
    return _t(spark, data_dir, "salary_test").select(
        "ID", FE.one_hot(F.col("role"), levels).alias("role_vec"), lv.alias("levels"))


def model_matrix(train: DataFrame, test: DataFrame, costs: DataFrame,
                 columns: list[str] = STATE_COLUMNS_10) -> tuple[DataFrame, DataFrame, dict]:
    """State medians imputed and standardised, plus role and country indicators.

    Returns (train rows, test rows, fitted state); both row sets carry a
    ``features`` array built with the state fitted on the training rows.
    """
    tr = FE.state_rollup_enrich(train, costs, columns)
    te = FE.state_rollup_enrich(test, costs, columns)
    scaler = FE.MedianScaler(columns, bounded=True).fit(tr)
    roles = FE.sorted_levels(tr, "role", missing="missing")
    countries = FE.sorted_levels(tr, "country", missing="missing")

    def features(df: DataFrame) -> DataFrame:
        parts = F.concat(F.array(*[scaler.scaled(c) for c in columns]),
                         FE.one_hot(F.coalesce(F.col("role"), F.lit("missing")), roles),
                         FE.one_hot(F.coalesce(F.col("country"), F.lit("missing")), countries))
        return df.withColumn("features", parts)

    state = {"scaler": scaler, "roles": roles, "countries": countries}
    return features(tr), features(te), state


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    train = FE.labelled(_t(spark, data_dir, "salary_train"))
    _, test, _ = model_matrix(train, _t(spark, data_dir, "salary_test"),
                              _t(spark, data_dir, "cost_of_living"))
    return test.select("ID", "features")



def match_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost table's key for every test row, found in spite of case, spaces and accents."""
    return matched_locations(_t(spark, data_dir, "salary_test"), _t(spark, data_dir, "cost_of_living"))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.enrichment_coverage(_t(spark, data_dir, "salary_test"),
                                  _t(spark, data_dir, "cost_of_living"))


def salary_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median salary per (country, state), safe for very large groups."""
    train = _t(spark, data_dir, "salary_train").where(
        F.col("country").isNotNull() & F.col("state").isNotNull())
    med = exact_group_median(train, ["country", "state"], "salary_average")
    return med.select("country", "state", F.col("median").alias("median_salary"), "n")


def city_salary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median training salary of each city over its cost index, ranked.

    The exact median per (country, state, city) is computed without
    gathering a city in one task; the cost index is the row median of the
    city's median-filled prices (several cost rows for one city are
    averaged). Cities without a cost row get a null index and rank last.
    """
    train = FE.labelled(_t(spark, data_dir, "salary_train")).where(
        F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull())
    med = exact_group_median(train, FE.LOCATION, "salary_average")
    index = FE.cost_index_table(_t(spark, data_dir, "cost_of_living")).groupBy(*FE.LOCATION).agg(
        F.avg("col_index").alias("col_index"))
    joined = med.join(FE.broadcast_if_small(index), FE.LOCATION, "left")
    ratio = F.when(F.col("col_index") > 0, F.col("median") / F.col("col_index"))
    ranked = joined.select(*FE.LOCATION, "n", F.col("median").alias("median_salary"), "col_index",
                           ratio.alias("salary_per_cost"))
    order = Window.orderBy(F.col("salary_per_cost").desc_nulls_last())
    return ranked.withColumn("rank", F.rank().over(order).cast("int"))


def role_salary_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median salary of each role in each country against the country median.

    Both medians are exact and computed without gathering a group in one
    task; gap = role median / country median - 1 (null when the country
    median is 0). Rows without a role are left out of the role medians but
    count in the country median.
    """
    train = FE.labelled(_t(spark, data_dir, "salary_train")).where(F.col("country").isNotNull())
    per_role = exact_group_median(train.where(F.col("role").isNotNull()), ["country", "role"],
                                  "salary_average")
    per_country = exact_group_median(train, ["country"], "salary_average").select(
        "country", F.col("median").alias("country_median"))
    joined = per_role.join(per_country, "country")
    return joined.select(
        "country", "role", "n", F.col("median").alias("role_median"), "country_median",
        F.when(F.col("country_median") != 0, F.col("median") / F.col("country_median") - 1).alias("gap"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles per role (rank error at most n / accuracy)."""
    train = FE.labelled(_t(spark, data_dir, "salary_train"))
    q = F.percentile_approx("salary_average", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return train.groupBy("role").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "role", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def role_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _t(spark, data_dir, "salary_train").where(F.col("role").isNotNull())
    per = train.groupBy("role").agg(F.count(F.lit(1)).alias("n"))
    return per.select("role", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    ids = _t(spark, data_dir, "salary_train").select("ID").distinct()
    return ids.select("ID", FE.holdout_column("ID", seed).alias("split"))


def kfold_assign(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5) -> DataFrame:
    ids = _t(spark, data_dir, "salary_train").select("ID").distinct()
    return ids.select("ID", FE.fold_column("ID", seed, folds).alias("fold"))


def cost_pca(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    costs = _t(spark, data_dir, "cost_of_living")
    medians = FE.column_medians(costs, COST_COLUMNS, bounded=True)
    kept = [c for c in COST_COLUMNS if medians[c] is not None]
    filled = FE.fill_with(costs, medians)
    pca = CentredPCA(kept, k).fit(filled)
    cols = pca.project("col_pca_")
    missing = [F.lit(None).cast("double").alias(f"col_pca_{i}") for i in range(len(cols) + 1, k + 1)]
    return filled.select(*FE.LOCATION, *cols, *missing)


def city_clusters(spark: SparkSession, data_dir: str, k: int = 8, starts: int = 10) -> DataFrame:
    """Cost cluster of every cost row (median-filled prices, best of ``starts`` runs)."""
    costs = _t(spark, data_dir, "cost_of_living")
    medians = FE.column_medians(costs, COST_COLUMNS, bounded=True)
    kept = [c for c in COST_COLUMNS if medians[c] is not None]
    filled = FE.fill_with(costs, medians)
    model, _ = best_kmeans(filled, kept, k=k, starts=starts)
    return assign_clusters(filled, model, kept).select(
        *FE.LOCATION, F.col("cluster").cast("int").alias("cluster"))


ENHANCED_COST = ["cost_basic", "cost_housing", "cost_transport", "cost_food", "cost_entertainment",
                 "cost_overall", "cost_std", "cost_max", "cost_min", "cost_range"]
ENHANCED_FEATURES = ENHANCED_COST + [
    "role_freq", "cost_role_interaction", "cost_housing_role", "cost_transport_role",
    "log_cost_overall", "log_cost_housing", "sqrt_cost_basic", "country_freq", "state_freq"]


def enhanced_frames(train: DataFrame, test: DataFrame | list[DataFrame], costs: DataFrame):
    """The nineteen engineered salary features for the training rows and others.

    City cost indices joined by location, gaps filled with training medians;
    role, country and state shares among training rows (median share for
    unseen); cost-by-share interactions; log and square-root transforms.
    A transform that is undefined (log of -1 or below) is filled with the
    training median of that feature. Everything is fitted once on ``train``
    and applied to ``test`` (one frame, or a list giving a list back).
    """
    many = isinstance(test, list)
    others = test if many else [test]
    idx = FE.broadcast_if_small(FE.cost_indices(costs))
    tr = FE.null_safe_left_join(train, idx, FE.LOCATION)
    outs = [FE.null_safe_left_join(o, idx, FE.LOCATION) for o in others]
    # Cost indices, shares and their products take values from the cost and
    # category tables, so their distinct values are bounded by those tables.
    medians = FE.column_medians(tr, ENHANCED_COST, bounded=True)
    tr, outs = FE.fill_with(tr, medians), [FE.fill_with(o, medians) for o in outs]
    for col in ["role", "country", "state"]:
        enc = FE.FrequencyEncoder(col).fit(train)
        tr, outs = enc.transform(tr, f"{col}_freq"), [enc.transform(o, f"{col}_freq") for o in outs]

    def derive(df: DataFrame) -> DataFrame:
        return df.withColumns({
            "cost_role_interaction": F.col("cost_overall") * F.col("role_freq"),
            "cost_housing_role": F.col("cost_housing") * F.col("role_freq"),
            "cost_transport_role": F.col("cost_transport") * F.col("role_freq"),
            "log_cost_overall": F.log1p("cost_overall"),
            "log_cost_housing": F.log1p("cost_housing"),
            "sqrt_cost_basic": F.sqrt("cost_basic"),
        })

    tr, outs = derive(tr), [derive(o) for o in outs]
    late = FE.column_medians(tr, ENHANCED_FEATURES, bounded=True)
    tr, outs = FE.fill_with(tr, late), [FE.fill_with(o, late) for o in outs]
    return tr, (outs if many else outs[0])


def enhanced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = FE.labelled(_t(spark, data_dir, "salary_train"))
    _, test = enhanced_frames(train, _t(spark, data_dir, "salary_test"),
                              _t(spark, data_dir, "cost_of_living"))
    return test.select("ID", *ENHANCED_FEATURES)


# DuckDB references -------------------------------------------------------------

_COLS = ", ".join(f"c.col_{i}" for i in range(1, 25))

COST_ENRICH_SQL = f"""
SELECT t.ID, t.country, t.state, t.city, t.role, t.salary_average, {_COLS}
FROM salary_train t LEFT JOIN cost_of_living c
  ON t.country IS NOT DISTINCT FROM c.country AND t.state IS NOT DISTINCT FROM c.state
 AND t.city IS NOT DISTINCT FROM c.city
"""

_MED10 = ", ".join(f"median(col_{i}) AS col_{i}" for i in range(1, 11))
_FILL10 = ", ".join(f"coalesce(s.col_{i}, (SELECT median(col_{i}) FROM s)) AS col_{i}"
                    for i in range(1, 11))

STATE_ROLLUP_ENRICH_SQL = f"""
WITH s AS (
  SELECT country, state, {_MED10} FROM cost_of_living
  WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY country, state
), f AS (SELECT s.country, s.state, {_FILL10} FROM s)
SELECT t.ID, {", ".join(f"f.col_{i}" for i in range(1, 11))}
FROM salary_test t LEFT JOIN f ON t.country = f.country AND t.state = f.state
"""

_FILLED24 = ", ".join(f"coalesce(col_{i}, (SELECT median(col_{i}) FROM cost_of_living)) AS col_{i}"
                      for i in range(1, 25))

COST_INDEX_FALLBACK_SQL = f"""
WITH f AS (SELECT country, state, city, {_FILLED24} FROM cost_of_living),
x AS (
  SELECT country, state,
    list_median([{", ".join(f"col_{i}" for i in range(1, 25))}]) AS col_index FROM f
), st AS (
  SELECT country, state, median(col_index) AS v FROM x
  WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY country, state
), co AS (SELECT country, median(col_index) AS v FROM x WHERE country IS NOT NULL GROUP BY country)
SELECT t.ID, coalesce(st.v, co.v, (SELECT median(col_index) FROM x)) AS col_index,
  CASE WHEN st.v IS NOT NULL THEN 'state' WHEN co.v IS NOT NULL THEN 'country' ELSE 'global' END AS level
FROM salary_test t LEFT JOIN st ON t.country = st.country AND t.state = st.state
LEFT JOIN co ON t.country = co.country
"""

MACRO_ENRICH_SQL = """
SELECT t.ID, coalesce(f.gdp_ppp, 35000.0) AS gdp_ppp, coalesce(f.tech_score, 5.0) AS tech_score,
  coalesce(f.gdp_ppp, 35000.0) * coalesce(f.tech_score, 5.0) AS wealth_index
FROM salary_test t LEFT JOIN country_facts f ON t.country = f.country
"""

ROLE_DEPARTMENT_SQL = """
SELECT ID, CASE
  WHEN role IN ('accountant', 'budget-finance-analyst', 'treasury-analyst', 'payroll-specialist') THEN 'Finance'
  WHEN role IN ('procurement-specialist', 'supply-chain-specialist') THEN 'Operations'
  WHEN role = 'specialist-human-resources' THEN 'HR'
  WHEN role = 'marketing-specialist' THEN 'Marketing'
  WHEN role = 'automation-analyst' THEN 'Tech'
  ELSE 'Other' END AS department
FROM salary_test
"""


def _mean_sql(cols: list[int]) -> str:
    vals = ", ".join(f"col_{i}" for i in cols)
    return f"list_avg([{vals}])"


COST_INDICES_SQL = f"""
WITH f AS (SELECT country, state, city, {_FILLED24} FROM cost_of_living),
g AS (
  SELECT country, state, city,
    {_mean_sql([1, 2, 3, 14, 15])} AS cost_basic, {_mean_sql([16, 17, 18, 19, 20])} AS cost_housing,
    {_mean_sql([4, 5, 6])} AS cost_transport, {_mean_sql([7, 8, 9, 10])} AS cost_food,
    {_mean_sql([21, 22, 23, 24])} AS cost_entertainment,
    [{", ".join(f"col_{i}" for i in range(1, 21))}] AS s
  FROM f
)
SELECT country, state, city, cost_basic, cost_housing, cost_transport, cost_food, cost_entertainment,
  list_avg([cost_basic, cost_housing, cost_transport, cost_food, cost_entertainment]) AS cost_overall,
  list_stddev_samp(s) AS cost_std, list_max(s) AS cost_max, list_min(s) AS cost_min,
  list_max(s) - list_min(s) AS cost_range
FROM g
"""

_TR_MED = ", ".join(f"median(c.col_{i}) AS col_{i}" for i in range(1, 25))

MEDIAN_IMPUTE_SQL = f"""
WITH j AS (
  SELECT c.* FROM salary_train t LEFT JOIN cost_of_living c
    ON t.country IS NOT DISTINCT FROM c.country AND t.state IS NOT DISTINCT FROM c.state
   AND t.city IS NOT DISTINCT FROM c.city
  WHERE t.salary_average IS NOT NULL
), m AS (SELECT {", ".join(f"median(col_{i}) AS col_{i}" for i in range(1, 25))} FROM j)
SELECT t.ID, {", ".join(f"coalesce(c.col_{i}, m.col_{i}) AS col_{i}" for i in range(1, 25))}
FROM salary_test t LEFT JOIN cost_of_living c
  ON t.country IS NOT DISTINCT FROM c.country AND t.state IS NOT DISTINCT FROM c.state
 AND t.city IS NOT DISTINCT FROM c.city
CROSS JOIN m
"""


def _freq_sql(col: str) -> str:
    return f"""{col}_s AS (
  SELECT {col} AS v, count(*) / (SELECT count(*) FROM tr) AS share FROM tr
  WHERE {col} IS NOT NULL GROUP BY {col})"""


FREQUENCY_ENCODE_SQL = f"""
WITH tr AS (SELECT * FROM salary_train WHERE salary_average IS NOT NULL),
{_freq_sql("role")}, {_freq_sql("country")}, {_freq_sql("state")}
SELECT t.ID,
  coalesce(r.share, (SELECT median(share) FROM role_s)) AS role_freq,
  coalesce(c.share, (SELECT median(share) FROM country_s)) AS country_freq,
  coalesce(s.share, (SELECT median(share) FROM state_s)) AS state_freq
FROM salary_test t LEFT JOIN role_s r ON t.role = r.v LEFT JOIN country_s c ON t.country = c.v
LEFT JOIN state_s s ON t.state = s.v
"""

COUNT_ENCODE_SQL = """
WITH c AS (
  SELECT role, count(*) AS n FROM salary_train
  WHERE salary_average IS NOT NULL AND role IS NOT NULL GROUP BY role)
SELECT t.ID, coalesce(c.n, 10) AS role_count FROM salary_test t LEFT JOIN c ON t.role = c.role
"""

ONE_HOT_ROLES_SQL = """
WITH l AS (
  SELECT list(role ORDER BY role) AS levels FROM (
    SELECT DISTINCT role FROM salary_train WHERE salary_average IS NOT NULL AND role IS NOT NULL))
SELECT t.ID,
  list_transform(l.levels, lambda x: CASE WHEN t.role = x THEN 1.0 ELSE 0.0 END) AS role_vec,
  l.levels
FROM salary_test t CROSS JOIN l
"""

ENRICHMENT_COVERAGE_SQL = """
WITH f AS (
  SELECT
    EXISTS (SELECT 1 FROM cost_of_living c WHERE t.country IS NOT DISTINCT FROM c.country
            AND t.state IS NOT DISTINCT FROM c.state AND t.city IS NOT DISTINCT FROM c.city) AS m_city,
    EXISTS (SELECT 1 FROM cost_of_living c WHERE t.country IS NOT DISTINCT FROM c.country
            AND t.state IS NOT DISTINCT FROM c.state) AS m_state,
    EXISTS (SELECT 1 FROM cost_of_living c WHERE t.country IS NOT DISTINCT FROM c.country) AS m_country
  FROM salary_test t
)
SELECT 'city' AS level, count(*) FILTER (WHERE m_city) AS matched, count(*) AS total,
  count(*) FILTER (WHERE m_city) / count(*) AS share FROM f
UNION ALL
SELECT 'state', count(*) FILTER (WHERE m_state), count(*), count(*) FILTER (WHERE m_state) / count(*) FROM f
UNION ALL
SELECT 'country', count(*) FILTER (WHERE m_country), count(*), count(*) FILTER (WHERE m_country) / count(*) FROM f
"""

SALARY_MEDIANS_SQL = """
SELECT country, state, median(salary_average) AS median_salary, count(*) AS n
FROM salary_train
WHERE salary_average IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL
GROUP BY country, state
"""

CITY_SALARY_INDEX_SQL = f"""
WITH f AS (SELECT country, state, city, {_FILLED24} FROM cost_of_living),
x AS (
  SELECT country, state, city, avg(list_median([{", ".join(f"col_{i}" for i in range(1, 25))}])) AS col_index
  FROM f GROUP BY country, state, city
), m AS (
  SELECT country, state, city, count(*) AS n, median(salary_average) AS median_salary
  FROM salary_train
  WHERE salary_average IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
  GROUP BY country, state, city
), j AS (
  SELECT m.*, x.col_index, CASE WHEN x.col_index > 0 THEN m.median_salary / x.col_index END AS salary_per_cost
  FROM m LEFT JOIN x ON m.country = x.country AND m.state = x.state AND m.city = x.city
)
SELECT country, state, city, n, median_salary, col_index, salary_per_cost,
  CAST(rank() OVER (ORDER BY salary_per_cost DESC NULLS LAST) AS INTEGER) AS rank
FROM j
"""

ROLE_SALARY_GAP_SQL = """
WITH t AS (SELECT * FROM salary_train WHERE salary_average IS NOT NULL AND country IS NOT NULL),
r AS (SELECT country, role, count(*) AS n, median(salary_average) AS role_median
      FROM t WHERE role IS NOT NULL GROUP BY country, role),
c AS (SELECT country, median(salary_average) AS country_median FROM t GROUP BY country)
SELECT r.country, r.role, r.n, r.role_median, c.country_median,
  CASE WHEN c.country_median <> 0 THEN r.role_median / c.country_median - 1 END AS gap
FROM r JOIN c ON r.country = c.country
"""

ROLE_SHARES_SQL = """
SELECT role, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM salary_train WHERE role IS NOT NULL GROUP BY role
"""

MATCH_LOCATIONS_SQL = """
WITH k AS (SELECT DISTINCT country, state, city, lower(trim(nfc_normalize(country))) AS a, lower(trim(nfc_normalize(state))) AS b,
    lower(trim(nfc_normalize(city))) AS c FROM cost_of_living),
f AS (SELECT *, row_number() OVER (PARTITION BY a, b, c ORDER BY country, state, city) AS place FROM k)
SELECT t.ID, CASE WHEN e.country IS NOT NULL THEN 'exact' WHEN f.country IS NOT NULL THEN 'repaired' ELSE 'none' END AS match,
  CASE WHEN e.country IS NOT NULL THEN e.country ELSE f.country END AS cost_country,
  CASE WHEN e.country IS NOT NULL THEN e.state ELSE f.state END AS cost_state,
  CASE WHEN e.country IS NOT NULL THEN e.city ELSE f.city END AS cost_city
FROM salary_test t
LEFT JOIN k e ON t.country = e.country AND t.state IS NOT DISTINCT FROM e.state AND t.city IS NOT DISTINCT FROM e.city
LEFT JOIN f ON f.place = 1 AND lower(trim(nfc_normalize(t.country))) = f.a AND lower(trim(nfc_normalize(t.state))) IS NOT DISTINCT FROM f.b
  AND lower(trim(nfc_normalize(t.city))) IS NOT DISTINCT FROM f.c
"""
