"""Salary features: cost enrichment, roll-ups, fallbacks and fitted encoders.

Fitting is always done on training rows only, and what a fit returns is a
small summary (a few medians, level lists, share tables) that is applied to
any other rows unchanged. Share and count tables stay DataFrames and are
joined, so a high-cardinality category never passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell.operators.joins import broadcast_if_small, null_safe_left_join
from scorewell.session import run_folder
from scorewell.sources.sinks import write_table
from scorewell.sources.tables import COST_COLUMNS

LOCATION = ["country", "state", "city"]

# Cost column groups of the composite indices (column numbers of col_N).
COST_GROUPS = {
    "cost_basic": [1, 2, 3, 14, 15],
    "cost_housing": [16, 17, 18, 19, 20],
    "cost_transport": [4, 5, 6],
    "cost_food": [7, 8, 9, 10],
    "cost_entertainment": [21, 22, 23, 24],
}
SPREAD_COLUMNS = [f"col_{i}" for i in range(1, 21)]

# Role text to department; anything else is "Other".
DEPARTMENTS = {
    "accountant": "Finance",
    "budget-finance-analyst": "Finance",
    "treasury-analyst": "Finance",
    "payroll-specialist": "Finance",
    "procurement-specialist": "Operations",
    "supply-chain-specialist": "Operations",
    "specialist-human-resources": "HR",
    "marketing-specialist": "Marketing",
    "automation-analyst": "Tech",
}

# Country defaults when the lookup has no value.
DEFAULT_GDP_PPP = 35000.0
DEFAULT_TECH_SCORE = 5.0


# --------------------------------------------------------------------------
# Row-wise helpers
# --------------------------------------------------------------------------

def row_mean(cols: list[Column | str]) -> Column:
    """Mean of the non-null values of a row; null when all are null."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cs), F.lit(0))
    return F.when(count > 0, total / count)


def row_values(cols: list[str]) -> Column:
    return F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull())


def row_median(cols: list[str]) -> Column:
    """Median of a row's non-null values (mean of the two middle ones)."""
    vals = F.array_sort(row_values(cols))
    n = F.size(vals)
    lo = F.element_at(vals, (F.floor((n - 1) / 2) + 1).cast("int"))
    hi = F.element_at(vals, (F.floor(n / 2) + 1).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def row_sample_std(cols: list[str]) -> Column:
    vals = row_values(cols)
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / n
    ss = F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(n > 1, F.sqrt(ss / (n - 1)))


def column_medians(df: DataFrame, cols: list[str], bounded: bool = False, times: str | None = None) -> dict[str, float | None]:
    """Exact interpolated median of each column (a small dict for the driver).

    ``bounded=True`` is for columns whose values come from a dimension table
    (cost prices and what is derived from them): their distinct values are
    bounded by that table, so one ``F.median`` aggregate is cheap and small.
    Otherwise the columns are unpivoted into (column, value) rows and each
    median comes from ``exact_group_median``, which never holds a whole
    column's values in one task. A column of nulls gives None. With ``bounded``,
    ``times`` may name a column that says how many equal rows a row stands for.
    """
    from scorewell.operators.quantiles import exact_group_median
    if bounded:
        row = df.agg(*[F.percentile(c, 0.5, F.col(times) if times else 1).alias(c) for c in cols]).collect()[0]
        return {c: row[c] for c in cols}
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                                for c in cols]))
    long = df.select(cells.alias("e")).select("e.column", "e.v")
    got = {r["column"]: r["median"] for r in exact_group_median(long, ["column"], "v", few_groups=True).collect()}
    return {c: got.get(c) for c in cols}


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double"))
                           for c, v in values.items() if c in df.columns})


# --------------------------------------------------------------------------
# Cost table features
# --------------------------------------------------------------------------

def filled_costs(costs: DataFrame) -> DataFrame:
    """Cost rows with each null price replaced by its column's median."""
    return fill_with(costs, column_medians(costs, COST_COLUMNS, bounded=True))


def cost_indices(costs: DataFrame) -> DataFrame:
    """Composite indices and spread statistics for every cost row."""
    filled = filled_costs(costs)
    groups = {name: row_mean([f"col_{i}" for i in idx]) for name, idx in COST_GROUPS.items()}
    out = filled.select(*LOCATION, *[g.alias(n) for n, g in groups.items()],
                        *[F.col(c) for c in SPREAD_COLUMNS])
    spread_max = F.array_max(row_values(SPREAD_COLUMNS))
    spread_min = F.array_min(row_values(SPREAD_COLUMNS))
    return out.select(
        *LOCATION, *COST_GROUPS.keys(), row_mean(list(COST_GROUPS)).alias("cost_overall"),
        row_sample_std(SPREAD_COLUMNS).alias("cost_std"), spread_max.alias("cost_max"),
        spread_min.alias("cost_min"), (spread_max - spread_min).alias("cost_range"))


def cost_enrich(rows: DataFrame, costs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Left join on country, state and city, null matching null.

    A key present twice in the cost table yields two rows. The cost table is
    broadcast after its size is checked.
    """
    columns = columns or COST_COLUMNS
    right = broadcast_if_small(costs.select(*LOCATION, *columns))
    return null_safe_left_join(rows, right, LOCATION)


def state_medians(costs: DataFrame, columns: list[str], fill_from: str = "states") -> DataFrame:
    """Per (country, state) median of each column.

    A state median that is null (no values) becomes the median of that
    column's non-null state medians (``fill_from="states"``) or of the raw
    cost rows (``fill_from="rows"``).
    """
    if fill_from not in ("states", "rows"):
        raise ValueError("fill_from is 'states' or 'rows'")
    keyed = costs.where(F.col("country").isNotNull() & F.col("state").isNotNull())
    per_state = keyed.groupBy("country", "state").agg(*[F.median(c).alias(c) for c in columns])
    source = per_state if fill_from == "states" else costs
    return fill_with(per_state, column_medians(source, columns, bounded=True))


def state_rollup_enrich(rows: DataFrame, costs: DataFrame, columns: list[str],
                        fill_from: str = "states") -> DataFrame:
    """Attach state medians by exact (country, state); unmatched rows get nulls."""
    medians = state_medians(costs, columns, fill_from)
    return rows.join(broadcast_if_small(medians), ["country", "state"], "left")


def cost_index_table(costs: DataFrame) -> DataFrame:
    """Every cost row's index: row median of its median-filled prices."""
    return filled_costs(costs).select(*LOCATION, row_median(COST_COLUMNS).alias("col_index"))


def hierarchical_value(rows: DataFrame, table: DataFrame, value: str,
                       default: Column | None = None) -> DataFrame:
    """State value, else country value, else the global median (or ``default``).

    Adds ``value`` and ``level`` ('state', 'country' or 'global'). Each level
    is one grouped median over the (small) table and one broadcast join.
    """
    per_state = table.where(F.col("country").isNotNull() & F.col("state").isNotNull()).groupBy(
        "country", "state").agg(F.median(value).alias("_state_v"))
    per_country = table.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.median(value).alias("_country_v"))
    overall = table.agg(F.median(value).alias("g")).collect()[0]["g"]
    fallback = default if default is not None else F.lit(overall).cast("double")
    joined = (rows.join(broadcast_if_small(per_state), ["country", "state"], "left")
              .join(broadcast_if_small(per_country), ["country"], "left"))
    return joined.withColumns({
        value: F.coalesce("_state_v", "_country_v", fallback),
        "level": F.when(F.col("_state_v").isNotNull(), "state")
        .when(F.col("_country_v").isNotNull(), "country").otherwise("global"),
    }).drop("_state_v", "_country_v")


def macro_enrich(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """GDP and tech score by exact country, with defaults, and their product."""
    right = broadcast_if_small(facts.select("country", F.col("gdp_ppp").alias("_gdp"),
                                            F.col("tech_score").alias("_tech")))
    joined = rows.join(right, "country", "left")
    gdp = F.coalesce("_gdp", F.lit(DEFAULT_GDP_PPP))
    tech = F.coalesce("_tech", F.lit(DEFAULT_TECH_SCORE))
    return joined.withColumns({"gdp_ppp": gdp, "tech_score": tech,
                               "wealth_index": gdp * tech}).drop("_gdp", "_tech")


def department(role: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Exact role text to department; anything else (and null) is 'Other'."""
    r = F.col(role) if isinstance(role, str) else role
    expr = None
    for text, dept in (mapping or DEPARTMENTS).items():
        expr = F.when(r == text, dept) if expr is None else expr.when(r == text, dept)
    return expr.otherwise("Other")


def enrichment_coverage(rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Rows matching the cost table at city, state and country level (null = null)."""
    levels = {"city": LOCATION, "state": ["country", "state"], "country": ["country"]}
    flagged = rows.select(*LOCATION)
    for name, keys in levels.items():
        distinct = costs.select(*keys).distinct().withColumn(f"_m_{name}", F.lit(True))
        flagged = null_safe_left_join(flagged, broadcast_if_small(distinct), keys)
    agg = flagged.agg(F.count(F.lit(1)).alias("total"),
                      *[F.count(f"_m_{n}").alias(n) for n in levels])
    stacked = agg.select("total", F.explode(F.array(*[
        F.struct(F.lit(n).alias("level"), F.col(n).alias("matched")) for n in levels])).alias("s"))
    return stacked.select(F.col("s.level").alias("level"), F.col("s.matched").alias("matched"),
                          "total", (F.col("s.matched") / F.col("total")).alias("share"))


# --------------------------------------------------------------------------
# Fitted encoders
# --------------------------------------------------------------------------

def labelled(train: DataFrame, target: str = "salary_average") -> DataFrame:
    """Training rows that carry a target."""
    return train.where(F.col(target).isNotNull())


@dataclass
class FrequencyEncoder:
    """Category share among training rows; unseen or null gets the median share.

    ``shares`` stays a DataFrame ``(value, share)``; only the default (one
    number) reaches the driver.
    """
    column: str
    shares: DataFrame | None = None
    default: float | None = None
    counts: bool = False
    count_default: float = 10.0

    def fit(self, train: DataFrame) -> FrequencyEncoder:
        # One grouped pass: per-value counts, with the null group kept so the
        # total row count comes from the same small written table.
        per = write_table(train.groupBy(F.col(self.column).alias("value")).agg(F.count(F.lit(1)).alias("n")),
                          run_folder(train.sparkSession, "category_counts"))
        seen = per.where(F.col("value").isNotNull())
        if self.counts:
            self.shares = seen.select("value", F.col("n").alias("share"))
            self.default = self.count_default
        else:
            n_rows = per.agg(F.sum("n")).collect()[0][0] or 0
            self.shares = seen.select("value", (F.col("n") / F.lit(max(n_rows, 1))).alias("share"))
            self.default = self.shares.agg(F.median("share")).collect()[0][0]
        return self

    def transform(self, rows: DataFrame, output: str) -> DataFrame:
        table = self.shares.select(F.col("value").alias(f"_v_{output}"),
                                   F.col("share").alias(f"_s_{output}"))
        joined = rows.join(table, rows[self.column] == table[f"_v_{output}"], "left")
        fill = F.lit(self.default)
        if self.counts:
            fill = fill.cast("long")
        return joined.withColumn(output, F.coalesce(F.col(f"_s_{output}"), fill)).drop(
            f"_v_{output}", f"_s_{output}")


MAX_LEVELS = 10_000


def sorted_levels(train: DataFrame, column: str, missing: str | None = None) -> list[str]:
    """Distinct levels in code-point order (null as ``missing`` when given).

    Each level becomes an input of a model, so over ``MAX_LEVELS`` are an error.
    """
    c = F.col(column)
    if missing is not None:
        c = F.coalesce(c, F.lit(missing))
    else:
        train = train.where(c.isNotNull())
    levels = [r[0] for r in train.select(c.alias("v")).distinct().limit(MAX_LEVELS + 1).collect()]
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"{column} has over {MAX_LEVELS} levels")
    return sorted(levels)


def one_hot(column: Column, levels: list[str]) -> Column:
    """Array with 1.0 at the position of the value's level, zeros elsewhere."""
    lv = F.array(*[F.lit(x) for x in levels]) if levels else F.array().cast("array<string>")
    return F.transform(lv, lambda x: F.when(column == x, F.lit(1.0)).otherwise(F.lit(0.0)))


@dataclass
class MedianScaler:
    """Median fill, then centre and divide by the population deviation (0 -> 1).

    ``bounded`` as in ``column_medians``: set it when every column's values
    come from a dimension table.
    """
    columns: list[str]
    medians: dict[str, float | None] | None = None
    means: dict[str, float | None] | None = None
    sds: dict[str, float] | None = None
    bounded: bool = False

    def fit(self, train: DataFrame) -> MedianScaler:
        self.medians = column_medians(train, self.columns, self.bounded)
        filled = fill_with(train, self.medians)
        row = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in self.columns],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in self.columns]).collect()[0]
        self.means = {c: row[f"m_{c}"] for c in self.columns}
        self.sds = {c: (row[f"s_{c}"] or 1.0) if (row[f"s_{c}"] or 0.0) > 0 else 1.0
                    for c in self.columns}
        return self

    def scaled(self, c: str) -> Column:
        filled = F.coalesce(F.col(c), F.lit(self.medians[c]).cast("double"))
        return (filled - F.lit(self.means[c]).cast("double")) / F.lit(self.sds[c])


# --------------------------------------------------------------------------
# Splits
# --------------------------------------------------------------------------

def unit_hash(key: Column | str, seed: int) -> Column:
    """A repeatable number in [0, 1) from the seed and the key alone."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(1_000_003)).cast("double") / 1_000_003


def holdout_column(key: str = "ID", seed: int = 42, validation: float = 0.2) -> Column:
    return F.when(unit_hash(key, seed) < validation, "validation").otherwise("train")


def fold_column(key: str = "ID", seed: int = 42, folds: int = 5) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.lit("fold")), F.lit(folds)).cast("int")
