"""Salary model jobs: tree ensembles, boosted trees with early stopping,
neural regressors, cross-validation and the end-to-end prediction recipes.

Every fitted statistic comes from training rows (``salary_train`` rows with
a target) only. Prediction files hold one row per distinct test ID and are
written as CSV with the header ``ID,salary_average`` to ``predictions`` below
``out_dir`` (by default a new folder below the session's shared one), with the
scores and weights behind them in the table ``report`` (part, name, value).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.functions.metrics import regression_metrics, rmspe
from scorewell.operators import features as FE
from scorewell.operators import models as M
from scorewell.operators import neural as NN
from scorewell.operators.boosting import BoostedTrees, PackedRows, boost, grow_forest, pack_rows, predict_all
from scorewell.operators.fold_sums import compare_salary_models, ordered_folds
from scorewell.plans import salary_features as SF
from scorewell.session import run_folder
from scorewell.sources.sinks import write_predictions, write_table
from scorewell.sources.tables import read_table

LABEL = "salary_average"


def _inputs(spark: SparkSession, data_dir: str):
    train = FE.labelled(read_table(spark, data_dir, "salary_train"))
    return (train, read_table(spark, data_dir, "salary_test"),
            read_table(spark, data_dir, "cost_of_living"), read_table(spark, data_dir, "salary_truth"))


Report = list[tuple[str, str, float | None]]


def _scores_vs_truth(pred: DataFrame, truth: DataFrame, col: str = LABEL) -> Report:
    joined = pred.join(truth.select("ID", F.col(LABEL).alias("_truth")), "ID")
    row = joined.agg(rmspe("_truth", col).alias("rmspe"), *regression_metrics("_truth", col)).first()
    return [("truth", name, row[name]) for name in ("rmspe", "rmse", "r2", "n")]


def _fold_scores(scores: list[float]) -> Report:
    """RMSPE of every fold with their mean and deviation."""
    each = [("folds", f"rmspe fold {k}", score) for k, score in enumerate(scores)]
    return [*each, ("folds", "rmspe mean", np.mean(scores)), ("folds", "rmspe deviation", np.std(scores))]


def _publish(spark: SparkSession, job: str, pred: DataFrame, truth: DataFrame, report: Report,
             out_dir: str | None) -> DataFrame:
    """Write the prediction file and the report, return the written predictions."""
    folder = out_dir or run_folder(spark, job)
    write_predictions(pred, f"{folder}/predictions")
    written = spark.read.schema("ID long, salary_average double").option("header", True).csv(f"{folder}/predictions")
    rows = [(part, name, None if value is None else float(value))
            for part, name, value in [*report, *_scores_vs_truth(written, truth)]]
    write_table(spark.createDataFrame(rows, "part string, name string, value double"), f"{folder}/report")
    return written


# --------------------------------------------------------------------------
# Tree ensembles
# --------------------------------------------------------------------------

def _tree_data(spark: SparkSession, data_dir: str):
    train, test, costs, _ = _inputs(spark, data_dir)
    return M.tree_feature_frames(train, test, costs)


def _boosted_hundred(train: DataFrame | PackedRows, cols: list[str]) -> BoostedTrees:
    """100 squared-error rounds at rate 0.1, depth at most 6, at least 2 rows per leaf, from all rows and columns."""
    return boost(train, None, cols, rows_share=1.0, columns_share=1.0, redraw_rows=100, max_rounds=100)


def _forest_and_boosted(train: DataFrame, cols: list[str]) -> tuple[BoostedTrees, BoostedTrees]:
    """A forest and a hundred boosted trees from the same rows, which are packed once."""
    rows = pack_rows(train, None, cols)
    models = grow_forest(rows, cols), _boosted_hundred(rows, cols)
    rows.blocks.unpersist()
    return models


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees, depth at most 10, at least 2 rows per leaf, all features per split."""
    tr, te, cols = _tree_data(spark, data_dir)
    return M.per_id(grow_forest(tr, cols).predict(te)).select("ID", "prediction")


def gradient_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 squared-error rounds at rate 0.1, depth at most 6, at least 2 rows per leaf."""
    tr, te, cols = _tree_data(spark, data_dir)
    return M.per_id(_boosted_hundred(tr, cols).predict(te)).select("ID", "prediction")


def _boosted_salaries(spark: SparkSession, data_dir: str, with_test: bool = True, **settings) -> tuple[BoostedTrees, DataFrame | None]:
    """Boosted trees that stop by a fifth of the training rows, and the test rows' inputs."""
    train, test, costs, _ = _inputs(spark, data_dir)
    tr, te, cols = M.tree_feature_frames(train, test if with_test else None, costs)
    split = FE.holdout_column("ID")
    return boost(tr.where(split == "train"), tr.where(split == "validation"), cols, **settings), te


# Trees of at most 31 leaves; rows are drawn anew every five rounds.
LEAF_LIMITED = {"depth": 5, "max_leaves": 31, "redraw_rows": 5}


def _predicted_with_rounds(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    return M.per_id(model.predict(rows)).select("ID", "prediction", F.lit(len(model.trees)).cast("int").alias("rounds"))


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth 6, rate 0.1, 80% of rows and features per round, stop 50 rounds after the best."""
    return _predicted_with_rounds(*_boosted_salaries(spark, data_dir))


def boosting_leaf_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same with trees of at most 31 leaves.

    Trees grow level by level, so one of depth 5 loses the split that gains
    least if it has 32 leaves.
    """
    return _predicted_with_rounds(*_boosted_salaries(spark, data_dir, **LEAF_LIMITED))


def split_count_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the leaf-limited boosted trees split on each feature, as counts and shares."""
    model, _ = _boosted_salaries(spark, data_dir, with_test=False, **LEAF_LIMITED)
    counts = model.split_counts()
    total = max(1, sum(counts.values()))
    return spark.createDataFrame([(c, n, n / total, len(model.trees)) for c, n in counts.items()],
                                 "feature string, splits long, importance double, rounds int")



def model_comparison(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated errors of a median, a linear and a ridge model, the best one marked."""
    train = read_table(spark, data_dir, "salary_train")
    rows = train.where(F.col(LABEL).isNotNull() & ~F.isnan(LABEL)).dropDuplicates(["ID"])
    index = FE.cost_index_table(read_table(spark, data_dir, "cost_of_living"))
    known = write_table(FE.hierarchical_value(rows, index, "col_index").select("ID", "role", "col_index", LABEL),
                        run_folder(spark, "model_comparison"))
    return compare_salary_models(ordered_folds(known, "ID", folds), folds)


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of a forest's and a boosted model's impurity importances, each summing to 1."""
    train, _, costs, _ = _inputs(spark, data_dir)
    tr, _, cols = M.tree_feature_frames(train, None, costs)
    forest, boosted = _forest_and_boosted(tr, cols)
    mean = forest.importance() + boosted.importance()
    mean = mean / mean.sum() if mean.sum() > 0 else mean
    return spark.createDataFrame([(c, float(v)) for c, v in zip(cols, mean)],
                                 "feature string, importance double")


# --------------------------------------------------------------------------
# Neural regressors
# --------------------------------------------------------------------------

def scaled_frames(tr: DataFrame, others: list[DataFrame], cols: list[str], label: str = LABEL,
                  bounded: bool = False):
    """Standardise ``cols`` and the label with training statistics.

    Returns (train frame, other frames, (label mean, label deviation)); each
    frame gains ``features`` (array) and, where labelled, ``y``.
    """
    scaler = FE.MedianScaler(cols, bounded=bounded).fit(tr)
    stats = tr.agg(F.avg(label).alias("m"), F.stddev_pop(label).alias("s")).collect()[0]
    mu, sd = stats.m, (stats.s or 1.0)

    def prep(df: DataFrame) -> DataFrame:
        out = df.withColumn("features", F.array(*[scaler.scaled(c) for c in cols]))
        if label in df.columns:
            out = out.withColumn("y", (F.col(label) - F.lit(mu)) / F.lit(sd))
        return out

    return prep(tr), [prep(o) for o in others], (mu, sd)


def _mlp_frames(spark: SparkSession, data_dir: str, with_test: bool = True):
    train, test, costs, _ = _inputs(spark, data_dir)
    tr, te, cols = M.tree_feature_frames(train, test if with_test else None, costs)
    tr_s, others, scale = scaled_frames(tr, [te] if with_test else [], cols, bounded=True)
    return tr_s, (others[0] if with_test else None), cols, scale


def mlp_regressor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-32 ReLU network, weight penalty 0.01, Adam 0.001, early stop on a 10% split."""
    tr, te, cols, (mu, sd) = _mlp_frames(spark, data_dir)
    state = NN.train_many(tr, [NN.MLPConfig(name="salary")], len(cols))[0]
    pred = NN.predict_frame(te.select("ID", "features"), [state], ["_p"])
    out = pred.select("ID", (F.col("_p") * sd + mu).alias("prediction"))
    return M.per_id(out).select("ID", "prediction")


def network_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute first-layer weight per input of the trained salary network."""
    tr, _, cols, _ = _mlp_frames(spark, data_dir, with_test=False)
    state = NN.train_many(tr, [NN.MLPConfig(name="salary")], len(cols))[0]
    rows = NN.first_layer_importance(state, cols)
    return spark.createDataFrame(rows, "feature string, importance double")


# Layer shapes the search draws from.
SEARCH_SHAPES = [(32, 32), (64, 32), (32, 16), (64, 64)]


def random_search(spark: SparkSession, data_dir: str, draws: int = 20, folds: int = 3,
                  seed: int = 42) -> DataFrame:
    """Seeded draws of shape, penalty, rate and batch size, scored by k-fold MSE.

    All draws x folds networks train in the same epoch passes over one
    cached frame; the draw with the lowest mean held-out MSE is refitted on
    every training row. One row per draw; the chosen one is flagged and holds the
    refitted network's ``weights``, as ``neural.predict`` takes them.
    """
    tr, _, cols, (mu, sd) = _mlp_frames(spark, data_dir, with_test=False)
    rng = np.random.default_rng(seed)
    space = [dict(hidden=SEARCH_SHAPES[int(rng.integers(len(SEARCH_SHAPES)))],
                  alpha=float(rng.uniform(0.0001, 0.1001)), lr=float(rng.uniform(0.0001, 0.0101)),
                  batch=int(rng.integers(32, 256))) for _ in range(draws)]
    fold = FE.fold_column("ID", seed, folds)
    frame = tr.withColumn("_fold", fold).withColumn(
        "_valid", F.pmod(F.xxhash64(F.lit(seed), F.col("ID")), F.lit(10)) == 0)
    for k in range(folds):
        frame = frame.withColumn(f"_t{k}", F.col("_fold") != k).withColumn(
            f"_v{k}", (F.col("_fold") != k) & F.col("_valid"))
    configs = [NN.MLPConfig(name=f"draw{d}-fold{k}", train_mask=f"_t{k}", valid_mask=f"_v{k}",
                            seed=seed + d, **space[d]) for d in range(draws) for k in range(folds)]
    states = NN.train_many(frame, configs, len(cols))
    names = [f"_p{i}" for i in range(len(states))]
    scored = NN.predict_frame(frame.select("features", "y", "_fold"), states, names)
    errs = scored.agg(*[
        F.avg(F.when(F.col("_fold") == i % folds, F.pow((F.col(n) - F.col("y")) * sd, 2))).alias(n)
        for i, n in enumerate(names)]).collect()[0]
    cv = [float(np.mean([errs[names[d * folds + k]] for k in range(folds)])) for d in range(draws)]
    best = int(np.argmin(cv))
    refit, = NN.train_many(tr, [NN.MLPConfig(name="search-best", seed=seed + best, **space[best])], len(cols))
    rows = [(d, "-".join(map(str, space[d]["hidden"])), space[d]["alpha"], space[d]["lr"],
             space[d]["batch"], cv[d], d == best, refit.best.tolist() if d == best else None) for d in range(draws)]
    return spark.createDataFrame(rows, "draw int, hidden string, alpha double, lr double, "
                                       "batch int, cv_mse double, chosen boolean, weights array<double>")


# --------------------------------------------------------------------------
# Linear recipes
# --------------------------------------------------------------------------

BASELINE_FEATURES = ["cost_overall", "cost_basic", "role_freq", "cost_role_interaction"]
LINEAR_CV_FEATURES = ["cost_overall", "cost_basic", "cost_housing", "cost_transport", "role_freq",
                      "cost_role_interaction"]
DISTILL_MLP_FEATURES = ["cost_basic", "cost_housing", "cost_transport", "cost_overall", "role_freq",
                        "cost_role_interaction", "cost_housing_role", "log_cost_overall",
                        "sqrt_cost_basic", "country_freq", "state_freq"]


def linear_design(fit_rows: DataFrame, apply_rows: list[DataFrame], costs: DataFrame,
                  cols: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """Engineered cost and share features, standardised, all fitted on ``fit_rows``."""
    tr, others = SF.enhanced_frames(fit_rows, list(apply_rows), costs)
    scaler = FE.MedianScaler(cols, bounded=True).fit(tr)

    def prep(df: DataFrame) -> DataFrame:
        return df.withColumn("features", F.array(*[scaler.scaled(c) for c in cols]))

    return prep(tr), [prep(o) for o in others]


def _fit_predict(tr: DataFrame, rows: DataFrame, width: int, alpha: float) -> DataFrame:
    b0, coef = M.fit_linear(tr, "features", LABEL, width, alpha)[None]
    return rows.withColumn("prediction", M.linear_prediction("features", b0, coef))


def cv_linear(train: DataFrame, costs: DataFrame, cols: list[str], alpha: float,
              folds: int = 5, seed: int = 42) -> list[tuple[int, int, float]]:
    """(fold, held-out rows, RMSPE) with features, scaler and model refitted per fold."""
    fold = FE.fold_column("ID", seed, folds)
    tagged = train.withColumn("_fold", fold).persist()
    out = []
    for k in range(folds):
        fit_rows = tagged.where(F.col("_fold") != k)
        held = tagged.where(F.col("_fold") == k)
        tr, (ho,) = linear_design(fit_rows, [held], costs, cols)
        per = M.per_id(_fit_predict(tr, ho, len(cols), alpha))
        scored = held.select("ID", LABEL).join(per, "ID", "left")
        row = scored.agg(rmspe(LABEL, "prediction").alias("r"), F.count(F.lit(1)).alias("n")).collect()[0]
        out.append((k, int(row.n), row.r))
    tagged.unpersist()
    return out


def cross_validate(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Five-fold RMSPE of a ridge model on the six cost and share features."""
    train, _, costs, _ = _inputs(spark, data_dir)
    folds = cv_linear(train, costs, LINEAR_CV_FEATURES, alpha)
    scores = np.array([r for _, _, r in folds], dtype=float)
    rows = [(k, n, r, None) for k, n, r in folds]
    rows.append((-1, sum(n for _, n, _ in folds), float(scores.mean()), float(scores.std())))
    return spark.createDataFrame(rows, "fold int, n long, rmspe double, std double")


def _holdout_parts(train: DataFrame):
    split = FE.holdout_column("ID")
    return train.where(split == "train"), train.where(split == "validation")


def salary_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four features, least squares against ridge on a 20% holdout, floor 1000."""
    train, test, costs, truth = _inputs(spark, data_dir)
    fit_rows, held = _holdout_parts(train)
    tr, (ho, te) = linear_design(fit_rows, [held, test], costs, BASELINE_FEATURES)
    width = len(BASELINE_FEATURES)
    candidates, report = {}, []
    for name, alpha in (("linear", 0.0), ("ridge", 1.0)):
        b0, coef = M.fit_linear(tr, "features", LABEL, width, alpha)[None]
        scored = ho.withColumn("p", M.linear_prediction("features", b0, coef))
        stats = scored.agg(rmspe(LABEL, "p").alias("rmspe"), *regression_metrics(LABEL, "p")).collect()[0]
        candidates[name] = (stats.rmspe, b0, coef)
        report += [(f"holdout {name}", score, stats[score]) for score in ("rmspe", "rmse", "r2")]
    winner = min(candidates, key=lambda n: (candidates[n][0], list(candidates).index(n)))
    _, b0, coef = candidates[winner]
    pred = te.withColumn("prediction", M.linear_prediction("features", b0, coef))
    out = M.per_id(pred).select("ID", M.floored("prediction", 1000.0).alias(LABEL))
    return _publish(spark, "salary_baseline", out, truth, report, out_dir)


def salary_linear_cv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six features, five-fold RMSPE, least squares refitted on all rows, floor 1000."""
    train, test, costs, truth = _inputs(spark, data_dir)
    folds = cv_linear(train, costs, LINEAR_CV_FEATURES, 0.0)
    tr, (te,) = linear_design(train, [test], costs, LINEAR_CV_FEATURES)
    b0, coef = M.fit_linear(tr, "features", LABEL, len(LINEAR_CV_FEATURES))[None]
    ranked = sorted(zip(LINEAR_CV_FEATURES, coef), key=lambda t: -abs(t[1]))
    report = [*_fold_scores([r for _, _, r in folds]), *(("coefficients", name, c) for name, c in ranked)]
    pred = te.withColumn("prediction", M.linear_prediction("features", b0, coef))
    out = M.per_id(pred).select("ID", M.floored("prediction", 1000.0).alias(LABEL))
    return _publish(spark, "salary_linear_cv", out, truth, report, out_dir)


# --------------------------------------------------------------------------
# Principal-component recipes
# --------------------------------------------------------------------------

def pca_design(fit_rows: DataFrame, apply_rows: list[DataFrame], costs: DataFrame,
               columns: list[str], k: int = 5):
    """State medians, median-filled, centred and projected on k components,
    standardised, then role and country indicators (missing is a level).

    Everything is fitted on ``fit_rows``; returns (fit frame, applied frames, input names).
    """
    from scorewell.operators.unsupervised import CentredPCA
    tr = FE.state_rollup_enrich(fit_rows, costs, columns)
    others = [FE.state_rollup_enrich(r, costs, columns) for r in apply_rows]
    medians = {c: (0.0 if v is None else v)
               for c, v in FE.column_medians(tr, columns, bounded=True).items()}
    tr, others = FE.fill_with(tr, medians), [FE.fill_with(o, medians) for o in others]
    pca = CentredPCA(columns, k).fit(tr)
    pcs = [f"pc_{i}" for i in range(1, len(pca.components) + 1)]
    tr = tr.select("*", *pca.project("pc_"))
    others = [o.select("*", *pca.project("pc_")) for o in others]
    scaler = FE.MedianScaler(pcs, bounded=True).fit(tr)
    roles = FE.sorted_levels(tr, "role", missing="missing")
    countries = FE.sorted_levels(tr, "country", missing="missing")

    def prep(df: DataFrame) -> DataFrame:
        return df.withColumn("features", F.concat(
            F.array(*[scaler.scaled(c) for c in pcs]),
            FE.one_hot(F.coalesce(F.col("role"), F.lit("missing")), roles),
            FE.one_hot(F.coalesce(F.col("country"), F.lit("missing")), countries)))

    inputs = [*pcs, *(f"role {x}" for x in roles), *(f"country {x}" for x in countries)]
    return prep(tr), [prep(o) for o in others], inputs


def salary_pca_ridge(spark: SparkSession, data_dir: str, alpha: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Components of state medians plus indicators, ridge, holdout and fold RMSPE, refit."""
    train, test, costs, truth = _inputs(spark, data_dir)
    cols = SF.STATE_COLUMNS_10
    fit_rows, held = _holdout_parts(train)
    tr, (ho,), inputs = pca_design(fit_rows, [held], costs, cols)
    ho_rmspe = M.holdout_rmspe(_fit_predict(tr, ho, len(inputs), alpha), LABEL, "prediction")
    tagged = train.withColumn("_fold", FE.fold_column("ID"))
    fold_scores = []
    for k in range(5):
        ftr, (fho,), inputs = pca_design(tagged.where(F.col("_fold") != k),
                                         [tagged.where(F.col("_fold") == k)], costs, cols)
        fold_scores.append(M.holdout_rmspe(_fit_predict(ftr, fho, len(inputs), alpha), LABEL, "prediction"))
    report = [("holdout", "rmspe", ho_rmspe), *_fold_scores(fold_scores)]
    tr, (te,), inputs = pca_design(train, [test], costs, cols)
    pred = _fit_predict(tr, te, len(inputs), alpha)
    out = M.per_id(pred).select("ID", F.col("prediction").alias(LABEL))
    return _publish(spark, "salary_pca_ridge", out, truth, report, out_dir)


def salary_pca_mlp(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Components of 15 state-median columns plus indicators into a 32-32 network.

    The final network, a holdout network and five fold networks train in
    the same epoch passes; predictions are floored at 0.
    """
    train, test, costs, truth = _inputs(spark, data_dir)
    tr, (te,), inputs = pca_design(train, [test], costs, SF.STATE_COLUMNS_15)
    stats = tr.agg(F.avg(LABEL).alias("m"), F.stddev_pop(LABEL).alias("s")).collect()[0]
    mu, sd = stats.m, (stats.s or 1.0)
    frame = (tr.withColumn("y", (F.col(LABEL) - mu) / sd)
             .withColumn("_valid", F.pmod(F.xxhash64(F.lit(seed), F.col("ID")), F.lit(10)) == 0)
             .withColumn("_fold", FE.fold_column("ID"))
             .withColumn("_hold", FE.holdout_column("ID") == "validation"))
    frame = frame.withColumn("_th", ~F.col("_hold")).withColumn("_vh", ~F.col("_hold") & F.col("_valid"))
    configs = [NN.MLPConfig(name="final", seed=seed),
               NN.MLPConfig(name="holdout", seed=seed, train_mask="_th", valid_mask="_vh")]
    for k in range(5):
        frame = frame.withColumn(f"_t{k}", F.col("_fold") != k).withColumn(
            f"_v{k}", (F.col("_fold") != k) & F.col("_valid"))
        configs.append(NN.MLPConfig(name=f"fold{k}", seed=seed, train_mask=f"_t{k}", valid_mask=f"_v{k}"))
    states = NN.train_many(frame, configs, len(inputs))
    names = [f"_p{i}" for i in range(len(states))]
    scored = NN.predict_frame(frame.select("features", LABEL, "_fold", "_hold"), states[1:], names[1:])
    sc = scored.agg(
        rmspe(F.when(F.col("_hold"), F.col(LABEL)), F.col("_p1") * sd + mu).alias("holdout"),
        *[rmspe(F.when(F.col("_fold") == k, F.col(LABEL)), F.col(f"_p{k + 2}") * sd + mu).alias(f"f{k}")
          for k in range(5)]).collect()[0]
    report = [("holdout", "rmspe", sc.holdout), *_fold_scores([sc[f"f{k}"] for k in range(5)]),
              *(("first-layer weights", name, weight) for name, weight in NN.first_layer_importance(states[0], inputs))]
    pred = NN.predict_frame(te.select("ID", "features"), [states[0]], ["_p"])
    out = M.per_id(pred.select("ID", (F.col("_p") * sd + mu).alias("prediction")))
    out = out.select("ID", M.floored("prediction", 0.0).alias(LABEL))
    return _publish(spark, "salary_pca_mlp", out, truth, report, out_dir)


# --------------------------------------------------------------------------
# Distillation recipes
# --------------------------------------------------------------------------

def salary_distill_linear(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two early-stopped boosted teachers, four linear students, best student written."""
    train, test, costs, truth = _inputs(spark, data_dir)
    fit_rows, held = _holdout_parts(train)
    cols = SF.ENHANCED_FEATURES
    tr, te_all = SF.enhanced_frames(fit_rows, held.unionByName(test, allowMissingColumns=True), costs)
    held_out = te_all.where(F.col(LABEL).isNotNull())
    rows = pack_rows(tr, held_out, cols)
    deep = boost(rows, held_out, cols)
    leafy = boost(rows, held_out, cols, seed=43, **LEAF_LIMITED)
    rows.blocks.unpersist()
    imp = (deep.importance() + leafy.importance()) / 2

    def with_teachers(df: DataFrame) -> DataFrame:
        return predict_all(df, {"t1": deep, "t2": leafy}).withColumn("t_mean", (F.col("t1") + F.col("t2")) / 2).withColumn(
            "weighted_sum", sum((F.col(c) * float(w) for c, w in zip(cols, imp)), F.lit(0.0)))

    tr_t = with_teachers(tr)
    all_t = with_teachers(te_all)
    valid_t = all_t.where(F.col(LABEL).isNotNull())
    report = [("teachers", "rounds deep", len(deep.trees)), ("teachers", "rounds leaf-limited", len(leafy.trees))]
    for name, col in (("deep", "t1"), ("leaf-limited", "t2"), ("mean", "t_mean")):
        report.append(("teachers", f"rmspe {name}", M.holdout_rmspe(valid_t, LABEL, col)))
    student_cols = cols + ["t1", "t2", "t_mean", "weighted_sum"]
    scaler = FE.MedianScaler(student_cols).fit(tr_t)
    feats = F.array(*[scaler.scaled(c) for c in student_cols])
    tr_s = tr_t.withColumn("features", feats).withColumn("soft", 0.7 * F.col(LABEL) + 0.3 * F.col("t_mean"))
    all_s = all_t.withColumn("features", feats)
    students = {}
    for target in (LABEL, "soft"):
        for kind, alpha in (("linear", 0.0), ("ridge", 1.0)):
            b0, coef = M.fit_linear(tr_s, "features", target, len(student_cols), alpha)[None]
            score = M.holdout_rmspe(all_s.where(F.col(LABEL).isNotNull()).withColumn(
                "p", M.linear_prediction("features", b0, coef)), LABEL, "p")
            students[f"{kind}-{'hard' if target == LABEL else 'soft'}"] = (score, b0, coef)
            report.append(("students", f"rmspe {kind} on {target}", score))
    best = min(students, key=lambda n: (students[n][0], list(students).index(n)))
    _, b0, coef = students[best]
    report.append(("students", f"rmspe best: {best}", students[best][0]))
    test_rows = all_s.where(F.col(LABEL).isNull())
    pred = test_rows.withColumn("prediction", M.linear_prediction("features", b0, coef))
    out = M.per_id(pred).select("ID", M.floored("prediction", 1000.0).alias(LABEL))
    return _publish(spark, "salary_distill_linear", out, truth, report, out_dir)


def salary_distill_mlp(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Forest and boosted teachers, seven neural students, best student written.

    Students: the base network, three weight penalties on the label, and
    three blends alpha * label + (1 - alpha) * teacher mean; all train in the
    same epoch passes. The report has the teacher-student RMSPE gap.
    """
    train, test, costs, truth = _inputs(spark, data_dir)
    fit_rows, held = _holdout_parts(train)
    cols = DISTILL_MLP_FEATURES
    tr, rest = SF.enhanced_frames(fit_rows, held.unionByName(test, allowMissingColumns=True), costs)
    forest, boosted = _forest_and_boosted(tr, cols)

    def with_teachers(df: DataFrame) -> DataFrame:
        return predict_all(df.select("ID", LABEL, *cols), {"t1": forest, "t2": boosted}).withColumn("t_mean", (F.col("t1") + F.col("t2")) / 2)

    tr_t, rest_t = with_teachers(tr), with_teachers(rest)
    student_cols = cols + ["t1", "t2", "t_mean"]
    # Equal inputs have equal teacher outputs, so the medians' values are bounded by the places and roles.
    tr_s, (rest_s,), (mu, sd) = scaled_frames(tr_t, [rest_t], student_cols, bounded=True)
    blends = [0.5, 0.7, 0.9]
    for a in blends:
        tr_s = tr_s.withColumn(f"y_{int(a * 10)}", (a * F.col(LABEL) + (1 - a) * F.col("t_mean") - mu) / sd)
    configs = [NN.MLPConfig(name="base", alpha=0.01, seed=seed)]
    configs += [NN.MLPConfig(name=f"penalty-{p}", alpha=p, seed=seed + i + 1)
                for i, p in enumerate([0.001, 0.01, 0.1])]
    configs += [NN.MLPConfig(name=f"blend-{a}", target=f"y_{int(a * 10)}", seed=seed + 10 + i)
                for i, a in enumerate(blends)]
    states = NN.train_many(tr_s, configs, len(student_cols))
    names = [f"_s{i}" for i in range(len(states))]
    scored = NN.predict_frame(rest_s.select("ID", "features", LABEL, "t_mean"), states, names)
    valid = scored.where(F.col(LABEL).isNotNull())
    row = valid.agg(rmspe(LABEL, "t_mean").alias("teacher"),
                    *[rmspe(F.col(LABEL), F.col(n) * sd + mu).alias(n) for n in names]).collect()[0]
    best = min(range(len(names)), key=lambda i: (row[names[i]], i))
    report = [("teachers", "rmspe mean", row.teacher),
              *(("students", f"rmspe {c.name}", row[n]) for c, n in zip(configs, names)),
              ("students", f"gap of {configs[best].name} to its teachers", row[names[best]] - row.teacher)]
    test_rows = scored.where(F.col(LABEL).isNull())
    out = M.per_id(test_rows.select("ID", (F.col(names[best]) * sd + mu).alias("prediction")))
    out = out.select("ID", M.floored("prediction", 1000.0).alias(LABEL))
    return _publish(spark, "salary_distill_mlp", out, truth, report, out_dir)


# --------------------------------------------------------------------------
# Stacking
# --------------------------------------------------------------------------

STACK_NUMERIC = ["col_index", "cluster", "gdp_ppp", "tech_score", "wealth_index", "role_count"]


def stack_features(train: DataFrame, rows: list[DataFrame], costs: DataFrame, facts: DataFrame,
                   seed: int = 42) -> tuple[DataFrame, list[DataFrame], list[str]]:
    """Cost index and cost cluster rolled up state -> country -> fallback, country
    facts, department indicators and role counts, fitted on ``train``."""
    from scorewell.operators.unsupervised import assign_clusters, best_kmeans
    index = FE.cost_index_table(costs)
    filled = FE.filled_costs(costs)
    kept = [c for c in FE.COST_COLUMNS if c in filled.columns]
    model, _ = best_kmeans(filled, kept, k=8, starts=10, seed=seed)
    clusters = assign_clusters(filled, model, kept).select(*FE.LOCATION, F.col("cluster").cast("double"))
    counts = FE.FrequencyEncoder("role", counts=True).fit(train)
    depts = sorted(set(FE.DEPARTMENTS.values()) | {"Other"})

    def build(df: DataFrame) -> DataFrame:
        out = FE.hierarchical_value(df, index, "col_index").drop("level")
        out = FE.hierarchical_value(out, clusters, "cluster", default=F.lit(4.0)).drop("level")
        # Cluster numbers rolled up by median are truncated back to whole clusters.
        out = out.withColumn("cluster", F.col("cluster").cast("int").cast("double"))
        out = FE.macro_enrich(out, facts)
        out = counts.transform(out, "role_count").withColumn("role_count", F.col("role_count").cast("double"))
        return out.withColumn("dept", FE.one_hot(FE.department("role"), depts))

    tr = build(train)
    others = [build(r) for r in rows]
    scaler = FE.MedianScaler(STACK_NUMERIC, bounded=True).fit(tr)

    def prep(df: DataFrame) -> DataFrame:
        return df.withColumn("features", F.concat(F.array(*[scaler.scaled(c) for c in STACK_NUMERIC]),
                                                  F.col("dept")))

    return prep(tr), [prep(o) for o in others], STACK_NUMERIC + [f"dept_{d}" for d in depts]


def salary_stacked(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42,
                   out_dir: str | None = None) -> DataFrame:
    """Out-of-fold ridge and forest predictions under a ridge meta-model.

    Each training row gets exactly one out-of-fold prediction per base model
    (from the model that did not see its fold); test predictions average
    the fold models; the meta-model (alpha 1) is fitted on the out-of-fold
    predictions.
    """
    train, test, costs, truth = _inputs(spark, data_dir)
    facts = read_table(spark, data_dir, "country_facts")
    tr, (te,), names = stack_features(train, [test], costs, facts, seed)
    width = len(names)
    tr = tr.withColumn("_fold", FE.fold_column("ID", seed, folds))
    tr = tr.select("*", *[F.get(F.col("features"), i).alias(f"_f{i}") for i in range(width)])
    te = te.select("*", *[F.get(F.col("features"), i).alias(f"_f{i}") for i in range(width)])
    fcols = [f"_f{i}" for i in range(width)]
    tr = tr.persist()
    oof_parts, test_parts = [], []
    for k in range(folds):
        fit_rows, held = tr.where(F.col("_fold") != k), tr.where(F.col("_fold") == k)
        b0, coef = M.fit_linear(fit_rows, "features", LABEL, width, 1.0)[None]
        forest = grow_forest(fit_rows, fcols, trees=50, depth=8, seed=seed + k)
        oof_parts.append(forest.predict(held, "b_forest").select(
            "ID", LABEL, "b_forest", M.linear_prediction("features", b0, coef).alias("b_ridge")))
        test_parts.append(forest.predict(te, "b_forest").select(
            "ID", F.lit(k).alias("_k"), "b_forest", M.linear_prediction("features", b0, coef).alias("b_ridge")))
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    oof = oof.withColumn("meta", F.array("b_ridge", "b_forest"))
    m0, mcoef = M.fit_linear(oof, "meta", LABEL, 2, 1.0)[None]
    report = [(part, name, value) for name, weight in zip(("ridge", "forest"), mcoef) for part, value in (
        ("out of fold rmspe", M.holdout_rmspe(oof, LABEL, f"b_{name}")), ("weights", weight))]
    tests = test_parts[0]
    for p in test_parts[1:]:
        tests = tests.unionByName(p)
    avg = tests.groupBy("ID").agg(F.array(F.avg("b_ridge"), F.avg("b_forest")).alias("meta"))
    out = avg.select("ID", M.linear_prediction("meta", m0, mcoef).alias(LABEL))
    result = _publish(spark, "salary_stacked", out, truth, report, out_dir)
    tr.unpersist()
    return result
