"""Classic learners over many small labelled datasets.

Everything here is keyed by ``dataset_id`` and expressed with native
expressions and grouped aggregates: class statistics are partial
aggregates, votes are in-row array expressions, and the nearest-neighbour
search visits grid cells rather than every training point of a dataset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell.functions.vectors import has_null, sigmoid, vector_angle


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


# --------------------------------------------------------------------------
# Angles and votes
# --------------------------------------------------------------------------

def pair_angles(pairs: DataFrame) -> DataFrame:
    """Angle in degrees between ``v1`` and ``v2`` of every pair."""
    return pairs.select("pair_id", "dimension", vector_angle("v1", "v2").alias("angle"))


def mean_pair_angle(pairs: DataFrame) -> DataFrame:
    """Mean non-null angle per dimension, with the count of usable pairs."""
    return pair_angles(pairs).groupBy("dimension").agg(
        F.count("angle").alias("n"), F.avg("angle").alias("mean_angle"))


def majority_label(labels: Column | str) -> Column:
    """Struct ``(label, votes)`` of the most frequent non-null element.

    Ties go to the label whose first occurrence comes earliest: the distinct
    labels keep first-occurrence order and the first maximal count wins.
    Computed inside the row, so no shuffle is needed.
    """
    kept = F.filter(_c(labels), lambda x: x.isNotNull())
    distinct = F.array_distinct(kept)
    counts = F.transform(distinct, lambda lab: F.size(F.filter(kept, lambda x: x == lab)))
    best = F.array_max(counts)
    at = F.array_position(counts, best)
    ok = _c(labels).isNotNull() & (F.size(kept) > 0)
    return F.struct(F.when(ok, F.element_at(distinct, at.cast("int"))).alias("label"),
                    F.when(ok, best).cast("int").alias("votes"))


def majority_vote(cases: DataFrame, labels_col: str = "labels") -> DataFrame:
    v = majority_label(labels_col)
    return cases.select("case_id", v["label"].alias("label"), v["votes"].alias("votes"))


# --------------------------------------------------------------------------
# Point tables
# --------------------------------------------------------------------------

def stack_labelled(frames: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Bag union of row sets by column name, each tagged with its label."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(label, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def usable_points(points: DataFrame, width: int | None = None) -> Column:
    """Features present and free of nulls and NaN (and of ``width`` when given)."""
    f = F.col("features")
    cond = f.isNotNull() & ~has_null(f) & ~F.exists(f, F.isnan)
    if width is not None:
        cond = cond & (F.size(f) == width)
    return cond


def class_centroids(points: DataFrame) -> DataFrame:
    """Mean first and second feature and count per (dataset, label)."""
    train = points.where((F.col("split") == "train") & F.col("label").isNotNull()
                         & F.col("features").isNotNull())
    return train.groupBy("dataset_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.get(F.col("features"), 0)).alias("mean_x"),
        F.avg(F.get(F.col("features"), 1)).alias("mean_y"))


def standard_scale(points: DataFrame) -> DataFrame:
    """Scale query points by their dataset's training mean and population deviation.

    The fit is one grouped aggregate per (dataset, position); it is folded
    into one array of statistics per dataset and joined to the query rows,
    which are scaled in-row. A deviation of 0 becomes 1.
    """
    train = points.where((F.col("split") == "train") & F.col("features").isNotNull())
    exploded = train.select("dataset_id", F.posexplode("features").alias("pos", "x"))
    stats = exploded.groupBy("dataset_id", "pos").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    per_ds = stats.groupBy("dataset_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "pos", F.struct("mean", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))
                            .alias("sd"))))).alias("stats"))
    query = points.where((F.col("split") == "query") & F.col("features").isNotNull())
    joined = query.select("point_id", "dataset_id", "features").join(per_ds, "dataset_id", "left")
    scaled = F.transform(
        F.col("features"),
        lambda x, i: (x - F.element_at(F.col("stats"), i)["mean"])
        / F.element_at(F.col("stats"), i)["sd"])
    return joined.select("point_id", "dataset_id",
                         F.when(F.col("stats").isNull(),
                                F.transform("features", lambda x: F.lit(None).cast("double")))
                         .otherwise(scaled).alias("scaled"))


# --------------------------------------------------------------------------
# Gaussian naive Bayes
# --------------------------------------------------------------------------

def gaussian_nb(points: DataFrame, kind: str = "bayes3", width: int = 3) -> DataFrame:
    """Unsmoothed Gaussian naive Bayes per dataset, argmax with ties to the smaller label.

    Class statistics (count, mean and population variance per feature) are
    one grouped aggregate. A class with a zero variance is skipped. Each
    query row meets only its own dataset's classes.
    """
    base = points.where(F.col("kind") == kind)
    train = base.where((F.col("split") == "train") & F.col("label").isNotNull()
                       & usable_points(base, width))
    f = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(width):
        aggs += [F.avg(F.get(f, i)).alias(f"m{i}"), F.var_pop(F.get(f, i)).alias(f"v{i}")]
    classes = train.groupBy("dataset_id", "label").agg(*aggs)
    classes = classes.withColumn(
        "prior", F.col("n") / F.sum("n").over(Window.partitionBy("dataset_id")))
    usable = F.lit(True)
    for i in range(width):
        usable = usable & (F.col(f"v{i}") > 0)
    classes = classes.where(usable).select(
        "dataset_id", F.col("label").alias("cls"), "prior",
        *[F.col(f"m{i}") for i in range(width)], *[F.col(f"v{i}") for i in range(width)])
    query = base.where((F.col("split") == "query") & usable_points(base, width)).select(
        "point_id", "dataset_id", "features")
    scored = query.join(classes, "dataset_id", "left")
    score = F.log(F.col("prior"))
    for i in range(width):
        v = F.col(f"v{i}")
        score = score - 0.5 * F.log(F.lit(2 * math.pi) * v) - F.pow(F.get(f, i) - F.col(f"m{i}"), 2) / (2 * v)
    scored = scored.withColumn("score", F.when(F.col("cls").isNotNull(), score))
    best = scored.groupBy("point_id", "dataset_id").agg(
        F.min_by("cls", F.when(F.col("cls").isNotNull(),
                               F.struct((-F.col("score")).alias("s"), F.col("cls")))).alias("label"))
    return best


# --------------------------------------------------------------------------
# Fixed-weight sigmoid network
# --------------------------------------------------------------------------

def fixed_network_weights() -> tuple[list[list[float]], list[list[float]], list[float]]:
    """Starting weights of the 5-2-3-1 network, from a closed-form rule.

    W1[i][j] = ((i + 2j) mod 5 - 2) / 10 (5 x 2), W2[i][j] = ((2i + j) mod 3 - 1) / 5
    (2 x 3), W3[i] = (i - 1) / 4 (3 x 1); all biases are 0.
    """
    w1 = [[((i + 2 * j) % 5 - 2) / 10 for j in range(2)] for i in range(5)]
    w2 = [[((2 * i + j) % 3 - 1) / 5 for j in range(3)] for i in range(2)]
    w3 = [(i - 1) / 4 for i in range(3)]
    return w1, w2, w3


def network_forward(points: DataFrame, kind: str = "network5") -> DataFrame:
    """Forward pass with fixed weights as plain column arithmetic."""
    w1, w2, w3 = fixed_network_weights()
    rows = points.where((F.col("kind") == kind) & usable_points(points, 5))
    x = [F.get(F.col("features"), i) for i in range(5)]
    h1 = [sigmoid(sum((x[i] * w1[i][j] for i in range(5)), F.lit(0.0))) for j in range(2)]
    staged = rows.select("point_id", *[h.alias(f"h1_{j}") for j, h in enumerate(h1)])
    h2 = [sigmoid(sum((F.col(f"h1_{i}") * w2[i][j] for i in range(2)), F.lit(0.0)))
          for j in range(3)]
    staged = staged.select("point_id", "h1_0", "h1_1", *[h.alias(f"h2_{j}") for j, h in enumerate(h2)])
    y = sum((F.col(f"h2_{i}") * w3[i] for i in range(3)), F.lit(0.0))
    return staged.select("point_id", F.array("h1_0", "h1_1").alias("h1"),
                         F.array("h2_0", "h2_1", "h2_2").alias("h2"), y.alias("y_hat"))


# --------------------------------------------------------------------------
# k nearest neighbours on a grid
# --------------------------------------------------------------------------

def knn_classify(points: DataFrame, k: int = 7, kind: str = "movies",
                 probe_radii: tuple[int, ...] = (1, 2, 4, 8)) -> DataFrame:
    """Majority label of the k nearest training points of the same dataset.

    Exact search without pairing every query with every training point of
    its dataset. Training points are bucketed into square cells of width h,
    sized so a cell holds about k points. Per query, the per-cell counts
    give the smallest probe ring r (Chebyshev cell distance) holding at least
    k points; all of those lie within (r + 1) h sqrt(2), so the k nearest lie
    in the ring R = ceil((r + 1) sqrt(2)), and one candidate join over that
    ring is exact. Only queries farther than the widest probe from k points
    (or in datasets with at most k points) scan their whole dataset. Ties in
    distance go to the smaller point_id; vote ties to the label met first.
    """
    base = points.where(F.col("kind") == kind)
    train = base.where((F.col("split") == "train") & F.col("label").isNotNull()
                       & usable_points(base, 2)).select(
        "dataset_id", F.col("point_id").alias("tid"), "label",
        F.get(F.col("features"), 0).alias("tx"), F.get(F.col("features"), 1).alias("ty"))
    all_queries = base.where(F.col("split") == "query").select(
        "dataset_id", F.col("point_id").alias("qid"), usable_points(base, 2).alias("usable"),
        F.get(F.col("features"), 0).alias("qx"), F.get(F.col("features"), 1).alias("qy"))

    # The middle nine tenths set the cells' size, so far outliers do not widen them.
    span = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))
    edge = lambda c, share: F.percentile_approx(c, share, 1000)
    grid = train.groupBy("dataset_id").agg(
        edge("tx", 0.05).alias("minx"), edge("tx", 0.95).alias("maxx"),
        edge("ty", 0.05).alias("miny"), edge("ty", 0.95).alias("maxy"), F.count(F.lit(1)).alias("ntrain"))
    grid = grid.select("dataset_id", "minx", "miny", "ntrain",
                       F.when(span > 0, span * F.sqrt(F.lit(float(k)) / F.col("ntrain")))
                       .otherwise(F.lit(1.0)).alias("h"))
    cells = train.join(grid, "dataset_id").select(
        "dataset_id", "tid", "label", "tx", "ty",
        F.floor((F.col("tx") - F.col("minx")) / F.col("h")).alias("cx"),
        F.floor((F.col("ty") - F.col("miny")) / F.col("h")).alias("cy"))
    counts = cells.groupBy("dataset_id", "cx", "cy").agg(F.count(F.lit(1)).alias("c"))
    queries = all_queries.where("usable").join(grid, "dataset_id").select(
        "dataset_id", "qid", "qx", "qy", "h", "ntrain",
        F.floor((F.col("qx") - F.col("minx")) / F.col("h")).alias("qcx"),
        F.floor((F.col("qy") - F.col("miny")) / F.col("h")).alias("qcy"))

    def ring(df: DataFrame, radius: Column) -> DataFrame:
        offsets = F.sequence(-radius, radius)
        return (df.withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
                .withColumn("cx", F.col("qcx") + F.col("dx"))
                .withColumn("cy", F.col("qcy") + F.col("dy")))

    widest = max(probe_radii)
    probed = ring(queries.where(F.col("ntrain") > k), F.lit(widest)).join(
        counts, ["dataset_id", "cx", "cy"])
    cheb = F.greatest(F.abs("dx"), F.abs("dy"))
    reach = probed.groupBy("qid").agg(*[
        F.sum(F.when(cheb <= r, F.col("c")).otherwise(0)).alias(f"n{r}") for r in probe_radii])
    probe = F.lit(None).cast("int")
    for r in sorted(probe_radii, reverse=True):
        probe = F.when(F.col(f"n{r}") >= k, F.lit(r)).otherwise(probe)
    reach = reach.select("qid", probe.alias("probe"))
    planned = queries.join(reach, "qid", "left").withColumn(
        "R", F.ceil((F.col("probe") + 1) * F.lit(math.sqrt(2.0))).cast("int"))

    near = ring(planned.where(F.col("R").isNotNull()), F.col("R")).join(
        cells, ["dataset_id", "cx", "cy"]).select("qid", "tid", "label", "tx", "ty", "qx", "qy")
    whole = planned.where(F.col("R").isNull()).select("dataset_id", "qid", "qx", "qy").join(
        cells.select("dataset_id", "tid", "label", "tx", "ty"), "dataset_id").select(
        "qid", "tid", "label", "tx", "ty", "qx", "qy")
    cands = near.unionByName(whole).withColumn(
        "d2", F.pow(F.col("tx") - F.col("qx"), 2) + F.pow(F.col("ty") - F.col("qy"), 2))
    w = Window.partitionBy("qid").orderBy("d2", "tid")
    top = (cands.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
           .groupBy("qid").agg(F.array_sort(F.collect_list(F.struct("rn", "label"))).alias("top")))
    vote = majority_label(F.transform("top", lambda t: t["label"]))
    voted = top.select("qid", vote["label"].alias("label"), vote["votes"].alias("votes"))
    return all_queries.join(voted, "qid", "left").select(
        F.col("qid").alias("point_id"), "dataset_id", "label", "votes")
