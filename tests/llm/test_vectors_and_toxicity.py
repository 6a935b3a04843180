"""Whitening, hard negatives and toxicity against NumPy, brute force and held-out labels.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewell.llm.hard_negatives import NormIndex, mine_hard_negatives
from scorewell.llm.toxicity import NgramReader, fit_toxicity_model, toxicity_score
from scorewell.llm.whitening import Spectrum, fit_whitening, solve_secular, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, id string, anchor_id string"


def vectors(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], SCHEMA)


def test_secular_roots_are_eigenvalues():
    random_ = np.random.default_rng(1)
    d, z = np.sort(random_.normal(size=9)), random_.normal(size=9) * 10.0 ** random_.integers(-6, 2, 9)
    values, turned = solve_secular(d, z)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(np.diag(d) + np.outer(z, z)), rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(turned.T @ turned, np.eye(9), atol=1e-12)


@pytest.mark.parametrize("width, n", [(1, 10), (6, 3), (6, 400)])
def test_rank_one_updates_give_the_scatter_matrix(width, n):
    rows = np.random.default_rng(2).normal(size=(n, width)) + 1000
    rows[:, -1] = 5  # a constant entry
    one, other = Spectrum(width), Spectrum(width)
    one.add_rows(rows[:n // 3])
    other.add_rows(rows[n // 3:])
    one.merge(other)
    expected = (rows - rows.mean(axis=0)).T @ (rows - rows.mean(axis=0))
    assert one.n == n
    np.testing.assert_allclose((one.vectors * one.values) @ one.vectors.T, expected, atol=1e-8)


def test_whitening_equals_numpy_far_from_zero(spark):
    rows = np.random.default_rng(3).integers(-50, 50, (300, 5)) * [1, 2, 3, 4, 5] + 1_000_000
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0], 1), (902, [float("nan")] * 5, 1), (903, [float("inf")] * 5, 1)]
    table = vectors(spark, [(i, [float(x) for x in v], 0) for i, v in enumerate(rows)] + odd)
    fitted = fit_whitening(table, max_components=3)
    found = {r.id: r for r in whiten(table, fitted).collect()}
    assert sorted(found) == list(range(300))
    centred = rows - rows.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ basis[:, :-4:-1] / np.sqrt(values[:-4:-1])
    whitened = np.array([found[i].whitened for i in range(300)])
    np.testing.assert_allclose(np.abs(whitened), np.abs(expected), atol=1e-10)
    np.testing.assert_allclose(whitened.T @ whitened / 300, np.eye(3), atol=1e-12)
    assert fitted.identity_error < 1e-12
    assert [found[i].deviation for i in range(300)] == ((300 * rows - rows.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_or_rows(spark):
    same = vectors(spark, [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0)])
    assert [(r.whitened, r.deviation) for r in whiten(same, fit_whitening(same)).collect()] == [([], 0)] * 2
    assert whiten(same.where("false"), fit_whitening(same.where("false"))).count() == 0
    longer = vectors(spark, [(1, [1.0], 0), (2, [1.0, 4.0], 0), (3, [], 0)])
    assert [len(r.whitened) for r in whiten(longer, fit_whitening(longer)).collect()] == [2, 2, 2]


def test_norm_index_finds_all_pairs_above_a_threshold():
    random_ = np.random.default_rng(4)
    rows = np.floor(random_.normal(size=(500, 20)) * np.geomspace(200, 1, 20))
    anchors, least = rows[:30], np.linspace(-1e4, 9e4, 30)
    anchor, row, score = NormIndex(np.arange(500), np.zeros(500), rows).search(anchors, least)
    scores = anchors @ rows.T
    assert set(zip(anchor, row)) == set(zip(*np.nonzero(scores >= least[:, None])))
    assert (scores[anchor, row] == score).all()


def best_by_hand(rows, anchor_ids):
    usable = [(i, np.floor(256 * np.array(v)), label) for i, v, label in rows
              if v is not None and label is not None and None not in v and np.isfinite(v).all()]
    out = []
    for i, v, label in usable:
        if i not in anchor_ids:
            continue
        ranked = sorted((-int(v @ w), j, other) for j, w, other in usable if j != i)
        for p, positive, _ in [x for x in ranked if x[2] == label][:5]:
            near = [x for x in ranked if x[2] != label and -80 * p <= -100 * x[0] <= -100 * p][:5]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + random_.normal(size=6) * 0.4).tolist(), int(random_.integers(3))) for i in range(200)]
    rows += [(200 + i, rows[0][1], i % 3) for i in range(40)]  # copies, all tied
    rows += [(300, None, 1), (301, [None] * 6, 1), (302, [float("nan")] * 6, 1), (303, rows[1][1], None), (310, [0.0] * 6, 1)]
    found = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0)
    expected = best_by_hand(rows, set(range(0, 400, 10)))
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected
    assert mine_hard_negatives(vectors(spark, rows).where("false"), F.lit(True)).count() == 0


def test_ngrams_are_a_set_whatever_the_block():
    reader = NgramReader()
    text = "".join(random.Random(6).choices("abcdefgh ", k=150_000))
    found = reader.read(text)
    assert len(set(found)) == len(found)
    assert set(found) == set(reader.read(text + " " + text[:-1])) & set(found)
    assert set(reader.read("Ab CD")) == set(reader.read("ab cd"))
    assert len(reader.read(None)) == 0


def test_toxic_texts_are_told_apart(spark):
    random_ = random.Random(7)
    words = ["".join(random_.choices("aeioulmnrst", k=random_.randint(2, 8))) for _ in range(300)]

    def text(i):
        chosen = random_.choices(words, k=random_.choice([20, 200, 2000]))
        return " ".join(chosen[:10] + ["blockhead"] * (i % 3 == 0) + chosen[10:])

    rows = [(i, text(i), "x", i % 3 == 0) for i in range(600)] + [(600, None, "x", False), (601, "", "x", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string, insult boolean")
    labels = docs.where("doc_id < 300").select("doc_id", F.col("insult").cast("int").alias("toxic"), F.lit("y").alias("text"))
    odd_labels = spark.createDataFrame([(1000, 1, "y"), (5, None, "y"), (None, 1, "y")], labels.schema)
    model = fit_toxicity_model(docs, labels.union(odd_labels))
    scored = docs.select("doc_id", "insult", toxicity_score(docs["text"], model).alias("score")).collect()
    assert all((r.score >= 0.7) == r.insult for r in scored if r.doc_id >= 300)
    one_label = fit_toxicity_model(docs, labels.where("toxic = 0"))
    assert {toxic < 0.01 for toxic, in docs.select(toxicity_score(docs["text"], one_label)).collect()} == {True}
    assert fit_toxicity_model(docs.where("false"), labels.where("false")).score(np.zeros(0, np.int64)) == 0.5
