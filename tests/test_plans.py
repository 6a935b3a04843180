"""Physical-plan properties that keep the jobs cheap at large scale."""

from __future__ import annotations

import contextlib
import io
import re

from scorewell.operators import scoring
from scorewell.plans import exercises as E
from scorewell.plans import salary_features as S
from scorewell.sources.tables import read_table

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scoring_is_one_join_with_partial_aggregation(spark, sf_dir):
    subs, truth = read_table(spark, sf_dir, "submissions"), read_table(spark, sf_dir, "salary_truth")
    text = plan_text(scoring.score_entrants(subs, truth))
    tree = text.split("\n\n")[0]
    assert len(re.findall(r"Join", tree)) == 1
    assert len(re.findall(r"HashAggregate", tree)) >= 2          # partial before the shuffle
    assert not any(p in text for p in PYTHON_STAGES)
    assert "ReadSchema: struct<student_id:string,ID:bigint,salary_average:double,submitted_at" in text


def test_cost_join_is_broadcast_without_shuffling_rows(spark, sf_dir):
    text = plan_text(S.cost_enrich(spark, sf_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_question_filter_reaches_the_scan(spark, sf_dir):
    text = plan_text(E.check_votes(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(question,q2\)", text)


def test_vote_and_angle_logic_stays_in_the_jvm(spark, sf_dir):
    for df in (E.majority_vote(spark, sf_dir), E.pair_angles(spark, sf_dir)):
        text = plan_text(df)
        assert not any(p in text for p in PYTHON_STAGES)
        assert "Exchange" not in text                            # row-local, no shuffle
