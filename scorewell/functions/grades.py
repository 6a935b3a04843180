"""Competition grading expressions: tiers, labels, penalties and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper RMSPE bounds (inclusive) of tiers 1 to 6; anything above is tier 7.
TIER_BOUNDS = [10.0, 15.0, 20.0, 25.0, 30.0, 35.0]

# Grade label of each tier, 1 to 7.
TIER_LABELS = {1: "A+", 2: "A", 3: "B+", 4: "B", 5: "C+", 6: "C", 7: "F"}

# Multiplicative penalty factors on RMSPE.
PENALTY_NEGATIVE = 1.1          # any negative prediction
PENALTY_OUT_OF_RANGE = 1.05     # any prediction above 1,000,000 or below 1,000
PENALTY_LATE = 1.15             # last matched upload strictly after the deadline
PENALTY_CONSTANT = 1.2          # every prediction equal

RANGE_LOW = 1000.0
RANGE_HIGH = 1000000.0
DEFAULT_BASELINE = 25.0
DEFAULT_DEADLINE = "2026-03-14 23:59:59"


def tier(rmspe: Column) -> Column:
    """Tier 1 to 7 at inclusive bounds; null stays null."""
    expr = F.when(rmspe.isNull(), F.lit(None).cast("int"))
    for i, bound in enumerate(TIER_BOUNDS, start=1):
        expr = expr.when(rmspe <= bound, F.lit(i))
    return expr.otherwise(F.lit(len(TIER_BOUNDS) + 1))


def grade_label(tier_col: Column) -> Column:
    """A+ .. F from a tier number; null tier gives null."""
    expr = None
    for t, label in TIER_LABELS.items():
        expr = F.when(tier_col == t, F.lit(label)) if expr is None else expr.when(
            tier_col == t, F.lit(label))
    return expr


def baseline_ratio(rmspe: Column, baseline: float = DEFAULT_BASELINE) -> Column:
    """RMSPE over the baseline RMSPE (below 1 beats the baseline)."""
    if baseline <= 0:
        raise ValueError("baseline RMSPE must be positive")
    return rmspe / F.lit(float(baseline))


def inverse_score(rmspe: Column, max_score: float = 100.0) -> Column:
    return F.when(rmspe.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.lit(float(max_score)) - rmspe))


def penalty_rmspe(rmspe: Column, any_negative: Column, any_out_of_range: Column,
                  late: Column, constant: Column) -> Column:
    """Compound the penalty factors that apply onto the base RMSPE."""
    def factor(flag: Column, value: float) -> Column:
        return F.when(F.coalesce(flag, F.lit(False)), F.lit(value)).otherwise(F.lit(1.0))
    return (rmspe * factor(any_negative, PENALTY_NEGATIVE)
            * factor(any_out_of_range, PENALTY_OUT_OF_RANGE)
            * factor(late, PENALTY_LATE) * factor(constant, PENALTY_CONSTANT))
