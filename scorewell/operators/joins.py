"""Join helpers: size-checked broadcast, tasks of bounded size and null-safe composite keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension table is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# Rows that a task joins or groups at most, roughly.
TASK_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after proving the table has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the plain
    table is returned and Spark shuffles both sides (adaptive execution may
    still broadcast it if its measured size turns out small).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def in_bounded_tasks(table: DataFrame, *keys: str, task_rows: int = TASK_ROWS, beside: DataFrame | None = None) -> DataFrame:
    """``table`` dealt by ``keys`` to so many tasks that each gets about ``task_rows`` rows or fewer.

    Joins and groups on these keys (or these and others) then keep to the same
    tasks, so their memory doesn't grow with the table. One task's worth of rows
    stays as it is. The rows are counted first, so this is for stored tables.
    With ``beside``, there are as many tasks as for that table.
    """
    tasks = -(-(table if beside is None else beside).count() // task_rows)
    return table.repartition(max(tasks, table.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else table


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str],
                        how: str = "left") -> DataFrame:
    """Join on ``keys`` where a null key equals a null key; right keys dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
