"""Business predicates and null-safe arithmetic as Spark Column expressions.

All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WON_MODES = ("contains", "exact")

# Task statuses that count as complete; compared exactly (case and spaces matter).
COMPLETED_STATUSES = ("Closed", "Completed")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim_lower(c: str | Column) -> Column:
    """Lower-case after removing leading and trailing U+0020 spaces only.

    Tabs and no-break spaces are kept, so 'Won\\t' stays distinct from 'won'.
    """
    return F.lower(F.trim(_col(c)))


def is_won(stage: str | Column = "stage", mode: str = "contains") -> Column:
    """Won-deal predicate.

    ``contains``: the space-trimmed, lower-cased stage contains 'won'
    ('Closed Won', ' won ', 'Not Won' pass). ``exact``: the lower-cased,
    untrimmed stage equals 'won'. NULL stages are never won (the result is
    NULL, which filters and conditional counts treat as false).
    """
    if mode == "contains":
        return space_trim_lower(stage).contains("won")
    if mode == "exact":
        return F.lower(_col(stage)) == F.lit("won")
    raise ValueError(f"won mode must be one of {WON_MODES}, got {mode!r}")


def is_lost(stage: str | Column = "stage") -> Column:
    """Lost-deal predicate: the space-trimmed, lower-cased stage contains 'lost'."""
    return space_trim_lower(stage).contains("lost")


def completed_task(status: str | Column = "status") -> Column:
    """A task is complete when its status is exactly 'Closed' or 'Completed'."""
    return _col(status).isin(*COMPLETED_STATUSES)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as DOUBLE; NULL when den is 0 or either side is NULL."""
    return F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where cond is true (NULL counts as false); 0 on no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
