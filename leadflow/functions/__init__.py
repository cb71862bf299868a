"""Column-level rules shared by the operators (won, lost, completed, safe ratios)."""

from leadflow.functions.rules import (
    completed_task,
    is_lost,
    is_won,
    pct,
    ratio,
    space_trim_lower,
)

__all__ = ["completed_task", "is_lost", "is_won", "pct", "ratio", "space_trim_lower"]
