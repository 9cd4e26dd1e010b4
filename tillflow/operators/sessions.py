"""Sessionization based on inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.functions.utc import MINUTE
from tillflow.operators.ordered import RunningAggregate, ordered_by

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE


def with_session_numbers(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: int = SESSION_GAP,
    spread: str | None = None,
    store_slices: bool = False,
) -> DataFrame:
    """Add a 1-based ``session_number`` per key, in chronological order.

    A row is active from ``start_col`` to ``end_col``, in microseconds, and opens a new session if it starts more
    than ``gap`` after all earlier rows have ended. For point events, pass the same column for both. Entire sessions
    are also valid input rows, so stored sessions can be merged with new events. The ``spread`` column distributes
    rows with the same key and start time across tasks. For ``store_slices``, see ``OrderedRows.stored``.
    """
    ordered = ordered_by(df, [key], [start_col], spread=spread)
    return (
        (ordered.stored() if store_slices else ordered)
        .scan(_active_until=RunningAggregate("max", end_col, before=True))
        .scan(
            session_number=RunningAggregate(
                "sum", f"if({start_col} - _active_until <= {gap}, 0, 1)"
            )
        )
        .result()
        .drop("_active_until")
    )
