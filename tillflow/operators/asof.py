"""As-of joins that match rows to events in a preceding or following time window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tillflow.functions.utc import to_epoch_micros
from tillflow.operators.keyed import union_all
from tillflow.operators.ordered import RunningAggregate, ordered_by


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    window_micros: int | None,
    direction: Literal["back", "ahead"],
    *,
    nearest: Sequence[str] | None = None,
    counts: Mapping[str, str] | None = None,
    strictly: bool = False,
    time: str = "event_timestamp",
    id_col: str = "event_id",
) -> DataFrame:
    """For each probe row, summarize the events with the same join key within ``window_micros`` microseconds.

    Both window bounds are inclusive, unless ``strictly`` excludes the probe's own timestamp. A window of None
    is unbounded. Null keys never match. Every probe row is returned once, with its original columns plus:

    - ``nearest``, if those event columns are requested: a struct of the closest event's ``distance`` in
      microseconds and those columns, or null if there is no match. Timestamp ties are broken by the
      requested columns, taking the greatest when looking back and the least when looking ahead.
    - one column per entry in ``counts``: the number of events in the window that satisfy its condition.

    A range join would pair every probe with every event for its key. Instead, both sides are unioned into one
    timeline and scanned in a single pass, so the cost scales with the sum of their sizes, not the product. The
    ``id_col`` column, present on both sides, spreads rows with the same key and timestamp across tasks.
    """
    counts = counts or {}
    sign = {"back": 1, "ahead": -1}[direction]
    events = events.dropna(subset=list(keys))

    def to_timeline(
        df: DataFrame, offset_micros: int, tiebreaker: int, *columns: str
    ) -> DataFrame:
        """Project rows onto the timeline. ``tiebreaker`` orders rows with equal timestamps in scan direction."""
        time_expr = f"unix_micros({time}) + {sign * offset_micros}L AS _at"
        return df.selectExpr(
            time_expr,
            f"{sign * tiebreaker} AS _turn",
            f"{id_col} AS _identity",
            *columns,
        )

    def build_deltas(delta: int) -> list[str]:
        return [
            f"if({condition}, {delta}, 0) AS _{name}"
            for name, condition in counts.items()
        ]

    event_fields = ", ".join([f"unix_micros({time}) AS _at", *(nearest or ())])
    payload = [] if nearest is None else [f"struct({event_fields}) AS _event"]
    parts = [
        to_timeline(probes, 0, 0, "*"),
        to_timeline(
            events, 0, 1 if strictly else -1, *keys, *payload, *build_deltas(1)
        ),
    ]
    if counts and window_micros is not None:
        parts.append(to_timeline(events, window_micros, 2, *keys, *build_deltas(-1)))

    running_aggs = {name: RunningAggregate("sum", f"_{name}") for name in counts}
    if payload:
        running_aggs["_found"] = RunningAggregate("last", "_event")
    order = ["_at", "_turn", "_event"] if nearest else ["_at", "_turn"]
    timeline = ordered_by(
        union_all(parts), keys, order, descending=sign < 0, spread="_identity"
    )
    matched = timeline.scan(**running_aggs).result()

    result_cols = [expr(f"coalesce({name}, 0L) AS {name}") for name in counts]
    if payload:
        distance = F.abs(to_epoch_micros(time) - col("_found._at"))
        nearest_event = struct(
            distance.alias("distance"), *(f"_found.{name}" for name in nearest)
        )
        result_cols.append(
            when(
                (
                    distance.isNotNull()
                    if window_micros is None
                    else distance <= window_micros
                ),
                nearest_event,
            ).alias("nearest")
        )
    return matched.filter("_turn = 0").select(*probes.columns, *result_cols)
