"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by key sorts all rows of a key in a single task. Here a key can be split into
contiguous slices. Each slice is aggregated independently, then combined with the aggregate of the
preceding slices, computed from one summary row per slice. The result matches a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc, expr, max_by, min_by, struct, when

from tillflow.operators.skew import IS_SLICED, SLICE, with_hot_key_slices
from tillflow.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows. Ignores nulls, and is null until the first non-null value.

    A sum includes all rows that tie with the current row. If ``before`` is set, the current row is excluded.
    """

    how: Literal["sum", "max", "last"]
    value: str
    before: bool = False

    def over(self, window: WindowSpec) -> Column:
        if self.before:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        elif self.how != "sum":
            window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        arguments = f"{self.value}, true" if self.how == "last" else self.value
        return expr(f"{self.how}({arguments})").over(window)

    def summary(self, order: Sequence[str], descending: bool) -> Column:
        """Return the aggregate over an entire slice."""
        if self.how != "last":
            return expr(f"{self.how}({self.value})")
        value = expr(self.value)
        return (min_by if descending else max_by)(
            value, when(value.isNotNull(), struct(*order))
        )

    def resumed(self, current: str, preceding: str) -> Column:
        """Combine the running value within a slice with the aggregate of the preceding slices."""
        merge_exprs = {
            "sum": f"coalesce({current} + {preceding}, {current}, {preceding})",
            "max": f"greatest({current}, {preceding})",
            "last": f"coalesce({current}, {preceding})",
        }
        return expr(merge_exprs[self.how])


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys``, which must not be null, and sorted by ``order``.

    Each key is a single window partition unless the rows have been sliced by ``operators.skew``.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False

    def scan(self, **columns: RunningAggregate) -> OrderedRows:
        """Add running aggregate columns. Chained scans can reference them and reuse the same shuffle and sort."""
        if SLICE not in self.rows.columns:
            return replace(
                self, rows=self._within(self.rows, self.keys, self.order, columns)
            )

        slice_keys = [*self.keys, SLICE, IS_SLICED]
        summaries = (
            self.rows.filter(IS_SLICED)
            .groupBy(*slice_keys)
            .agg(
                *(
                    agg.summary(self.order, self.descending).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        prefix_aggs = {
            f"_earlier_{name}": RunningAggregate(agg.how, name, before=True)
            for name, agg in columns.items()
        }
        prefix_df = self._within(summaries, self.keys, [SLICE], prefix_aggs).drop(
            *columns
        )
        df = (
            self._within(self.rows, slice_keys, self.order, columns)
            .join(prefix_df, slice_keys, "left")
            .withColumns(
                {
                    name: agg.resumed(name, f"_earlier_{name}")
                    for name, agg in columns.items()
                }
            )
            .drop(*prefix_aggs)
        )
        return replace(self, rows=df)

    def stored(self) -> OrderedRows:
        """Materialize the rows if sliced. Each scan reads sliced rows twice, which would recompute a costly input."""
        return (
            replace(self, rows=materialize(self.rows))
            if SLICE in self.rows.columns
            else self
        )

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE, IS_SLICED)

    def _within(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        columns: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(
            *(map(desc, order) if self.descending else order)
        )
        return df.withColumns({name: agg.over(window) for name, agg in columns.items()})


def ordered_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    spread: str | None = None,
) -> OrderedRows:
    """Order the rows within each key, splitting hot keys into slices.

    Rows that tie on ``order`` stay in the same slice unless the ``spread`` column distinguishes them. In that
    case a sum only includes tied rows from the current and preceding slices.
    """
    return OrderedRows(
        with_hot_key_slices(df, keys, [*order, spread] if spread else order),
        keys,
        order,
        descending,
    )
