"""Appends and upserts for stored tables that rewrite as few partitions as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.operators.bloom import filter_exact_matches
from tillflow.operators.keyed import upsert
from tillflow.schemas import Table
from tillflow.sources.scratch import cached
from tillflow.sources.store import (
    STORED_DAY,
    UNDATED,
    StagedWrite,
    TableStore,
    period_name,
)

# A partition with this many appends is compacted by the next write.
MAX_APPENDS = 24


def stage_append(store: TableStore, table: Table, rows: DataFrame) -> StagedWrite:
    """Stage an append of ``rows`` to the table."""
    to_rewrite = _find_fragmented_periods(store, table)
    return store.stage(
        table,
        store.read(table, to_rewrite).unionByName(rows.to(table.schema)),
        to_rewrite,
    )


def stage_upsert(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    withdrawn: DataFrame | None = None,
    key_count: int | None = None,
) -> StagedWrite:
    """Stage the result of ``operators.keyed.upsert``, creating the table if it does not exist.

    Only partitions with some rows replaced or deleted are read in full and rewritten. Partitions with no
    remaining rows are dropped, and the rest are at most appended to. If ``key_count``, an upper bound on the
    number of lookup keys, is given, the table's keys are scanned for matches without a shuffle.
    """
    current_folders = store.folders(table)
    if not current_folders:
        return store.stage(table, rows)
    if UNDATED in current_folders:
        return store.stage(table, upsert(store.read(table), rows, keys, withdrawn))

    delete_keys_df = (rows if withdrawn is None else withdrawn).select(*keys)
    if table.dated_by in keys:
        to_rewrite = _find_fragmented_periods(store, table).union(
            store.periods_of(table, delete_keys_df)
        )
        return store.stage(
            table,
            upsert(store.read(table, to_rewrite), rows, keys, delete_keys_df),
            to_rewrite,
        )

    stored_df = store.read_dated(table).select(*keys, STORED_DAY)
    # Caching gives the planner the size of the matches, so Spark broadcasts them if they are small enough.
    with cached(
        filter_exact_matches(stored_df, delete_keys_df, keys, key_count)
    ) as matched_df:
        deletes = _count_rows_by_period(matched_df)
        # The day is a partition column, so partition pruning limits this scan to the affected days.
        totals = (
            _count_rows_by_period(
                stored_df.filter(period_name(col(STORED_DAY)).isin(*deletes))
            )
            if deletes
            else {}
        )
        to_rewrite = _find_fragmented_periods(store, table).union(deletes)
        remaining_df = store.read(
            table,
            to_rewrite
            - {period for period in deletes if deletes[period] == totals[period]},
        )
        return store.stage(
            table, upsert(remaining_df, rows, keys, matched_df), to_rewrite
        )


def _count_rows_by_period(stored_df: DataFrame) -> dict[str, int]:
    daily_counts_df = stored_df.groupBy(STORED_DAY).count()
    return dict(daily_counts_df.select(period_name(col(STORED_DAY)), "count").collect())


def _find_fragmented_periods(store: TableStore, table: Table) -> set[str]:
    return {
        period
        for period, folders in store.folders(table).items()
        if len(folders) >= MAX_APPENDS
    }
