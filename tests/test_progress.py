"""Tests that the log of processed bronze files is not collected to the driver."""

from __future__ import annotations

from tests.shop import append_parquet_file, make_bronze_row, view
from tillflow.schemas import BRONZE_EVENTS
from tillflow.sources.bronze import read_bronze
from tillflow.sources.progress import PROCESSED_FILES, read_incremental_batch
from tillflow.sources.store import TableStore


def test_collects_only_unprocessed_file_names(spark, places, monkeypatch):
    store = TableStore(spark, places.silver)
    collected_counts = []

    def append_and_read_batch(offsets: range):
        for offset in offsets:
            append_parquet_file(
                places.bronze,
                BRONZE_EVENTS,
                [make_bronze_row(offset, "page_view", view(f"v{offset}"))],
            )
        return read_incremental_batch(
            store, read_bronze(spark, places.bronze), "parquet"
        )

    def track_row_counts(action):
        def wrapper(df):
            collected_counts.append(len(result := action(df)))
            return result

        return wrapper

    store.commit(append_and_read_batch(range(30)).progress)
    df_class = type(store.read(PROCESSED_FILES))
    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas"):
            patch.setattr(df_class, name, track_row_counts(getattr(df_class, name)))
        batch = append_and_read_batch(range(30, 31))

    assert sum(collected_counts) == 1
    assert [row.offset for row in batch.rows.collect()] == [30]
    store.commit(batch.progress)
    assert (
        store.read(PROCESSED_FILES).count() == 31
        and append_and_read_batch(range(0)) is None
    )
