"""Tests that bronze compaction changes the file layout without changing the data."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.shop import (
    append_parquet_file,
    data_files,
    make_bronze_row,
    make_message,
    make_payload,
    view,
)
from tillflow.plans import compaction
from tillflow.plans.compaction import (
    CopyMismatchError,
    compact_bronze,
    daily_fingerprints,
    layout_report,
)
from tillflow.plans.refresh import refresh
from tillflow.schemas import BRONZE_EVENTS, PAGE_VIEWS, TOPIC_MESSAGES
from tillflow.sources import files
from tillflow.sources.bronze import BronzeFiles, read_bronze_merged_schema
from tillflow.sources.tables import resolve_table_path
from tillflow.sources.topic import FileTopic
from tillflow.streaming.ingest import ingest_available_now

DAILY_COUNTS_SQL = """
    SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count,
        count(DISTINCT ("partition", "offset")) AS positions, count(event_id) AS rows_with_event_id,
        min(kafka_timestamp) AS first_kafka_timestamp, max(kafka_timestamp) AS last_kafka_timestamp
    FROM bronze_events
    GROUP BY ALL
"""


def test_compaction_preserves_rows_and_partitions_by_ingest_date(
    spark, awkward_dir, places
):
    source_path = resolve_table_path(spark, awkward_dir, BRONZE_EVENTS)
    source_files = data_files(source_path)
    compact_bronze(spark, source_path, places.output)

    assert_same_rows(
        read_bronze_merged_schema(spark, places.output),
        read_bronze_merged_schema(spark, source_path),
    )
    assert data_files(source_path) == source_files
    report_df = layout_report(spark, places.output)
    assert_matches_sql(report_df.drop("data_files"), DAILY_COUNTS_SQL, awkward_dir)
    for row in report_df.collect():
        assert row.data_files == len(
            data_files(f"{places.output}/ingest_date={row.ingest_date}")
        )


def test_compacts_small_files_according_to_target_file_size(spark, places):
    for offset in range(60):
        append_parquet_file(
            places.bronze,
            BRONZE_EVENTS,
            [make_bronze_row(offset, "page_view", view(f"v{offset}"))],
        )
    compact_bronze(spark, places.bronze, places.output)
    compact_bronze(spark, places.bronze, places.silver, file_bytes=10_000)
    assert len(data_files(places.output)) == 1
    assert len(data_files(places.silver)) > 10


@pytest.mark.parametrize("sink_format", ["parquet", "json"])
def test_ingest_and_refresh_resume_after_online_compaction(spark, places, sink_format):
    def ingest(offsets: range) -> None:
        for offset in offsets:
            append_parquet_file(
                places.topic,
                TOPIC_MESSAGES,
                [make_message(offset, make_payload("page_view", view(f"v{offset}")))],
            )
        topic = FileTopic(places.topic, {"maxFilesPerTrigger": "1"})
        ingest_available_now(
            spark, topic, places.bronze, places.progress, sink_format=sink_format
        )

    def refresh_and_count_views() -> int:
        result = refresh(
            spark,
            places.bronze,
            places.silver,
            places.gold,
            incremental=True,
            sink_format=sink_format,
        )
        return result.silver.read(PAGE_VIEWS).count()

    ingest(range(4))
    assert refresh_and_count_views() == 4
    compaction.compact_bronze_online(spark, places.bronze, sink_format=sink_format)
    replaced_files = BronzeFiles.at(spark, places.bronze, sink_format).unused()
    for path in replaced_files:
        Path(path.removeprefix("file:")).unlink()
    ingest(range(4, 5))

    bronze_df = read_bronze_merged_schema(spark, places.bronze, sink_format)
    assert (len(replaced_files), len(bronze_df.inputFiles())) == (4, 2)
    assert_same_rows(
        bronze_df.filter("raw_json IS NOT NULL").select("offset"),
        [(offset,) for offset in range(5)],
    )
    assert refresh_and_count_views() == 5


def append_page_view(bronze_dir: str, offset: int) -> None:
    append_parquet_file(
        bronze_dir,
        BRONZE_EVENTS,
        [make_bronze_row(offset, "page_view", view(f"v{offset}"))],
    )


def test_reader_opens_one_version_file_after_multiple_rewrites(
    spark, places, monkeypatch
):
    for offset in range(3):
        append_page_view(places.bronze, offset)
        compaction.compact_bronze_online(spark, places.bronze)
    opened_paths, read_text = [], files.read_text
    monkeypatch.setattr(
        files,
        "read_text",
        lambda session, path: opened_paths.append(path) or read_text(session, path),
    )
    assert_same_rows(
        read_bronze_merged_schema(spark, places.bronze).select("offset"),
        [(0,), (1,), (2,)],
    )
    assert len(opened_paths) == 1


def test_files_replaced_by_numbered_rewrite_stay_excluded_after_compaction(
    spark, places
):
    append_page_view(places.bronze, 0)
    (replaced_file,) = Path(places.bronze).glob("*.parquet")
    append_page_view(rewrite_dir := f"{places.bronze}/_rewritten/0000000001", 1)
    Path(rewrite_dir, "_replaces").write_text(replaced_file.name)
    assert_same_rows(
        read_bronze_merged_schema(spark, places.bronze).select("offset"), [(1,)]
    )
    append_page_view(places.bronze, 2)
    compaction.compact_bronze_online(spark, places.bronze)
    assert_same_rows(
        read_bronze_merged_schema(spark, places.bronze).select("offset"), [(1,), (2,)]
    )


def test_rewrite_fails_on_concurrent_commit_and_is_listed_as_unused(spark, places):
    append_page_view(places.bronze, 0)
    stale_snapshot = BronzeFiles.at(spark, places.bronze)
    with pytest.raises(FileExistsError), stale_snapshot.replacing(
        stale_snapshot.current
    ) as rewrite_dir:
        stale_snapshot.whole_rows(stale_snapshot.current).write.parquet(rewrite_dir)
        assert BronzeFiles.at(spark, places.bronze).unused() == [rewrite_dir]
        compaction.compact_bronze_online(spark, places.bronze)
    assert rewrite_dir in BronzeFiles.at(spark, places.bronze).unused()
    assert_same_rows(
        read_bronze_merged_schema(spark, places.bronze).select("offset"), [(0,)]
    )


def test_mismatched_copy_is_not_published(spark, awkward_dir, places, monkeypatch):
    monkeypatch.setattr(
        compaction, "_one_task_per_file", lambda df, _counts: df.distinct()
    )
    with pytest.raises(CopyMismatchError):
        compact_bronze(
            spark, resolve_table_path(spark, awkward_dir, BRONZE_EVENTS), places.output
        )
    assert not Path(places.output).exists()


def test_rejects_existing_target_path(spark, awkward_dir, tmp_path):
    with pytest.raises(FileExistsError):
        compact_bronze(
            spark, resolve_table_path(spark, awkward_dir, BRONZE_EVENTS), str(tmp_path)
        )


def test_fingerprint_ignores_row_order_but_detects_swapped_column_values(spark):
    def fingerprint(values_sql: str):
        return daily_fingerprints(
            spark.sql(
                f"SELECT *, DATE '2025-03-03' AS ingest_date FROM VALUES {values_sql}"
            )
        )

    assert (
        fingerprint("('a', NULL), ('b', 'c')")
        == fingerprint("('b', 'c'), ('a', NULL)")
        != fingerprint("(NULL, 'a'), ('b', 'c')")
    )
