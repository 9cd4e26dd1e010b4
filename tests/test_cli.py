"""Tests for the CLI commands, chained the way a scheduler would run them."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparing import to_tuples
from tests.shop import (
    append_parquet_file,
    at,
    cart,
    make_message,
    order,
    make_payload,
    view,
)
from tillflow import cli
from tillflow.catalog import discover_queries
from tillflow.learning.scoring import PREDICTORS
from tillflow.schemas import DAILY_FUNNEL, ORDER_EVENTS, SILVER_TABLES, TOPIC_MESSAGES
from tillflow.sources.tables import read_table

# The last payload is deliberately truncated.
FIRST_HOUR_PAYLOADS = [
    make_payload("page_view", view("v")),
    make_payload("add_to_cart", cart("c")),
    make_payload("order_placed", order("o1", device="phone")),
    make_payload("order_placed", order("o1")),
    '{"event_id":',
]


@pytest.fixture
def run(spark, places):
    """Seed the topic and return a helper that runs a command with the named path options and returns its exit code."""
    append_parquet_file(
        places.topic,
        TOPIC_MESSAGES,
        [
            make_message(offset, payload)
            for offset, payload in enumerate(FIRST_HOUR_PAYLOADS)
        ],
    )

    def run_command(name: str, path_options: str, *extra_args: str) -> int:
        return cli.main(
            [
                name,
                *(
                    f"--{option}={getattr(places, option)}"
                    for option in path_options.split()
                ),
                *extra_args,
            ]
        )

    return run_command


def test_individual_commands_run_pipeline_from_topic_to_mart_queries(
    spark, run, places, capsys
):
    assert run("readiness", "bronze") == cli.NOT_READY
    assert (
        run("ingest", "topic bronze progress", "--drain", "--field", "device=string")
        == cli.SUCCESS
    )
    assert run("readiness", "bronze") == cli.SUCCESS
    assert run("silver", "bronze silver") == cli.SUCCESS
    assert run("check", "silver") == cli.SUCCESS
    assert run("gold", "silver gold") == cli.SUCCESS

    statement = (
        "SELECT event_id, revenue FROM stg_orders JOIN fct_orders USING (order_id)"
    )
    assert run("sql", "silver gold output", statement) == cli.SUCCESS
    assert to_tuples(spark.read.parquet(places.output)) == [("o1", 10.0)]
    capsys.readouterr()
    assert (
        run("query", "", "revenue_by_category", "--data", places.silver) == cli.SUCCESS
    )
    assert "Home|   10.0" in capsys.readouterr().out


def test_failed_data_quality_check_sets_exit_code(run, places):
    assert run("run", "topic bronze progress silver gold") == cli.SUCCESS
    append_parquet_file(
        places.topic,
        TOPIC_MESSAGES,
        [
            make_message(
                9, make_payload("order_placed", order("o2", order_id="order-o1"))
            )
        ],
    )
    assert run("ingest", "topic bronze progress", "--drain") == cli.SUCCESS
    assert run("refresh", "bronze silver gold", "--incremental") == cli.CHECKS_FAILED
    assert run("check", "silver") == cli.CHECKS_FAILED
    assert run("gold", "silver gold", "--skip-tests") == cli.SUCCESS


def test_streaming_jobs_process_deduplicated_events(spark, run, places):
    run("ingest", "topic bronze progress", "--drain")
    assert (
        run("live", "output", "dedup", "--events", places.bronze, "--drain")
        == cli.SUCCESS
    )
    assert (
        run(
            "live",
            "",
            "daily-funnel",
            "--events",
            places.output,
            "--output",
            places.gold,
            "--drain",
        )
        == cli.SUCCESS
    )
    assert to_tuples(read_table(spark, places.gold, DAILY_FUNNEL)) == [
        (at().date(), 1, 1, 1, 1, 10.0, 100.0, 100.0)
    ]

    assert run("live-silver", "topic silver", "--drain") == cli.SUCCESS
    assert read_table(spark, places.silver, ORDER_EVENTS).count() == 1


def test_maintenance_commands_run_on_ingested_data(spark, run, places, capsys):
    run("ingest", "topic bronze progress", "--drain", "--field", "device=string")
    assert run("compact", "bronze", "--output", places.silver) == cli.SUCCESS
    assert spark.read.parquet(places.silver).filter("device = 'phone'").count() == 1
    assert run("quarantine", "bronze output") == cli.SUCCESS
    for _ in range(2):
        assert run("dead-letters", "topic output") == cli.SUCCESS
    stdout = capsys.readouterr().out
    assert all(
        reason in stdout for reason in ("duplicate", "null_event_id", "not_an_object")
    )

    assert run("unused", "", "--location", places.output) == cli.SUCCESS
    (replaced_path,) = capsys.readouterr().out.split()
    assert replaced_path.startswith(f"{places.output}/dead_letters/")


def test_merge_into_existing_tables_requires_adopt_command(spark, run, places):
    table_args = [
        f"--{option}={append_parquet_file(f'{places.output}/{table.name}.parquet', table, [order('old')])}"
        for option, table in zip(("views", "carts", "orders"), SILVER_TABLES)
    ]
    run("ingest", "topic bronze progress", "--drain")
    with pytest.raises(FileExistsError, match="adopt"):
        run("silver", "bronze", "--silver", places.output)

    assert run("adopt", "silver", *table_args) == cli.SUCCESS
    assert run("silver", "bronze silver", "--incremental") == cli.SUCCESS
    assert {
        row.event_id for row in read_table(spark, places.silver, ORDER_EVENTS).collect()
    } == {"old", "o1"}
    with pytest.raises(FileExistsError, match="already holds"):
        run("adopt", "silver", *table_args)


def test_query_backfill_and_restate_read_pipeline_output(spark, run, places, capsys):
    bronze_arg = f"--bronze={places.silver}/bronze_events"
    run("ingest", "topic progress", bronze_arg, "--drain")
    run("silver", "silver", bronze_arg)
    assert (
        run("query", "output", "silver_upsert", "--data", places.silver) == cli.SUCCESS
    )
    assert to_tuples(
        spark.read.parquet(places.output).select("event_id", "merge_action")
    ) == [("o1", "updated")]

    assert (
        run(
            "backfill",
            "",
            "daily-funnel",
            "--data",
            places.silver,
            "--output",
            places.gold,
        )
        == cli.SUCCESS
    )
    capsys.readouterr()
    assert run("restate", "silver", bronze_arg, "--output", places.gold) == cli.SUCCESS
    assert "2025-03-03" in capsys.readouterr().out
    assert to_tuples(read_table(spark, places.gold, DAILY_FUNNEL)) == [
        (at().date(), 1, 1, 1, 1, 10.0, 100.0, 100.0)
    ]


@pytest.mark.parametrize("name", PREDICTORS)
def test_trained_model_scores_latest_data_from_another_dataset(
    spark, run, places, awkward_dir, name
):
    model_arg = f"--model={places.gold}"
    assert run("train", "", name, model_arg, "--silver", awkward_dir) == cli.SUCCESS
    for table, event in zip(
        SILVER_TABLES, (view("v"), cart("c", product_id="P2"), order("o"))
    ):
        append_parquet_file(f"{places.silver}/{table.name}.parquet", table, [event])
    assert run("score", "silver output", name, model_arg) == cli.SUCCESS
    (scored_row,) = to_tuples(spark.read.parquet(places.output))
    assert scored_row[-1] in range(5) if name == "segments" else 0 < scored_row[-1] < 1


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in discover_queries().items()
    )


def test_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"`{name}`" not in guide] == []
