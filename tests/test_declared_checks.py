"""Tests for data quality checks declared in TOML and marts registered in the catalog."""

from __future__ import annotations

import uuid

import pytest

from tests.comparing import assert_prunes_to_one_file, assert_same_rows
from tests.shop import append_parquet_file, at, make_bronze_row, order, view
from tillflow import cli
from tillflow.layers.staging import STAGING_VIEWS
from tillflow.plans.gold import CHECK_RESULTS
from tillflow.quality.checks import STAGING_CHECKS
from tillflow.quality.declared import InvalidChecksError, parse_checks, shop_checks
from tillflow.schemas import BRONZE_EVENTS, MARTS
from tillflow.sources.tables import read_table

CHECKS_TOML = """
[stg_orders]
payment_method = ["not_null"]

[fct_orders]
user_id = [{ kind = "unique", severity = "warn" }]
"""


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('[orders]\nuser_id = ["unique"]', "Unknown relation 'orders'"),
        ('[stg_orders]\nuser = ["unique"]', "Unknown column 'user'"),
        ('[stg_orders]\nuser_id = ["positive"]', "Unknown kind of test 'positive'"),
        ('[stg_orders]\nuser_id = "unique"', "list of tests"),
        ('[stg_orders]\nuser_id = ["unique", "unique"]', "declared twice"),
        ('[stg_orders]\nstatus = ["accepted_values"]', "takes the settings"),
        (
            '[stg_orders]\nstatus = [{ kind = "unique", severity = "fatal" }]',
            "Unknown severity",
        ),
        (
            '[stg_orders]\nstatus = [{ kind = "relationships", to = "fct_orders", field = "x" }]',
            "Unknown column 'x'",
        ),
    ],
)
def test_invalid_checks_config_raises_descriptive_error(spark, text, complaint):
    with pytest.raises(InvalidChecksError, match=complaint):
        parse_checks(text)


def test_bundled_config_adds_four_checks_to_staging_defaults(spark):
    assert len(set(shop_checks()) - set(STAGING_CHECKS)) == 4 and set(
        STAGING_CHECKS
    ) < set(shop_checks())


def test_catalog_exposes_only_builds_passing_declared_checks_to_other_sessions(
    spark, places, tmp_path
):
    (tmp_path / "checks.toml").write_text(CHECKS_TOML)
    namespace = f"shop_{uuid.uuid4().hex}"
    reader_session = spark.newSession()

    def append_and_refresh(*orders) -> int:
        rows = [
            make_bronze_row(0, "page_view", view("v")),
            *(make_bronze_row(1, "order_placed", row) for row in orders),
        ]
        append_parquet_file(places.bronze, BRONZE_EVENTS, rows)
        location_args = [
            f"--{layer}={getattr(places, layer)}"
            for layer in ("bronze", "silver", "gold")
        ]
        options = [
            "--incremental",
            f"--checks={tmp_path}/checks.toml",
            f"--namespace={namespace}",
        ]
        return cli.main(["refresh", *location_args, *options])

    def get_row_counts() -> list[int]:
        return [
            reader_session.table(f"{namespace}.{name}").count()
            for name in ("stg_orders", "fct_orders")
        ]

    assert append_and_refresh(order("a"), order("b", at(days=1))) == cli.SUCCESS
    for mart in MARTS:
        assert_same_rows(
            reader_session.table(f"{namespace}.{mart.name}"),
            read_table(spark, places.gold, mart),
        )
    for staging_view in STAGING_VIEWS:
        assert_same_rows(
            reader_session.table(f"{namespace}.{staging_view.name}"),
            staging_view.read(spark, places.silver),
        )

    assert append_and_refresh(order("c", payment_method=None)) == cli.CHECKS_FAILED
    assert get_row_counts() == [3, 2]
    for name in ("stg_orders", "fct_orders"):
        assert_prunes_to_one_file(
            reader_session.sql(
                f"SELECT user_id FROM {namespace}.{name} WHERE order_date = '2025-03-04'"
            )
        )
    check_results_df = (
        read_table(spark, places.gold, CHECK_RESULTS)
        .filter("should_warn")
        .select("attempt", "should_error")
    )
    assert_same_rows(check_results_df, [(1, False), (2, False), (2, True)])
