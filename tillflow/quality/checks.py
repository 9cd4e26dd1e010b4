"""Declarative data quality checks. Each check queries for violations and passes if there are none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tillflow.layers.silver import REQUIRED_FIELDS
from tillflow.layers.staging import build_staging_views
from tillflow.operators.keyed import join_on, union_all
from tillflow.schemas import BRONZE_EVENTS, ORDER_EVENTS, POSITION_COLUMNS
from tillflow.sources.tables import read_silver, read_table


def null_violations(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per null value in ``columns``, with ``column_name`` identifying the null column."""
    null_names_sql = ", ".join(
        f"if(`{column}` IS NULL, '{column}', NULL)" for column in columns
    )
    any_null = " OR ".join(f"`{column}` IS NULL" for column in columns)
    return df.filter(any_null).selectExpr(
        f"explode(array_compact(array({null_names_sql}))) AS column_name", "*"
    )


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of ``column`` with its row count."""
    return (
        df.filter(f"`{column}` IS NOT NULL")
        .groupBy(col(column).alias("unique_field"))
        .agg(count("*").alias("n_records"))
        .filter("n_records > 1")
    )


class Check(NamedTuple):
    """A data quality check on one column of a staging view or mart.

    An 'accepted_values' check requires ``values``; a 'relationships' check requires a ``target`` (relation, column).
    """

    view: str
    column: str
    kind: Literal["not_null", "unique", "accepted_values", "relationships"]
    severity: Literal["error", "warn"] = "error"
    values: tuple = ()
    target: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.view}_{self.column}"

    def violations(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Return rows with nulls, duplicate values, disallowed values or orphaned foreign keys, depending on ``kind``."""
        df = relations[self.view]
        if self.kind == "not_null":
            return null_violations(df, self.column)
        if self.kind == "unique":
            return unique_violations(df, self.column)
        values = df.select(col(self.column).alias("value")).filter("value IS NOT NULL")
        if self.kind == "accepted_values":
            return values.filter(~col("value").isin(*self.values)).distinct()
        relation, column = self.target
        return join_on(
            values,
            relations[relation].select(column).distinct().toDF("value"),
            ["value"],
            "left_anti",
        )


# Checks that the staging views must pass before gold is published.
STAGING_CHECKS = (
    Check("stg_orders", "order_id", "not_null"),
    Check("stg_orders", "order_id", "unique"),
    Check("stg_orders", "user_id", "not_null"),
    Check("stg_orders", "total_amount", "not_null"),
    Check("stg_page_views", "event_id", "not_null"),
    Check("stg_page_views", "event_id", "unique"),
    Check("stg_cart_events", "event_id", "not_null"),
    Check("stg_cart_events", "event_id", "unique"),
)


def verdicts(violations: Mapping[Check, DataFrame]) -> DataFrame:
    """Return each check's violation count with its ``should_warn`` and ``should_error`` flags."""
    failures = union_all(
        df.select(lit(check.name).alias("check_name"), lit(1).alias("failure"))
        for check, df in violations.items()
    )
    check_names = explode(lit([check.name for check in violations]))
    is_error = col("check_name").isin(
        [check.name for check in violations if check.severity == "error"]
    )
    return (
        failures.union(
            failures.sparkSession.range(1, numPartitions=1).select(check_names, lit(0))
        )
        .groupBy("check_name")
        .agg(F.sum("failure").alias("failures"))
        .withColumns(
            {
                "should_warn": col("failures") > 0,
                "should_error": (col("failures") > 0) & is_error,
            }
        )
    )


def run_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check] = STAGING_CHECKS
) -> DataFrame:
    """Return one result row per check. All checks run in a single query, so one failure cannot mask another.

    Each check reads a single column, and null checks skip row groups whose statistics show no nulls.
    """
    return verdicts({check: check.violations(relations) for check in checks})


def query_dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the eight staging checks."""
    return run_checks(build_staging_views(read_silver(spark, data_dir)))


def query_dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name and Kafka position of each null required field in bronze."""
    violations = null_violations(
        read_table(spark, data_dir, BRONZE_EVENTS), *REQUIRED_FIELDS
    )
    return violations.select("column_name", *POSITION_COLUMNS, "kafka_timestamp")


def query_dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order IDs in silver and duplicate event IDs in bronze."""
    return union_all(
        unique_violations(read_table(spark, data_dir, table), column).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, column in ((ORDER_EVENTS, "order_id"), (BRONZE_EVENTS, "event_id"))
    )
