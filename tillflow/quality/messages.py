"""Audits of raw Kafka messages: malformed payloads and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from tillflow.functions.payloads import parse_json_map, parse_json_fields, json_type
from tillflow.schemas import EVENT_FIELDS
from tillflow.sources.topic import open_exported_topic

# SQL predicate for each numeric type that checks whether the variant {0} can be read as that type.
_TYPE_CHECK_SQL = {
    "int": "schema_of_variant({0}) = 'BIGINT' AND try_cast({0} AS int) IS NOT NULL",
    "double": "schema_of_variant({0}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
}


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the original messages that cannot be fully parsed, with ``reason`` and ``bad_fields``."""
    numeric_fields = {
        name: data_type
        for name, data_type in sorted(EVENT_FIELDS.items())
        if data_type in _TYPE_CHECK_SQL
    }
    mistyped_fields_sql = ", ".join(
        f"if(NOT (is_variant_null(sent.{name}) OR {_TYPE_CHECK_SQL[data_type].format(f'sent.{name}')})"
        f" AND sent.{name} IS NOT NULL, '{name}', NULL)"
        for name, data_type in numeric_fields.items()
    )
    variant_fields = parse_json_fields(
        "string(value)", dict.fromkeys(numeric_fields, "variant")
    )
    return (
        messages.withColumn("sent", explode(array(variant_fields)))
        .selectExpr(
            *(f"`{column}`" for column in messages.columns),
            "bigint(coalesce(length(value), 0)) AS payload_bytes",
            f"nullif(concat_ws(',', {mistyped_fields_sql}), '') AS bad_fields",
            """CASE
                WHEN payload_bytes = 0 THEN 'no_payload'
                WHEN sent IS NULL THEN 'not_an_object'
                WHEN bad_fields IS NOT NULL THEN 'mistyped_field'
            END AS reason""",
        )
        .filter("reason IS NOT NULL")
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Return each top-level key and JSON type that producers send, and whether the key is in the event schema."""
    entries = messages.select(
        "timestamp",
        explode(parse_json_map("string(value)")).alias("field_name", "sent"),
    )
    return (
        entries.groupBy("field_name", json_type("sent").alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_FIELDS))
    )


def query_payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types found in the topic's payloads."""
    return payload_schema_drift(open_exported_topic(spark, data_dir).read(spark))
