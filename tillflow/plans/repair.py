"""Repair messages with known producer errors and replay them into silver.

Bronze keeps the original messages. Repaired rows are stored alongside the silver tables and take precedence
over the originals in every later merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get_json_object,
    greatest,
    isnull,
    map_contains_key,
    regexp_replace,
    when,
)

from tillflow.functions.payloads import parse_json_map, json_type
from tillflow.layers.bronze import parse_events, with_event_time
from tillflow.layers.silver import ROUTES, EventRoute, clean_events, route_events
from tillflow.operators.bloom import filter_possible_matches
from tillflow.plans.incremental import EVENT_LEDGER
from tillflow.plans.silver import merge_into_silver
from tillflow.schemas import (
    BRONZE_EVENTS,
    DELIVERY_ORDER,
    EVENT_FIELDS,
    POSITION_COLUMNS,
    REPAIRED_EVENTS,
)
from tillflow.session import run_concurrently
from tillflow.sources.bronze import read_declared_columns, read_bronze_merged_schema
from tillflow.sources.merging import stage_append, stage_upsert
from tillflow.sources.scratch import materialize, new_scratch_path, temporary_folder
from tillflow.sources.store import StagedWrite, TableStore
from tillflow.sources.tables import (
    union_event_tables,
    open_silver_store,
    read_repaired_rows,
)
from tillflow.sources.topic import open_exported_topic
from tillflow.streaming.ingest import ingest_available_now

# Field names that some producers misspell, and numeric fields that some send as strings.
FIELD_NAME_CORRECTIONS = {"eventId": "event_id", "User_ID": "user_id"}
NUMERIC_FIELDS = ("quantity", "price", "total_amount")

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def repair_messages(bronze: DataFrame) -> DataFrame:
    """Return corrected bronze rows for the repairable messages in ``raw_json``.

    Unwraps single-object arrays, renames misspelled keys unless the correct key is also present, and casts
    strings that exactly match a JSON number to the field's numeric type.
    """
    unwrapped_df = bronze.select(
        *DELIVERY_ORDER,
        "ingested_at",
        col("raw_json").rlike(_JSON_ARRAY_PATTERN).alias("was_listed"),
        regexp_replace("raw_json", _JSON_ARRAY_PATTERN, "$1").alias("raw_json"),
    )
    parsed_df = unwrapped_df.withColumn(
        "entries", explode(array(parse_json_map("raw_json")))
    ).filter("entries IS NOT NULL")
    fixes = {}
    for misspelled_key, correct_key in FIELD_NAME_CORRECTIONS.items():
        condition = map_contains_key("entries", misspelled_key) & ~map_contains_key(
            "entries", correct_key
        )
        fixes[correct_key] = condition, get_json_object(
            "raw_json", f"$.{misspelled_key}"
        )
    for name in NUMERIC_FIELDS:
        string_value = col("entries")[name].cast("string")
        is_quoted_number = (
            json_type(col("entries")[name]) == "string"
        ) & string_value.rlike(_JSON_NUMBER_PATTERN)
        fixes[name] = is_quoted_number, string_value.try_cast(EVENT_FIELDS[name])

    repairable_df = parsed_df.filter(
        greatest("was_listed", *(condition for condition, _ in fixes.values()))
    )
    repaired_columns = {
        name: when(condition, value).otherwise(col(name))
        for name, (condition, value) in fixes.items()
    }
    return with_event_time(
        parse_events(repairable_df).withColumns(repaired_columns)
    ).select(*BRONZE_EVENTS.schema.names)


def replay_repairs(
    spark: SparkSession,
    bronze: str,
    silver: str,
    routes: Sequence[EventRoute] = ROUTES,
    sink_format: str = "parquet",
) -> TableStore:
    """Upsert repaired messages into ``silver`` in one commit, as if they had originally been sent correctly.

    A repaired duplicate replaces the stored row if it was delivered earlier. The replay is idempotent.
    """
    store = open_silver_store(spark, silver)
    bronze_df = read_bronze_merged_schema(spark, bronze, sink_format)
    with temporary_folder(spark, "repair") as scratch_dir:
        new_repairs_df = repair_messages(bronze_df).join(
            store.read(REPAIRED_EVENTS), list(POSITION_COLUMNS), "left_anti"
        )
        new_repairs_df = materialize(new_repairs_df, scratch_dir)
        if not (repair_count := new_repairs_df.count()):
            return store
        staged_repairs = stage_append(store, REPAIRED_EVENTS, new_repairs_df)

        candidates_df = materialize(
            filter_possible_matches(
                bronze_df.select(*new_repairs_df.columns),
                new_repairs_df,
                ["event_id"],
                repair_count,
            ),
            scratch_dir,
        )
        deduplicated_df = clean_events(
            candidates_df, read_repaired_rows(store.preview(staged_repairs))
        )
        upserts_df = materialize(
            deduplicated_df.join(new_repairs_df, list(POSITION_COLUMNS), "left_semi"),
            scratch_dir,
        )
        superseded_df = clean_events(candidates_df, read_repaired_rows(store)).join(
            upserts_df, "event_id", "left_semi"
        )
        deletes_df = materialize(upserts_df.unionByName(superseded_df), scratch_dir)
        processed_at = datetime.now(UTC)

        def stage_route(route: EventRoute) -> StagedWrite:
            routed_df = route_events(upserts_df, route, processed_at)
            return stage_upsert(
                store,
                route.table,
                routed_df,
                ["event_id"],
                deletes_df.filter(route.accepts),
                2 * repair_count,
            )

        staged_writes = run_concurrently(spark, stage_route, routes)
        if store.has(EVENT_LEDGER):
            staged_writes.append(
                stage_upsert(
                    store,
                    EVENT_LEDGER,
                    upserts_df,
                    ["event_id"],
                    key_count=repair_count,
                )
            )
        store.commit(staged_repairs, *staged_writes, merged_in_full=True)
    return store


def query_message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into silver, replay repairs, and return the final rows that come from repaired messages."""
    bronze = new_scratch_path(spark, "bronze")
    silver = new_scratch_path(spark, "silver")
    ingest_available_now(
        spark,
        open_exported_topic(spark, data_dir),
        bronze,
        new_scratch_path(spark, "progress"),
    )
    pre_repair_df = union_event_tables(
        merge_into_silver(read_declared_columns(spark, bronze), silver).after
    )
    store = replay_repairs(spark, bronze, silver)

    repairs_df = store.read(REPAIRED_EVENTS)
    applied_repairs_df = clean_events(
        read_declared_columns(spark, bronze), repairs_df
    ).join(repairs_df, list(POSITION_COLUMNS), "left_semi")
    detail_columns = ("user_id", "quantity", "price", "total_amount", "event_timestamp")
    return (
        union_event_tables(store)
        .join(applied_repairs_df.select("event_id", *POSITION_COLUMNS), "event_id")
        .join(
            pre_repair_df.selectExpr("table_name", "event_id", "true AS known"),
            ["table_name", "event_id"],
            "left",
        )
        .select(
            "table_name",
            "event_id",
            *detail_columns,
            *POSITION_COLUMNS,
            isnull("known").alias("recovered"),
        )
    )
