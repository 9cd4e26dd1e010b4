"""Bronze ingestion audits: freshness, missing or duplicate messages, and arrival lag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    reverse,
    shiftright,
    size,
    sort_array,
    unix_date,
    when,
)

from tillflow.functions.measures import count_where
from tillflow.functions.utc import DAY, HOUR, SECOND, to_epoch_micros, utc_day
from tillflow.layers.silver import ROUTES
from tillflow.operators.bloom import filter_possible_matches
from tillflow.operators.keyed import join_on, union_all
from tillflow.operators.ordered import OrderedRows, RunningAggregate
from tillflow.operators.ranking import exact_percentiles
from tillflow.operators.skew import with_slices
from tillflow.schemas import BRONZE_EVENTS, EVENT_FIELDS, POSITION_COLUMNS
from tillflow.sources import files
from tillflow.sources.bronze import read_bronze
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import resolve_table_path, read_table

# Fields compared across duplicates of an event. Timestamps are compared as parsed instants, not raw strings.
COMPARED_FIELDS = sorted({*EVENT_FIELDS, "event_timestamp"} - {"event_id", "timestamp"})
LAG_PERCENTILES = (50, 95, 99)
# A topic has few partitions, so each is split into ranges of this many offsets for parallelism.
OFFSETS_PER_SLICE = 2**14
# Flag an outage when daily volume falls below this percentage of the baseline, if the baseline is large enough.
OUTAGE_THRESHOLD_PERCENT = 20
MIN_BASELINE_DELIVERIES = 10


def bronze_readiness(
    spark: SparkSession, location: str, sink_format: str = "parquet"
) -> DataFrame:
    """Return bronze's size and latest timestamps, or raise ``BronzeNotReady`` if it has no files.

    Stale data still counts as ready, so monitor the timestamps to detect stalled ingestion.
    """
    bronze = read_bronze(spark, location, sink_format)
    return bronze.selectExpr(
        "true AS ready",
        f"{files.count_input_files(bronze)}L AS data_files",
        "count(*) AS row_count",
        *(
            f"max({column}) AS latest_{column}"
            for column in ("event_timestamp", "kafka_timestamp", "ingested_at")
        ),
    )


def feed_outages(
    bronze: DataFrame, baseline_days: int = 7, now: datetime | None = None
) -> DataFrame:
    """Return daily delivery counts per event type, with a baseline (``usual``) and an outage flag.

    A stalled producer causes no invalid rows or offset gaps, and bronze still looks fresh. The baseline is the lower
    median of the last ``baseline_days`` healthy days and requires at least two. Outage days are excluded from it,
    so an outage stays flagged for its full duration. The final day ends at ``now`` (default: the latest Kafka
    timestamp) and is compared with the same hours of earlier days.
    """
    event_types = [route.event_type for route in ROUTES]
    min_micros, max_micros = bronze.select(
        F.min(to_epoch_micros("kafka_timestamp")),
        F.max(to_epoch_micros("kafka_timestamp")),
    ).first()
    last_day, elapsed_micros = divmod(
        round(now.timestamp() * SECOND) if now else max_micros or 0, DAY
    )
    calendar = bronze.sparkSession.range(
        last_day + 1 if min_micros is None else min_micros // DAY, last_day + 1
    )
    date_spine = calendar.select(
        expr("int(id) AS day"), explode(lit(event_types)).alias("event_type")
    )
    arrivals = bronze.filter(col("event_type").isin(event_types)).select(
        unix_date(utc_day("kafka_timestamp")).alias("day"),
        "event_type",
        (pmod(to_epoch_micros("kafka_timestamp"), DAY) <= elapsed_micros).alias(
            "is_early"
        ),
    )

    def append_day_status(acc: Column, current: Column) -> Column:
        healthy_days = F.slice(
            reverse(F.filter(acc, lambda day: ~day["outage"])), 1, baseline_days
        )
        counts = sort_array(
            when(current["day"] == last_day, healthy_days["early"]).otherwise(
                healthy_days["deliveries"]
            )
        )
        baseline = when(
            size(counts) > 1, get(counts, shiftright(size(counts) - 1, 1))
        ).cast("double")
        is_outage = (baseline >= MIN_BASELINE_DELIVERIES) & (
            100 * current["deliveries"] < OUTAGE_THRESHOLD_PERCENT * baseline
        )
        return array_append(
            acc,
            current.withField("usual", baseline).withField(
                "outage", is_outage.eqNullSafe(True)
            ),
        )

    day_status_schema = "struct<day: int, deliveries: bigint, early: bigint, usual: double, outage: boolean>"
    return (
        union_all([arrivals.filter(f"day <= {last_day}"), date_spine])
        .groupBy("event_type", "day")
        .agg(count("is_early").alias("deliveries"), count_if("is_early").alias("early"))
        .groupBy("event_type")
        .agg(expr("sort_array(collect_list(struct(day, deliveries, early))) AS days"))
        .select(
            "event_type",
            inline(
                aggregate(
                    "days",
                    array().cast(f"array<{day_status_schema}>"),
                    append_day_status,
                )
            ),
        )
        .selectExpr(
            "event_type",
            "date_from_unix_date(day) AS arrival_date",
            "deliveries",
            "usual",
            "outage",
        )
    )


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Return the missing offset ranges and duplicate offsets in each Kafka partition."""
    offset_counts = bronze.groupBy(*POSITION_COLUMNS).agg(
        count("*").alias("times"), F.min("kafka_timestamp").alias("noticed_at")
    )
    ordered_offsets = OrderedRows(
        with_slices(offset_counts, expr(f"`offset` div {OFFSETS_PER_SLICE}")),
        ["partition"],
        ["offset"],
    )
    findings_sql = """stack(2,
        previous + 1, `offset` - 1, 'gap', `offset` - previous - 1,
        `offset`, `offset`, 'repeat', times - 1
    ) AS (first_offset, last_offset, kind, messages)"""
    return (
        ordered_offsets.scan(previous=RunningAggregate("max", "`offset`", before=True))
        .result()
        .selectExpr("`partition`", findings_sql, "noticed_at")
        .filter("messages > 0")
    )


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Return events with conflicting duplicates, along with the fields that differ."""
    events_with_id = bronze.filter("event_id IS NOT NULL")
    duplicate_ids = materialize(
        events_with_id.groupBy("event_id")
        .agg(
            count_distinct(*POSITION_COLUMNS).alias("deliveries"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .filter("deliveries > 1")
    )
    candidates = filter_possible_matches(
        events_with_id.select("event_id", *COMPARED_FIELDS),
        duplicate_ids,
        ["event_id"],
        duplicate_ids.count(),
    )
    versions = join_on(candidates.distinct(), duplicate_ids, ["event_id"])
    differing_fields = (
        expr(
            f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in COMPARED_FIELDS
    )
    return (
        versions.groupBy(*duplicate_ids.columns)
        .agg(
            count("*").alias("versions"),
            concat_ws(",", *differing_fields).alias("differing_fields"),
        )
        .filter("versions > 1")
        .select(
            "event_id",
            "deliveries",
            "versions",
            "differing_fields",
            "first_seen",
            "last_seen",
        )
    )


def arrival_lag(bronze: DataFrame) -> DataFrame:
    """Return the lag in seconds from event time to Kafka timestamp per arrival date, with exact percentiles."""
    lags = bronze.filter("event_timestamp IS NOT NULL").select(
        utc_day("kafka_timestamp").alias("arrival_date"),
        utc_day("event_timestamp").alias("event_date"),
        expr("unix_micros(kafka_timestamp) - unix_micros(event_timestamp) AS lag"),
        expr("unix_micros(ingested_at) - unix_micros(kafka_timestamp) AS wait"),
    )
    daily_stats = lags.groupBy("arrival_date").agg(
        count("*").alias("deliveries"),
        count_where("lag < 0").alias("early"),
        count_where(f"lag > {HOUR}").alias("over_one_hour"),
        count_where("event_date < arrival_date").alias("from_earlier_day"),
        F.max("lag").alias("longest_lag"),
        F.max("wait").alias("longest_wait"),
    )
    return daily_stats.join(
        exact_percentiles(lags, ["arrival_date"], "lag", LAG_PERCENTILES),
        "arrival_date",
    ).selectExpr(
        "arrival_date",
        "deliveries",
        "early",
        "over_one_hour",
        "from_earlier_day",
        *(
            f"p{percentile} / {SECOND} AS p{percentile}_lag"
            for percentile in LAG_PERCENTILES
        ),
        f"longest_lag / {SECOND} AS max_lag",
        f"longest_wait / {SECOND} AS max_ingest_wait",
    )


def query_bronze_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readiness and freshness metrics for bronze."""
    return bronze_readiness(spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS))


def query_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume per event type, with outage days flagged."""
    return feed_outages(read_table(spark, data_dir, BRONZE_EVENTS))


def query_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and duplicate Kafka offsets in bronze."""
    return offset_gaps(read_table(spark, data_dir, BRONZE_EVENTS))


def query_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with conflicting duplicates."""
    return duplicate_conflicts(read_table(spark, data_dir, BRONZE_EVENTS))


def query_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival lag statistics."""
    return arrival_lag(read_table(spark, data_dir, BRONZE_EVENTS))
