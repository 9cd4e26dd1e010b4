"""Command-line interface. Exits with 0 on success, 3 if bronze is not ready, and 4 if a data quality check fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillflow.catalog import discover_queries
from tillflow.layers.marts import build_marts
from tillflow.layers.silver import (
    CART_ROUTE,
    ORDER_ROUTE,
    ROUTES,
    VIEW_ROUTE,
    require_fields,
    route_events,
)
from tillflow.layers.staging import register_staging_views, build_staging_views
from tillflow.learning.recommendations import write_recommendations
from tillflow.learning.scoring import PREDICTORS
from tillflow.plans.compaction import (
    DEFAULT_FILE_BYTES,
    compact_bronze,
    compact_bronze_online,
    layout_report,
)
from tillflow.plans.erasure import Lake, erase_shoppers
from tillflow.plans.gold import register_marts, run_gold
from tillflow.plans.incremental import merge_unread
from tillflow.plans.quarantine import dead_letter_malformed, quarantine_rejected
from tillflow.plans.refresh import RefreshRun, refresh, replay, topic_to_gold
from tillflow.plans.refunds import merge_refunds
from tillflow.plans.repair import replay_repairs
from tillflow.plans.restatement import restate_funnel, store_funnel
from tillflow.plans.silver import bootstrap_silver, run_silver
from tillflow.quality.checks import STAGING_CHECKS, Check, run_checks
from tillflow.quality.declared import read_checks
from tillflow.quality.deliveries import bronze_readiness
from tillflow.schemas import BRONZE_EVENTS, DAILY_FUNNEL, EVENT_FIELDS
from tillflow.session import build_session
from tillflow.sources.bronze import (
    SINK_FORMATS,
    BronzeFiles,
    BronzeNotReady,
    format_options,
    read_bronze,
    read_bronze_merged_schema,
)
from tillflow.sources.scratch import cached
from tillflow.sources.store import TableStore
from tillflow.sources.tables import read_silver
from tillflow.sources.topic import FileTopic, KafkaTopic, Topic, stream_files
from tillflow.streaming import aggregates, carts, dedup, payments, sessions
from tillflow.streaming.backfill import backfill
from tillflow.streaming.ingest import start_ingest
from tillflow.streaming.live import AVAILABLE_NOW_TRIGGER, Trigger, get_checkpoint_path
from tillflow.streaming.silver import start_silver_upsert

log = logging.getLogger(__name__)

# Python already uses exit code 1 for uncaught exceptions and 2 for invalid arguments.
SUCCESS, NOT_READY, CHECKS_FAILED = 0, 3, 4

# Job name -> (start function, event routes), with one input stream per route. Jobs without routes get the raw stream.
STREAMING_JOBS = {
    "dedup": (dedup.start_bounded_dedup, []),
    "feed-health": (aggregates.start_feed_health, []),
    "hourly-revenue": (aggregates.start_hourly_revenue, [ORDER_ROUTE]),
    "daily-funnel": (aggregates.start_daily_funnel, ROUTES),
    "trending-products": (aggregates.start_trending_products, [VIEW_ROUTE]),
    "sessions": (sessions.start_sessions, [VIEW_ROUTE]),
    "abandoned-carts": (carts.start_abandoned_carts, [CART_ROUTE, ORDER_ROUTE]),
    "payment-alerts": (payments.start_payment_alerts, [ORDER_ROUTE]),
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def ingest_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the topic's messages to bronze."""
    options = {
        "fields": EVENT_FIELDS | dict(args.field),
        "starting": args.starting,
        "sink_format": args.format,
    }
    start_ingest(
        spark,
        _build_topic(args),
        args.bronze,
        args.progress,
        trigger=_build_trigger(args),
        **options,
    ).awaitTermination()


def readiness_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that bronze contains data and report its freshness."""
    _show(bronze_readiness(spark, args.bronze, args.format))


def silver_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean bronze and merge it into the silver tables."""
    if args.incremental:
        merge_unread(
            read_bronze(spark, args.bronze, args.format),
            args.silver,
            sink_format=args.format,
        )
    else:
        run = run_silver(spark, args.bronze, args.silver, sink_format=args.format)
        _show(run.summary())
        _show(run.merge_report())


def adopt_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bootstrap a new silver location from existing Parquet or Delta tables."""
    bootstrap_silver(spark, args.views, args.carts, args.orders, args.silver)


def gold_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the marts and publish them if the data quality checks pass."""
    run = run_gold(
        spark,
        args.silver,
        args.gold,
        () if args.skip_tests else _load_checks(spark, args),
        args.namespace,
    )
    _show(run.verdicts)
    return SUCCESS if run.published else CHECKS_FAILED


def check_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run data quality checks on the silver tables and on marts computed from them, without publishing."""
    silver = read_silver(spark, args.silver)
    relations = build_staging_views(silver) | {
        mart.name: df for mart, df in build_marts(silver).items()
    }
    with cached(run_checks(relations, _load_checks(spark, args))) as results_df:
        _show(results_df)
        return SUCCESS if results_df.filter("should_error").isEmpty() else CHECKS_FAILED


def refresh_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check bronze readiness, merge into silver, then rebuild and validate gold."""
    options = _build_refresh_options(spark, args)
    return _report_run(
        refresh(
            spark,
            args.bronze,
            args.silver,
            args.gold,
            incremental=args.incremental,
            **options,
        )
    )


def replay_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild silver and gold from bronze alone, into empty locations."""
    return _report_run(
        replay(
            spark,
            args.bronze,
            args.silver,
            args.gold,
            **_build_refresh_options(spark, args),
        )
    )


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest the topic's backlog, then refresh silver and gold."""
    locations = args.bronze, args.progress, args.silver, args.gold
    return _report_run(
        topic_to_gold(
            spark, _build_topic(args), *locations, **_build_refresh_options(spark, args)
        )
    )


def repair_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair messages with known producer errors and merge them into silver."""
    replay_repairs(spark, args.bronze, args.silver, sink_format=args.format)


def refunds_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge orders and refunds into silver, and report daily revenue net of refunds."""
    _write_or_show(
        merge_refunds(spark, args.bronze, args.silver, args.format), args.output
    )


def erase_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase shopper data from all layers and list the superseded paths that must then be deleted."""
    user_selector = (
        spark.read.parquet(args.users)
        if args.users
        else timedelta(days=args.inactive_days)
    )
    for path in erase_shoppers(
        Lake(spark, args.bronze, args.silver, args.gold, args.format, args.namespace),
        user_selector,
    ):
        print(path)


def restate_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate and show the stored funnel dates affected by bronze data. Run before merging into silver."""
    silver = read_silver(spark, args.silver)
    if not TableStore(spark, args.output).has(DAILY_FUNNEL):
        store_funnel(silver, args.output)
    _show(
        restate_funnel(
            silver, read_bronze(spark, args.bronze, args.format), args.output
        )
    )


def compact_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact bronze into a few large files per ingestion date, either online during ingestion or as a copy."""
    if args.output:
        compact_bronze(spark, args.bronze, args.output, args.file_bytes, args.format)
    else:
        compact_bronze_online(spark, args.bronze, args.file_bytes, args.format)
    _show(layout_report(spark, args.output or args.bronze, args.format))


def quarantine_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the bronze rows rejected from silver."""
    rejected_df = quarantine_rejected(
        read_bronze_merged_schema(spark, args.bronze, args.format), args.output
    )
    _show(rejected_df.groupBy("reason").count())


def dead_letters_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write messages that cannot be fully parsed to a dead-letter table."""
    _show(
        dead_letter_malformed(_build_topic(args).read(spark), args.output)
        .groupBy("reason")
        .count()
    )


def live_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from an event stream."""
    job, routes = STREAMING_JOBS[args.job]
    events_df = stream_files(
        spark, args.events, BRONZE_EVENTS, format_options(args.format), args.format
    )
    streams = [route_events(require_fields(events_df), route) for route in routes] or [
        events_df
    ]
    job(*streams, args.output, _build_trigger(args)).awaitTermination()


def backfill_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a streaming job from the tables in a data directory."""
    job, routes = STREAMING_JOBS[args.job]
    tables = [route.table for route in routes] or [BRONZE_EVENTS]
    backfill(
        spark,
        args.data,
        tables,
        job,
        args.output,
        batches=args.batches,
        in_arrival_order=args.job == "dedup",
    )


def live_silver_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream upserts from the topic directly into the silver tables."""
    messages_df = _build_topic(args).stream(spark, get_checkpoint_path(args.silver))
    start_silver_upsert(
        messages_df, args.silver, _build_trigger(args)
    ).awaitTermination()


def train_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model, save it, and show its results."""
    _write_or_show(
        PREDICTORS[args.name].train(read_silver(spark, args.silver), args.model),
        args.output,
    )


def score_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the latest data with a saved model."""
    _write_or_show(
        PREDICTORS[args.name].score(
            read_silver(spark, args.silver), PipelineModel.load(args.model)
        ),
        args.output,
    )


def recommend_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on the full event history and overwrite every shopper's recommendations."""
    write_recommendations(read_silver(spark, args.silver), args.output)


def unused_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """List directories no longer referenced by a location's current tables, or superseded bronze files."""
    if args.bronze:
        paths = BronzeFiles.at(spark, args.bronze, args.format).unused()
    else:
        paths = TableStore(spark, args.location).unused_folders()
    for path in paths:
        print(path)


def sql_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the staging views and the published marts."""
    if args.silver:
        register_staging_views(read_silver(spark, args.silver))
    if args.gold:
        register_marts(spark, args.gold)
    _write_or_show(spark.sql(args.statement), args.output)


def named_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        if {"bronze", "events"} & {*locations} or handler is unused_command:
            subparser.add_argument(
                "--format",
                choices=SINK_FORMATS,
                default="parquet",
                help="how bronze is stored",
            )
        return subparser

    ingest_parser = add_command("ingest", ingest_command, "bronze", "progress")
    ingest_parser.add_argument(
        "--starting",
        choices=["earliest", "latest"],
        default="earliest",
        help="for a first start",
    )
    ingest_parser.add_argument(
        "--field",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=TYPE",
        help="added field",
    )
    add_command("readiness", readiness_command, "bronze")
    silver_parser = add_command("silver", silver_command, "bronze", "silver")
    add_command("adopt", adopt_command, "views", "carts", "orders", "silver")
    gold_parser = add_command("gold", gold_command, "silver", "gold")
    gold_parser.add_argument(
        "--skip-tests", action="store_true", help="publish without the data tests"
    )
    check_parser = add_command("check", check_command, "silver")
    refresh_parser = add_command("refresh", refresh_command, "bronze", "silver", "gold")
    replay_parser = add_command("replay", replay_command, "bronze", "silver", "gold")
    run_parser = add_command("run", run_command, "bronze", "progress", "silver", "gold")
    add_command("restate", restate_command, "bronze", "silver", "output")
    add_command("repair", repair_command, "bronze", "silver")
    refunds_parser = add_command("refunds", refunds_command, "bronze", "silver")
    erase_parser = add_command("erase", erase_command, "bronze", "silver", "gold")
    erase_group = erase_parser.add_mutually_exclusive_group(required=True)
    erase_group.add_argument(
        "--users", metavar="LOCATION", help="a Parquet table with the column user_id"
    )
    erase_group.add_argument(
        "--inactive-days",
        type=int,
        metavar="DAYS",
        help="erase all who were not seen for longer",
    )
    compact_parser = add_command("compact", compact_command, "bronze")
    compact_parser.add_argument(
        "--output",
        metavar="LOCATION",
        help="write a copy here and leave bronze as it is",
    )
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=DEFAULT_FILE_BYTES,
        help="target size of a file",
    )
    add_command("quarantine", quarantine_command, "bronze", "output")
    dead_letters_parser = add_command("dead-letters", dead_letters_command, "output")
    live_parser = add_command("live", live_command, "events", "output")
    live_parser.add_argument(
        "job",
        choices=STREAMING_JOBS,
        help="dedup and feed-health read bronze; the rest, the output of dedup",
    )
    live_silver_parser = add_command("live-silver", live_silver_command, "silver")
    backfill_parser = add_command("backfill", backfill_command, "data", "output")
    backfill_parser.add_argument("job", choices=STREAMING_JOBS)
    backfill_parser.add_argument("--batches", type=int, default=3)
    train_parser = add_command("train", train_command, "silver", "model")
    score_parser = add_command("score", score_command, "silver", "model")
    add_command("recommend", recommend_command, "silver", "output")
    unused_group = add_command("unused", unused_command).add_mutually_exclusive_group(
        required=True
    )
    unused_group.add_argument("--location", help="a silver, gold or live location")
    unused_group.add_argument("--bronze", metavar="LOCATION")
    sql_parser = add_command("sql", sql_command)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--silver", metavar="LOCATION", help="where the staging views read"
    )
    sql_parser.add_argument("--gold", metavar="LOCATION", help="where the marts are")
    query_parser = add_command("query", named_query_command, "data")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of those below"
    )
    query_parser.epilog = "\n".join(
        f"{name:30} {query.__doc__}" for name, query in discover_queries().items()
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter

    for subparser in (silver_parser, refresh_parser):
        subparser.add_argument(
            "--incremental",
            action="store_true",
            help="work only from the newly ingested rows",
        )
    for subparser in (
        gold_parser,
        check_parser,
        refresh_parser,
        replay_parser,
        run_parser,
    ):
        subparser.add_argument(
            "--checks",
            metavar="FILE",
            help="a TOML file of data tests, in place of the usual eight",
        )
    for subparser in (
        gold_parser,
        refresh_parser,
        replay_parser,
        run_parser,
        erase_parser,
    ):
        subparser.add_argument(
            "--namespace", help="give the staging views and marts lasting names here"
        )
    for subparser in (train_parser, score_parser):
        subparser.add_argument("name", choices=PREDICTORS)
    for subparser in (
        train_parser,
        score_parser,
        sql_parser,
        query_parser,
        refunds_parser,
    ):
        subparser.add_argument(
            "--output",
            metavar="LOCATION",
            help="write all rows here in place of showing the first",
        )
    for subparser in (
        ingest_parser,
        run_parser,
        dead_letters_parser,
        live_silver_parser,
    ):
        subparser.add_argument(
            "--topic",
            required=True,
            help="a folder of message files, or a name with --brokers",
        )
        subparser.add_argument("--brokers", help="Kafka bootstrap servers")
        subparser.add_argument(
            "--option",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
    for subparser in (ingest_parser, live_parser, live_silver_parser):
        subparser.add_argument(
            "--drain", action="store_true", help="stop when the backlog is done"
        )
        subparser.add_argument(
            "--every",
            default="0 seconds",
            metavar="INTERVAL",
            help="time between batches",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    try:
        return (
            args.run(SparkSession.getActiveSession() or build_session(), args)
            or SUCCESS
        )
    except BronzeNotReady as exc:
        log.error("%s", exc)
        return NOT_READY


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_topic(args: argparse.Namespace) -> Topic:
    options = dict(args.option)
    return (
        KafkaTopic(args.brokers, args.topic, options)
        if args.brokers
        else FileTopic(args.topic, options)
    )


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if args.drain else {"processingTime": args.every}


def _load_checks(spark: SparkSession, args: argparse.Namespace) -> Sequence[Check]:
    return read_checks(spark, args.checks) if args.checks else STAGING_CHECKS


def _build_refresh_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, Any]:
    return {
        "sink_format": args.format,
        "checks": _load_checks(spark, args),
        "namespace": args.namespace,
    }


def _report_run(run: RefreshRun) -> int:
    _show(run.report())
    return SUCCESS if run.ok else CHECKS_FAILED


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(100, truncate=60)
