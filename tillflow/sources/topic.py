"""Event topic sources that provide messages with ``value``, ``timestamp``, ``partition`` and ``offset`` columns."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import POSITION_COLUMNS, TOPIC_MESSAGES, Table
from tillflow.sources import files
from tillflow.sources.tables import resolve_table_path

# Where a job without a checkpoint starts reading. An existing checkpoint always takes precedence.
StartingOffsets = Literal["earliest", "latest"]


def stream_files(
    spark: SparkSession,
    location: str,
    table: Table,
    options: Mapping[str, str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream a single file, or the files that arrive in a folder and its subfolders."""
    if files.is_file(spark, location):
        # The file stream source requires a directory or glob, so express a single file as a glob.
        location = f"{files.glob_literal(location[:-1])}[{location[-1]}]"
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, **(options or {})
    )
    return reader.load(location, file_format)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, spark: SparkSession, starting_offsets: StartingOffsets
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # Without this, each Kafka partition is read by a single task, regardless of skew.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the topic as a batch."""
        return (
            spark.read.format("kafka")
            .options(**self.reader_options(spark, "earliest"))
            .load()
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting_offsets: StartingOffsets = "earliest",
    ) -> DataFrame:
        """Stream the messages. The connector saves its initial offsets in ``checkpoint`` automatically."""
        return (
            spark.readStream.format("kafka")
            .options(**self.reader_options(spark, starting_offsets))
            .load()
        )


@dataclass(frozen=True)
class FileTopic:
    """A topic exported as Parquet files of messages.

    Parsing JSON is much slower than reading it. If there are too few files to keep the cluster busy, set
    ``tasks`` to repartition the messages across that many tasks.
    """

    location: str
    options: Mapping[str, str] = field(default_factory=dict)
    tasks: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""
        return self._spread(
            spark.read.schema(TOPIC_MESSAGES.ddl).parquet(
                self.location, recursiveFileLookup=True
            )
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting_offsets: StartingOffsets = "earliest",
    ) -> DataFrame:
        """Stream the messages after any initial offsets saved in ``checkpoint`` on the first run."""
        offsets_path = f"{checkpoint}/start_position"
        is_first_run = not (
            files.exists(spark, offsets_path)
            or files.exists(spark, f"{checkpoint}/metadata")
        )
        if is_first_run and starting_offsets == "latest":
            self._save_end_offsets(spark, offsets_path)

        messages_df = self._spread(
            stream_files(spark, self.location, TOPIC_MESSAGES, self.options)
        )
        if not files.exists(spark, offsets_path):
            return messages_df
        return (
            messages_df.join(spark.read.parquet(offsets_path), "partition", "left")
            .filter("backlog_end IS NULL OR `offset` > backlog_end")
            .drop("backlog_end")
        )

    def _spread(self, messages_df: DataFrame) -> DataFrame:
        return (
            messages_df.repartition(self.tasks, *POSITION_COLUMNS)
            if self.tasks
            else messages_df
        )

    def _save_end_offsets(self, spark: SparkSession, location: str) -> None:
        temp_path = f"{location}-{uuid.uuid4().hex}.draft"
        self.read(spark).groupBy("partition").agg(
            F.max("offset").alias("backlog_end")
        ).write.parquet(temp_path)
        files.publish(spark, temp_path, location)


Topic = KafkaTopic | FileTopic


def open_exported_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Return the exported topic stored in ``data_dir``."""
    return FileTopic(resolve_table_path(spark, data_dir, TOPIC_MESSAGES))
