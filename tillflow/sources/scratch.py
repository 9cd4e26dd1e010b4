"""Scratch space in the cluster's shared checkpoint directory, where results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.files import qualify_path, resolve_hadoop_path


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/tillflow-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder and delete it on exit."""
    folder = new_scratch_path(spark, label)
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


class ScratchDirectory:
    """A new directory under the scratch root. It has no pre-existing data, so its contents are safe to delete."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.location = qualify_path(spark, new_scratch_path(spark, label))

    def remove(self, locations: Iterable[str]) -> None:
        for location in locations:
            if not qualify_path(self._spark, location).startswith(f"{self.location}/"):
                raise ValueError(f"{location} is not inside {self.location}")
            fs, path = resolve_hadoop_path(self._spark, location)
            fs.delete(path, True)


def materialize(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``rows`` under the scratch root, or under its subdirectory ``parent_dir``, and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives the planner the
    actual size, so it broadcasts the result only if it is small. Without ``parent_dir``, the files are
    deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_scratch_path(spark, "rows")
    )
    rows.write.parquet(folder)
    if not parent_dir:
        fs, path = resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. The lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
