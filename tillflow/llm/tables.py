"""Corpus table definitions. Each table is stored in the corpus folder as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import Table
from tillflow.sources.tables import get_parquet_path

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(table.ddl).parquet(get_parquet_path(data_dir, table))
