"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillflow.operators.bloom import filter_definite_misses, filter_possible_matches


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents even with null or duplicate ids.

    The struct is never null and its null fields compare as equal, so it is a null-safe join key.
    """
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def document_sort_key(key_col: str) -> Column:
    """Return a sort key that orders document keys by id, with null ids last."""
    return F.struct(
        col(key_col)["doc_id"].isNull().alias("unnamed"), col(key_col).alias("key")
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in an array function, it would run per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any columns with the same names.

    The struct is passed through ``explode`` so that a later filter on one of its fields cannot recompute it.
    """
    temp_col = get_unused_column_name(df, "fields")
    df = df.withColumn(temp_col, explode(array(struct)))
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join the second column of ``findings`` onto ``docs`` as ``output_col``; unmatched documents get null.

    ``findings`` must be materialized, with a unique ``document_key`` as its first column. When it is small enough
    for a Bloom filter, documents that definitely have no match bypass the join.
    """
    join_key = get_unused_column_name(docs, f"{output_col}_key")
    keyed_docs, findings, n_findings = (
        docs.withColumn(join_key, document_key()),
        findings.toDF(join_key, output_col),
        findings.count(),
    )
    joined = filter_possible_matches(keyed_docs, findings, [join_key], n_findings).join(
        findings, join_key, "left"
    )
    return joined.unionByName(
        filter_definite_misses(keyed_docs, findings, [join_key], n_findings),
        allowMissingColumns=True,
    ).drop(join_key)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise ``ValueError`` rather than truncate if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema. It is a single literal, so it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
