"""Publish the staging views and marts as persistent catalog views for SQL-only consumers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillflow.functions.utc import utc_day_sql
from tillflow.layers.staging import STAGING_VIEWS
from tillflow.schemas import MARTS, Table
from tillflow.sources import files
from tillflow.sources.store import UNDATED, TableStore
from tillflow.sources.tables import resolve_table_path


def publish_catalog_views(
    spark: SparkSession, namespace: str, silver: str, gold: str
) -> None:
    """Create or update catalog views in ``namespace`` over the current silver tables and the last published marts.

    The view of a mart that was never published is empty. The views store no data. Each is altered atomically and
    stays readable throughout. If a call is interrupted, calling again completes it.
    """
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(files.qualify_path(spark, f'{gold}/_names'))}"
    )
    silver_store = TableStore(spark, silver)
    gold_store = TableStore(spark, gold)
    queries = {mart.name: _current_rows_sql(gold_store, mart) for mart in MARTS}
    for view in STAGING_VIEWS:
        columns = ", ".join(
            [
                *view.columns[:-2],
                f"event_timestamp AS {view.time_column}",
                view.day_column,
            ]
        )
        subquery = _current_rows_sql(
            silver_store,
            view.source,
            view.day_column,
            is_external=not silver_store.has(view.source),
        )
        queries[view.name] = f"SELECT {columns} FROM ({subquery})"
    for name, query in queries.items():
        ddl_command = (
            "ALTER" if spark.catalog.tableExists(f"{namespace}.{name}") else "CREATE"
        )
        spark.sql(f"{ddl_command} VIEW {namespace}.{name} AS {query}")


def _current_rows_sql(
    store: TableStore,
    table: Table,
    day_column: str | None = None,
    is_external: bool = False,
) -> str:
    """Build a query for a table's current rows. The optional ``day_column`` uses the partition column if there is one."""
    folders = store.folders(table)
    column_exprs = {field.name: field.name for field in table.schema}
    if day_column:
        column_exprs[day_column] = utc_day_sql(table.dated_by)

    if is_external:
        source = _file_source_sql(
            store.spark, resolve_table_path(store.spark, store.location, table)
        )
    elif not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        )
        source = f"(SELECT {null_columns}) WHERE false"
    elif UNDATED in folders:
        source = _file_source_sql(store.spark, store.path(*folders[UNDATED]))
    else:
        column_exprs[day_column or table.dated_by] = "CAST(period AS date)"
        current_partitions = ", ".join(
            _quote_sql_string(path.partition("/")[2])
            for paths in folders.values()
            for path in paths
        )
        partition_filter = f"concat('write=', `write`, '/period=', CAST(period AS string)) IN ({current_partitions})"
        source = f"{_file_source_sql(store.spark, store.path(table.name))} WHERE {partition_filter}"
    return f"SELECT {', '.join(f'{expr} AS {name}' for name, expr in column_exprs.items())} FROM {source}"


def _file_source_sql(spark: SparkSession, location: str) -> str:
    path = files.qualify_path(spark, location).replace("`", "``")
    return f"{'delta' if files.is_delta(spark, location) else 'parquet'}.`{path}`"


def _quote_sql_string(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
