"""Tests that every query with a SQL definition returns exactly the same rows as that SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_matches_sql
from tillflow.catalog import load_sql_definition, has_sql_definition, discover_queries
from tillflow.sources.bronze import BronzeNotReady

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
# Physical operators that compare every pair of rows or run row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    result = QUERIES[name](spark.newSession(), data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if has_sql_definition(name):
        assert_matches_sql(result, load_sql_definition(name), data_dir)
    return result


@contextmanager
def started(
    request: pytest.FixtureRequest, run: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future]]:
    """Submit a test class's selected cases to a thread pool and yield their futures by query name.

    Queries this small spend most of their time waiting, so they are run concurrently.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, sample_dir):
        with started(request, lambda name: check(spark, name, sample_dir)) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_its_sql(self, checks, name):
        checks[name].result()


class TestOnAwkwardDataWithHotKeysSplit:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir, split_small_groups):
        with started(request, lambda name: check(spark, name, awkward_dir)) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_its_sql(self, checks, name):
        checks[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, empty_dir):
        with started(request, lambda name: check(spark, name, empty_dir)) as futures:
            yield futures

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES_WITH_SQL if name != "topic_to_gold"]
    )
    def test_query_matches_its_sql(self, checks, name):
        checks[name].result()

    @pytest.mark.parametrize("name", ["topic_to_gold"])
    def test_empty_topic_raises_bronze_not_ready(self, checks, name):
        with pytest.raises(BronzeNotReady):
            checks[name].result()
