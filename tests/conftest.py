from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_shop import generate_edge_case_tables
from tests.shop import JobPaths, write_tables
from tillflow.operators import bloom, cooccurrence, skew
from tillflow.quality import deliveries
from tillflow.session import build_session
from tillflow.streaming import live


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Return a session in a non-UTC time zone with DST. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def places(tmp_path: Path) -> JobPaths:
    return JobPaths(*(str(tmp_path / name) for name in JobPaths._fields))


@pytest.fixture(scope="class")
def split_small_groups() -> Iterator[None]:
    """Override size thresholds so that small test tables exercise the code paths for large or skewed groups."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "HOT_PARTITION_SHARE", 0.001)
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 6)
        monkeypatch.setattr(skew, "MIN_SLICES", 2)
        monkeypatch.setattr(skew, "DRAWS_PER_SLICE", 2)
        monkeypatch.setattr(bloom, "MAX_HASHES", 0)
        monkeypatch.setattr(cooccurrence, "MIN_ANCHOR_ITEMS", 3)
        monkeypatch.setattr(cooccurrence, "ITEMS_PER_TILE", 2)
        monkeypatch.setattr(deliveries, "OFFSETS_PER_SLICE", 4)
        monkeypatch.setattr(live, "BULK_SHARE", 1000)
        yield
