"""Shared pytest fixtures: a session-scoped SparkSession, input tables and job config."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from platerun.config import JobConfig
from platerun.operators.skew import MIN_CHUNK_ROWS_SETTING
from platerun.outputs import Outputs
from platerun.session import build_session, changed_settings
from platerun.sinks.writes import RetryPolicy
from platerun.sources.tables import INPUT_SCHEMAS
from platerun.sources.topic import FileTopic
from tests.odd_rows import build_edge_case_tables
from tests.samples import read_rows, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    # Use DST time zones other than UTC and the business zone: results must not depend on them.
    jvm_timezone = "America/Los_Angeles"
    session_timezone = "America/New_York"
    java_options = f"-Duser.timezone={jvm_timezone} -Dderby.system.home={temp_dir}"
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": session_timezone,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(
    sample_tables: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    """Return a directory containing the smallest sample tables with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    for table, edge_case_rows in build_edge_case_tables().items():
        rows = read_rows(sample_tables / "sf0.001", table) + edge_case_rows
        write_rows(tables_dir / f"{table}.parquet", INPUT_SCHEMAS[table], rows)
    return tables_dir


@pytest.fixture
def config(tmp_path: Path, setting: Callable[[str, object], None]) -> JobConfig:
    """Configure a job with an empty topic and outputs, few state partitions and no retry delay."""
    setting("spark.sql.shuffle.partitions", 2)
    (tmp_path / "topic").mkdir()
    return JobConfig(
        topic=FileTopic(str(tmp_path / "topic")),
        output_dir=str(tmp_path / "outputs"),
        checkpoint_dir=str(tmp_path / "checkpoints"),
        input_dir=str(tmp_path / "inputs"),
        retry=RetryPolicy(first_pause_seconds=0),
    )


@pytest.fixture
def outputs(spark: SparkSession, config: JobConfig) -> Outputs:
    return Outputs(spark, config)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_settings(spark, {name: value})
        )


@pytest.fixture
def as_if_large(setting: Callable[[str, object], None]) -> None:
    """Force large-data code paths: lower the skew split threshold and disable auto-broadcast."""
    setting(MIN_CHUNK_ROWS_SETTING, 3)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
