"""Spark settings and query plan assertions for the corpus tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import get_physical_plan


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    if "spark" in request.fixturenames:
        request.getfixturevalue("setting")("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def assert_native(monkeypatch: pytest.MonkeyPatch):
    """Assert that a result and its Parquet writes avoid Python UDFs and cross/nested-loop joins."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def check_plans(result_df):
        for plan in (*plans, get_physical_plan(result_df)):
            assert not re.search(
                "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return check_plans
