"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from platerun.plans import history, producer, sales
from tests.comparing import get_physical_plan


@pytest.fixture
def plan_of(spark, awkward_tables, setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    return lambda plan_fn: get_physical_plan(plan_fn(spark, str(awkward_tables)))


def get_scanned_columns(physical_plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", physical_plan)
    ]


def test_scans_apply_predicate_pushdown_and_column_pruning(plan_of):
    assert "LessThan(msg_time," in plan_of(history.order_table_as_of)
    physical_plan = plan_of(sales.fit_charge_tariff)
    assert "GreaterThan(delivery_charge,0)" in physical_plan
    assert get_scanned_columns(physical_plan) == [
        {"delivery_distance", "delivery_destination", "delivery_charge"}
    ]


def test_geocode_join_is_salted_without_forced_broadcast(plan_of, as_if_large):
    physical_plan = plan_of(producer.geocode_enrich)
    assert "Broadcast" not in physical_plan and "_salt" in physical_plan
