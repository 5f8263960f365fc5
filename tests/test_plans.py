"""Tests that deterministic plans match their reference SQL and avoid unscalable operators."""

from __future__ import annotations

import inspect

import pytest

from platerun import plans
from platerun.plans import cross_checks
from tests.comparing import assert_matches_sql, get_physical_plan

PLANS = plans.catalog()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", [name for name in PLANS if cross_checks.has_sql(name)])
def test_plan_matches_reference_sql(spark, awkward_tables, name):
    result_df = PLANS[name](spark, str(awkward_tables))
    assert_matches_sql(result_df, cross_checks.load_sql(name), awkward_tables)
    physical_plan = get_physical_plan(result_df)
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ]
    assert physical_plan.count("from_json(") <= physical_plan.count("FileScan")


def test_every_plan_has_docstring_and_requires_only_session_and_input_dir():
    for name, plan_fn in PLANS.items():
        assert inspect.getdoc(plan_fn), name
        inspect.signature(plan_fn).bind("session", "folder")
