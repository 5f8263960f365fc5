"""Check trip partner counts on dense data against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import shutil
from datetime import datetime, timedelta

from platerun.plans import maps
from platerun.plans.cross_checks import load_sql
from platerun.schemas import STORED_ORDER_SCHEMA
from tests.comparing import assert_matches_sql
from tests.samples import make_stored_order, write_rows


def test_partner_counts_are_exact_for_bursts_ties_and_boundary_coordinates(
    spark, awkward_tables, tmp_path, as_if_large
):
    rng = random.Random(23)
    midnight = datetime(2024, 3, 10)
    points = [("37.5", "127.25")] * 4 + [("37.5044", "127.25"), ("37.5046", "127.25")]
    points += [
        ("-0.001", "179.999"),
        ("0.001", "-179.999"),
        ("85", "10"),
        ("85", "10.05"),
    ]
    timestamps = [
        midnight + timedelta(minutes=minutes, milliseconds=100 * tenths)
        for minutes in (-10, 0, 10, 21)
        for tenths in range(-9, 10)
    ]
    orders = [
        make_stored_order(
            str(i), *rng.choice(points), delivery_date=rng.choice(timestamps)
        )
        for i in range(900)
    ]
    orders += [make_stored_order(delivery_id, "10", "10") for delivery_id in "ab"]
    tables_dir = shutil.copytree(awkward_tables, tmp_path / "tables")
    write_rows(tables_dir / "stored_deliveries.parquet", STORED_ORDER_SCHEMA, orders)
    result_df = maps.shared_trip_partners(spark, str(tables_dir))
    assert_matches_sql(result_df, load_sql("shared_trip_partners"), tables_dir)
