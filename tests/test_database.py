"""Tests for JDBC upserts, run against an embedded database."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from platerun.schemas import (
    DELIVERY_INFORMATION,
    PAY_PER_CATEGORY,
    build_quarantine_spec,
)
from platerun.sinks import database
from platerun.sinks.database import Database, DatabaseTable
from platerun.sinks.dialects import Derby, PostgreSQL
from platerun.streaming.order_stream import OrderStream
from tests.comparing import assert_same_rows
from tests.samples import (
    publish_messages,
    create_dataframe,
    make_messages,
    make_order_json,
    make_stored_order,
)


def make_order_version(second, **overrides):
    metadata = {
        "msg_partition": 0,
        "msg_offset": 1,
        "msg_time": datetime(2024, 1, 1, 0, 0, second),
    }
    return make_stored_order("A", **overrides) | metadata


def create_table(spark, spec):
    table = DatabaseTable(spark, Database.in_memory(), spec)
    table.create()
    table.create()
    return table


def test_keys_differing_in_case_or_trailing_spaces_are_distinct(spark):
    table = create_table(spark, PAY_PER_CATEGORY)
    categories = ["a", "a ", "A", "", " "]
    rows = [
        (date(2024, 1, 5), category, Decimal(n))
        for n, category in enumerate(categories)
    ]
    table.upsert(create_dataframe(spark, PAY_PER_CATEGORY.schema, rows))
    rows[1] = (date(2024, 1, 5), "a ", Decimal("-0.0001"))
    table.upsert(create_dataframe(spark, PAY_PER_CATEGORY.schema, rows[1:2]))
    assert_same_rows(table.read(), rows)


def test_upsert_replaces_entire_row_only_for_newer_message(spark):
    table = create_table(spark, DELIVERY_INFORMATION)
    latest = make_order_version(
        3,
        user_id=None,
        delivery_destination="'\" " + "🍜" * 251 + " ",
        delivery_date=datetime(2024, 3, 10, 2, 30),
    )
    for row in (make_order_version(2), latest, make_order_version(1), latest):
        table.upsert(create_dataframe(spark, DELIVERY_INFORMATION.schema, [row]))
    assert_same_rows(table.read(), [latest.values()])


@pytest.mark.parametrize("concurrently", [False, True])
def test_upsert_respects_batch_size_and_is_retryable_after_partial_failure(
    spark, monkeypatch, concurrently
):
    monkeypatch.setattr(Derby, "merges_concurrently", concurrently)
    table = DatabaseTable(
        spark, replace(Database.in_memory(), connections=2), PAY_PER_CATEGORY
    )
    table.create()
    update_counts, original_transact, failure_flags = [], database._transact, []

    def flaky_transact(connection, *statements):
        if len(statements) > 1 and failure_flags and failure_flags.pop():
            raise ConnectionError("lost between two chunks")
        update_counts.extend(original_transact(connection, *statements))

    def make_totals(count, amount):
        rows = [(date(2024, 1, 5), f"c{n}", Decimal(amount)) for n in range(count)]
        return create_dataframe(spark, PAY_PER_CATEGORY.schema, rows)

    monkeypatch.setattr(database, "_transact", flaky_transact)
    table.upsert(make_totals(2600, 1))
    failure_flags += [True, False]
    with pytest.raises(ConnectionError):
        table.upsert(make_totals(2700, 2))
    assert 0 < table.read().filter("total_food_price = 2").count() < 2700
    table.upsert(make_totals(2700, 2))
    assert max(update_counts) == 1000
    assert_same_rows(table.read(), make_totals(2700, 2).collect())


def test_order_with_forbidden_character_is_quarantined(spark, config, monkeypatch):
    monkeypatch.setattr(Derby, "forbidden_character", PostgreSQL.forbidden_character)
    config = replace(config, database=Database.in_memory())
    publish_messages(
        config,
        make_messages([make_order_json(), make_order_json(foodCategory="nul\0")]),
    )
    outputs = OrderStream(
        spark, config, [DELIVERY_INFORMATION, PAY_PER_CATEGORY]
    ).drain()
    for table in (DELIVERY_INFORMATION, PAY_PER_CATEGORY):
        assert_same_rows(outputs.read(table).select("food_category"), [("국수",)])
    quarantined = outputs.read(build_quarantine_spec(DELIVERY_INFORMATION))
    reasons = quarantined.select("msg_offset", "refusal_reason")
    assert_same_rows(reasons, [(1, "U+0000 in food_category")])


def test_postgresql_statements_upsert_on_duckdb():
    spec = DELIVERY_INFORMATION
    dialect = PostgreSQL()
    connection = duckdb.connect()
    for exists in (False, True):
        connection.execute(";".join(dialect.create_target(spec, exists)))
    for second in (2, 3, 1):
        staging = f"staging_{second}"
        row = [*make_order_version(second, food_price=second).values(), 7, 0]
        connection.execute(dialect.create_staging(spec, staging))
        insert_sql = f"INSERT INTO {staging} VALUES ({', '.join('?' * len(row))})"
        connection.executemany(insert_sql, [row, row])
        connection.execute(dialect.index_staging(staging))
        connection.execute(";".join(dialect.merge(spec, staging, chunk=0)))
    assert connection.sql(f"SELECT food_price FROM {spec.name}").fetchall() == [(3.0,)]


def test_jdbc_options_match_settings_and_repr_hides_password():
    # Dummy URL and credentials for testing.
    settings = Database(
        "jdbc:postgresql://db.example/orders", "writer", "made-up-secret"
    )
    options = settings.jdbc_options()
    assert (options["user"], options["password"]) == ("writer", "made-up-secret")
    assert options["batchsize"] == "1000"
    assert "made-up-secret" not in repr(settings)
