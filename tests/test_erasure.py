"""Tests for erasing the personal data of inactive accounts."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platerun.config import ConfigError
from platerun.jobs.erasure import write_erased_copies
from platerun.operators.totals import to_keyed_amounts, sum_by_key
from platerun.outputs import Outputs
from platerun.schemas import (
    DELIVERY_INDEX,
    DELIVERY_INFORMATION,
    DOCUMENT_SCHEMA,
    STORED_ORDER_SCHEMA,
)
from tests.comparing import assert_same_rows
from tests.samples import create_dataframe, make_stored_order

IRREGULAR_WHITESPACE_JSON = (
    '{ "note":"\\"lat\\": 5", "userId" : "mina","foodPrice":1.50,'
    '"deliveryDestination":"$1\\\\시  \\"구 느티로","location":{"lon":1e2, "lat":"37"}}'
)
EXPECTED_ERASED_JSON = (
    '{ "note":"\\"lat\\": 5", "userId" : null,"foodPrice":1.50,'
    '"deliveryDestination":"$1\\\\시 \\"구","location":{"lon":0.0, "lat":0.0}}'
)


def test_erases_inactive_account_pii_and_preserves_other_data(spark, config):
    rows = [
        make_stored_order("A"),
        make_stored_order("B", user_id="jun", delivery_destination="x y z"),
    ]
    orders = create_dataframe(spark, STORED_ORDER_SCHEMA, rows)
    source_docs = {
        "A": IRREGULAR_WHITESPACE_JSON,
        "B": '{"userId": "jun" }',
        "C": '{"user\\u0049d":"mina"}',
        "D": "{",
    }
    documents = create_dataframe(spark, DOCUMENT_SCHEMA, source_docs.items())
    recent_orders = orders.filter("user_id = 'jun'")
    outputs = Outputs(spark, replace(config, erase_before=date(2025, 1, 1)))
    write_erased_copies(orders, documents, recent_orders, outputs)
    files = sorted(Path(config.output_dir).rglob("*.parquet"))
    write_erased_copies(orders, documents, recent_orders, outputs)
    assert sorted(Path(config.output_dir).rglob("*.parquet")) == files

    file_contents = str([pq.read_table(file).to_pylist() for file in files])
    assert "mina" not in file_contents and "느티로" not in file_contents
    erased_docs = dict(outputs.read(DELIVERY_INDEX).select("doc_id", "doc").collect())
    assert json.loads(erased_docs.pop("C"))["location"] == {"lat": 0, "lon": 0}
    assert erased_docs == {"A": EXPECTED_ERASED_JSON, "B": source_docs["B"], "D": "{"}
    tables = orders, outputs.read(DELIVERY_INFORMATION)
    totals_before, totals_after = (
        sum_by_key(to_keyed_amounts(table)) for table in tables
    )
    assert_same_rows(totals_after, totals_before.collect())

    with pytest.raises(ConfigError, match="aren't erased this way"):
        later_cutoff_outputs = Outputs(
            spark, replace(config, erase_before=date(2026, 1, 1))
        )
        write_erased_copies(orders, documents, recent_orders, later_cutoff_outputs)
