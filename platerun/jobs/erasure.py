"""Erasure of personal data (PII) for lapsed accounts, meaning those with no recent activity.

Erasing an order nulls its user ID, zeroes its coordinates and truncates its address to the
district. All values that feed the totals are preserved.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    to_date,
    to_json,
    when,
)

from platerun.config import ConfigError
from platerun.functions.addresses import district
from platerun.functions.json_tokens import STRICT_JSON_OPTIONS, STRING_PATTERN
from platerun.functions.logic import projection_barrier
from platerun.operators.documents import (
    DOCUMENT_BODY_SCHEMA,
    document_text,
    parse_documents,
)
from platerun.operators.skew import salted_join
from platerun.outputs import Outputs
from platerun.schemas import DELIVERY_INDEX, DELIVERY_INFORMATION
from platerun.workspace import materialize

_BATCH_TAG = "erased"
_COORDINATE_COLUMNS = ("destination_lat", "destination_lon")


def write_erased_copies(
    orders: DataFrame, documents: DataFrame, recent_orders: DataFrame, target: Outputs
) -> None:
    """Write the order table and index to ``target`` with lapsed accounts redacted.

    An account is lapsed unless it has a row or document dated on or after the target's
    ``erase_before``, or any order in ``recent_orders``. The library never deletes files, so the
    copies go to a separate directory that never contains an unredacted version. The job is
    idempotent: a rerun only completes the writes that a failed run left unfinished.
    """
    cutoff = target.config.erase_before
    batch_tag = f"{_BATCH_TAG}.{cutoff}"
    table, index = map(target.parquet_table, (DELIVERY_INFORMATION, DELIVERY_INDEX))
    if cutoff is None:
        raise ConfigError("This job needs erase_before.")
    if not (
        table.is_unwritten(before=batch_tag) and index.is_unwritten(before=batch_tag)
    ):
        raise ConfigError(
            f"{target.config.output_dir} holds tables that aren't erased this way."
        )

    parsed_documents = parse_documents(documents)
    is_recent = (to_date("delivery_date") >= lit(cutoff)).alias("is_recent")
    activity = (
        orders.select("user_id", is_recent)
        .union(parsed_documents.select("user_id", is_recent))
        .union(recent_orders.select("user_id", lit(True)))
    )
    accounts = activity.groupBy("user_id").agg(
        expr("count_if(is_recent) = 0 AS is_lapsed")
    )
    lapsed_accounts = materialize(
        accounts.filter("is_lapsed AND user_id IS NOT NULL"), "lapsed"
    )
    redacted_orders = _redact_orders(
        salted_join(orders, lapsed_accounts, ["user_id"], "left")
    )
    redacted_documents = _redact_documents(
        _redact_orders(
            salted_join(parsed_documents, lapsed_accounts, ["user_id"], "left")
        )
    )
    target.write(
        [
            partial(table.upsert, redacted_orders, batch_tag),
            partial(index.upsert, redacted_documents, batch_tag),
        ]
    )


def build_erasure_report(
    orders: DataFrame, documents: DataFrame, erased_outputs: Outputs
) -> DataFrame:
    """List every row and document in ``erased_outputs``, flagging those with an erased user ID."""

    def to_order_rows(documents: DataFrame) -> DataFrame:
        return parse_documents(documents).withColumn("delivery_id", col("doc_id"))

    def build_store_report(
        store: str, before: DataFrame, after: DataFrame
    ) -> DataFrame:
        user_flags = before.selectExpr("delivery_id", "user_id IS NOT NULL AS had_user")
        return after.join(user_flags, "delivery_id").selectExpr(
            f"'{store}' AS store",
            "delivery_id",
            "had_user AND user_id IS NULL AS erased",
            "user_id",
            "delivery_destination",
            "double(destination_lat) AS lat",
            "double(destination_lon) AS lon",
            "food_price",
        )

    index_report = build_store_report(
        "index",
        to_order_rows(documents),
        to_order_rows(erased_outputs.read(DELIVERY_INDEX)),
    )
    return build_store_report(
        "table", orders, erased_outputs.read(DELIVERY_INFORMATION)
    ).union(index_report)


def _redact_orders(orders: DataFrame) -> DataFrame:
    replacements = {
        "user_id": lit(None),
        "delivery_destination": district(col("delivery_destination")),
        **dict.fromkeys(_COORDINATE_COLUMNS, lit(0)),
    }
    is_lapsed = col("is_lapsed")
    return orders.withColumns(
        {
            name: when(is_lapsed, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )


def _redact_documents(documents: DataFrame) -> DataFrame:
    """Redact the four PII fields in lapsed accounts' JSON documents, preserving all other bytes.

    The result is parsed again to verify the redaction. If it failed, e.g. because a field is
    missing or unusually encoded, the document is rebuilt from its parseable fields.
    """
    address = col("delivery_destination")
    address_json = regexp_extract(to_json(array(address)), r"(?s)\A\[(.*)\]\z", 1)
    replacements = {
        "userId": lit("null"),
        "deliveryDestination": regexp_replace(address_json, r"[\\$]", r"\\$0"),
        "lat": lit("0.0"),
        "lon": lit("0.0"),
    }
    edited_json = when(col("is_lapsed"), col("doc"))
    for name, value in replacements.items():
        field_pattern = (
            rf'(?<name>[{{,]\s*+"{name}"\s*+:\s*+)(?:{STRING_PATTERN}|[-+.\w]++)'
        )
        edited_json = regexp_replace(
            edited_json, lit(field_pattern), concat(lit("${name}"), value)
        )
    is_redacted_sql = """
        seen.userId IS NULL AND seen.deliveryDestination <=> delivery_destination
        AND seen.location.lat = '0.0' AND seen.location.lon = '0.0'"""
    redacted_json = when(expr(is_redacted_sql), col("edited")).when(
        col("is_lapsed"), document_text()
    )
    return (
        documents.select("*", projection_barrier(edited=edited_json))
        .select(
            "*",
            projection_barrier(
                seen=from_json("edited", DOCUMENT_BODY_SCHEMA, STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("delivery_charge", col("delivery_charge").try_cast("int"))
        .withColumn("doc", coalesce(redacted_json, "doc"))
    )
