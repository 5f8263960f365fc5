"""Document index backed by Elasticsearch or OpenSearch, written through the bulk API.

Each task sends its own documents as ``create`` actions and returns the cluster's responses,
so conflicts and rejections are reported as data instead of errors. No connector jar is needed.
"""

from __future__ import annotations

import base64
import json
import urllib.error
import urllib.request
from collections.abc import Sequence
from dataclasses import dataclass, field
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platerun.operators.documents import to_documents
from platerun.operators.skew import salted_join
from platerun.operators.versions import first_per_key
from platerun.schemas import (
    ARRIVAL_COLUMNS,
    DELIVERY_INDEX,
    INDEX_CONFLICTS,
    POSITION_COLUMNS,
    build_quarantine_spec,
)
from platerun.sinks.bulk import BulkItemResponse, SearchClusterError, send_documents
from platerun.sinks.document_index import get_first_documents, find_conflicting_requests
from platerun.sinks.parquet_table import ParquetTable
from platerun.sinks.writes import RetryPolicy
from platerun.workspace import materialize

_DOCUMENT_COLUMNS = ["doc_id", "doc"]

# Dynamic mapping would index the date as text and the location as two plain numbers.
INDEX_MAPPINGS = {
    "properties": {
        "deliveryDate": {
            "type": "date",
            "format": "yyyy-MM-dd HH:mm:ss.SSS||yyyy-MM-dd HH:mm:ss.SS||yyyy-MM-dd HH:mm:ss.S",
        },
        "location": {"type": "geo_point", "ignore_malformed": True},
    }
}


@dataclass(frozen=True)
class SearchCluster:
    """Connection settings and HTTP client for one index of a search cluster."""

    url: str
    index: str = "delivery"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    bulk_documents: int = 1000
    timeout_seconds: float = 60.0

    def request(
        self, method: str, path: str, body: str, content_type: str
    ) -> tuple[int, str]:
        """Send an HTTP request to ``path`` under the index; return the response status and body."""
        headers = {"Content-Type": content_type}
        if self.user is not None:
            credentials = base64.b64encode(
                f"{self.user}:{self.password or ''}".encode()
            ).decode()
            headers["Authorization"] = f"Basic {credentials}"
        url = f"{self.url.rstrip('/')}/{self.index}{path}"
        request = urllib.request.Request(url, body.encode(), headers, method=method)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode()

    def create_index(self) -> None:
        """Create the index if it does not exist."""
        body = json.dumps({"mappings": INDEX_MAPPINGS})
        status, response = self.request("PUT", "", body, "application/json")
        if (
            status != HTTPStatus.OK
            and "resource_already_exists_exception" not in response
        ):
            raise SearchClusterError(
                f"Creating index {self.index} failed ({status}): {response}"
            )

    def create_documents(
        self, ids: Sequence[str], documents: Sequence[str]
    ) -> list[BulkItemResponse]:
        """Send one bulk request. If the whole request is throttled, return a 429 for every item."""
        body = "".join(
            f"{json.dumps({'create': {'_id': doc_id}})}\n{document}\n"
            for doc_id, document in zip(ids, documents, strict=True)
        )
        status, response = self.request("POST", "/_bulk", body, "application/x-ndjson")
        if status == HTTPStatus.TOO_MANY_REQUESTS:
            return [BulkItemResponse(status, response)] * len(ids)
        if status != HTTPStatus.OK:
            raise SearchClusterError(f"Bulk request failed ({status}): {response}")
        items = [item["create"] for item in json.loads(response)["items"]]
        return [
            BulkItemResponse(item["status"], item.get("error", {}).get("reason") or "")
            for item in items
        ]


class SearchIndex:
    """A search cluster index whose conflicts and rejections are stored as Parquet under a folder."""

    def __init__(
        self,
        spark: SparkSession,
        cluster: SearchCluster,
        folder: str,
        retry: RetryPolicy,
    ) -> None:
        self.cluster = cluster
        self.conflicts = ParquetTable(spark, folder, INDEX_CONFLICTS)
        self.refusals = ParquetTable(
            spark, folder, build_quarantine_spec(DELIVERY_INDEX)
        )
        self._retry = retry

    def create(self) -> None:
        self.cluster.create_index()
        self.conflicts.create()

    def add(self, orders: DataFrame, tag: str, may_overtake: bool = False) -> None:
        """Create a document for each new id, and record every other order as a conflict.

        A permanently rejected document is quarantined, and later messages for its id are tried in
        arrival order. Existing documents are never replaced. The cluster can't distinguish a retry
        from a re-sent order, so after a failure a message may be recorded as conflicting with the
        document it created.
        """
        responses_df = self._send(get_first_documents(orders))
        rejected_df = responses_df.filter("refusal_reason IS NOT NULL")
        if not rejected_df.isEmpty():
            affected_df = to_documents(orders).join(
                rejected_df.select("doc_id"), "doc_id", "left_semi"
            )
            # Duplicate documents would get the same response, so only the earliest is sent.
            fallback_df = first_per_key(affected_df, _DOCUMENT_COLUMNS).join(
                rejected_df, list(POSITION_COLUMNS), "left_anti"
            )
            sorted_df = fallback_df.repartition("doc_id").sortWithinPartitions(
                "doc_id", *ARRIVAL_COLUMNS
            )
            responses_df = responses_df.unionByName(self._send(sorted_df))
            reasons_df = responses_df.filter("refusal_reason IS NOT NULL").select(
                *_DOCUMENT_COLUMNS, "refusal_reason"
            )
            quarantine_df = salted_join(
                affected_df, reasons_df, _DOCUMENT_COLUMNS
            ).withColumnRenamed("doc_id", "delivery_id")
            rejected_df = self.refusals.upsert(quarantine_df.hint("rebalance"), tag)
        created_df = responses_df.filter(col("status") == HTTPStatus.CREATED.value)
        handled_df = created_df.select(*POSITION_COLUMNS).union(
            rejected_df.select(*POSITION_COLUMNS)
        )
        conflicts_df = find_conflicting_requests(orders, handled_df)
        self.conflicts.upsert(conflicts_df.hint("rebalance"), tag)

    def _send(self, documents: DataFrame) -> DataFrame:
        return materialize(
            send_documents(documents, self.cluster, self._retry), "answers"
        )
