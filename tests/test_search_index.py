"""Tests for the search cluster sink, using a file-backed fake cluster."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from pathlib import Path

import pytest

from platerun.schemas import DELIVERY_INDEX, INDEX_CONFLICTS, build_quarantine_spec
from platerun.sinks.bulk import BulkItemResponse, BulkSender, SearchClusterError
from platerun.sinks.search_index import SearchCluster
from platerun.streaming.order_stream import OrderStream
from tests.comparing import assert_same_rows
from tests.samples import publish_messages, make_messages, make_order_json


class FakeFileBackedCluster(SearchCluster):
    """Fake search cluster that stores one file per document in the directory at ``url``.

    Rejects documents with a negative price.
    """

    def request(self, method, path, body, content_type):
        if method == "PUT":
            Path(self.url).mkdir(exist_ok=True)
            return 200, "{}"
        lines = body.split("\n")
        assert len(lines) <= 2 * self.bulk_documents + 1
        items = map(self._create, lines[0::2], lines[1::2])
        return 200, json.dumps({"items": [{"create": item} for item in items]})

    def _create(self, action, document):
        path = Path(self.url, json.loads(action)["create"]["_id"])
        if json.loads(document)["foodPrice"] < 0:
            return {"status": 400, "error": {"reason": "negative price"}}
        if path.exists():
            return {"status": 409}
        path.write_text(document, encoding="utf-8")
        return {"status": 201}


class FakeThrottlingCluster:
    """Fake cluster that records each bulk request's IDs and throttles a document with body N, N times."""

    def __init__(self):
        self.bulks = []

    def create_documents(self, ids, documents):
        self.bulks.append("".join(ids))
        return [
            BulkItemResponse(429 if len(self.bulks) <= int(throttle_count) else 201)
            for throttle_count in documents
        ]


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a function that stubs every HTTP response and returns the list of captured requests."""

    def stub_response(status, body):
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            body_stream = io.BytesIO(json.dumps(body).encode())
            response = urllib.error.HTTPError(
                request.full_url, status, "", {}, body_stream
            )
            if status >= 400:
                raise response
            return response

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return stub_response


def test_indexes_first_message_per_id_and_records_duplicates_as_conflicts(
    spark, config, tmp_path
):
    config = replace(
        config,
        search=FakeFileBackedCluster(str(tmp_path / "cluster"), bulk_documents=2),
    )
    messages = make_messages(
        make_order_json(deliveryId=id_, foodPrice=price)
        for price, id_ in enumerate("ABACBD")
    )
    for batch in (messages[:4], messages[4:]):
        publish_messages(config, batch)
        outputs = OrderStream(spark, config, [DELIVERY_INDEX]).drain()
    indexed_docs = {
        p.name: json.loads(p.read_bytes()) for p in (tmp_path / "cluster").iterdir()
    }
    assert {id_: doc["foodPrice"] for id_, doc in indexed_docs.items()} == dict(
        A=0, B=1, C=3, D=5
    )
    conflicts_df = outputs.read(INDEX_CONFLICTS).select("msg_offset", "doc_id")
    assert_same_rows(conflicts_df, [(2, "A"), (4, "B")])


def test_bulk_request_sends_ndjson_with_basic_auth(answer_with):
    requests = answer_with(
        200, {"items": [{"create": {"status": s}} for s in (201, 409)]}
    )
    # The URL and credentials are dummy test values.
    cluster = SearchCluster("https://search.example/", user="u", password="p")
    responses = cluster.create_documents(['a"', "b"], ['{"x":"국"}', "{}"])
    assert responses == [BulkItemResponse(201), BulkItemResponse(409)]
    (request,) = requests
    assert request.full_url == "https://search.example/delivery/_bulk"
    assert request.get_header("Authorization") == "Basic dTpw"
    expected = [{"create": {"_id": 'a"'}}, {"x": "국"}, {"create": {"_id": "b"}}, {}]
    assert [json.loads(line) for line in request.data.splitlines()] == expected


def test_rejected_document_is_quarantined_and_its_id_can_be_reused(
    spark, config, tmp_path
):
    config = replace(config, search=FakeFileBackedCluster(str(tmp_path / "cluster")))
    orders = zip("AABAAAC", (-1, -1, 1, -2, 5, 6, 7))
    messages = make_messages(
        make_order_json(deliveryId=id_, foodPrice=price) for id_, price in orders
    )
    for batch in (messages[:-1], messages[-1:]):
        publish_messages(config, batch)
        outputs = OrderStream(spark, config, [DELIVERY_INDEX]).drain()
    indexed_docs = {
        p.name: json.loads(p.read_bytes()) for p in (tmp_path / "cluster").iterdir()
    }
    assert {id_: doc["foodPrice"] for id_, doc in indexed_docs.items()} == dict(
        A=5, B=1, C=7
    )
    quarantined_df = outputs.read(build_quarantine_spec(DELIVERY_INDEX)).select(
        "msg_offset", "refusal_reason"
    )
    assert_same_rows(
        quarantined_df, [(offset, "negative price") for offset in (0, 1, 3)]
    )
    assert_same_rows(outputs.read(INDEX_CONFLICTS).select("msg_offset"), [(5,)])


def test_retries_only_throttled_documents_and_raises_when_retries_are_exhausted():
    endpoint = FakeThrottlingCluster()
    responses = BulkSender(endpoint, retries=2, first_pause_seconds=0).answers(
        "abc", "021"
    )
    assert responses == [BulkItemResponse(201)] * 3 and endpoint.bulks == [
        "abc",
        "bc",
        "b",
    ]
    with pytest.raises(SearchClusterError, match="Document b failed"):
        BulkSender(FakeThrottlingCluster(), retries=2, first_pause_seconds=0).answers(
            "ab", "03"
        )


@pytest.mark.parametrize(
    "answer", [(503, {}), (429, {}), (200, {"items": [{"create": {"status": 429}}]})]
)
def test_persistent_server_error_or_throttling_fails_the_write(answer_with, answer):
    answer_with(*answer)
    with pytest.raises(SearchClusterError):
        BulkSender(SearchCluster("https://search.example"), 1, 0).answers(["a"], ["{}"])


def test_create_index_ignores_existing_index_but_raises_when_forbidden(answer_with):
    answer_with(400, {"error": {"type": "resource_already_exists_exception"}})
    SearchCluster("https://search.example").create_index()
    answer_with(403, {"error": {"type": "security_exception"}})
    with pytest.raises(SearchClusterError):
        SearchCluster("https://search.example").create_index()
