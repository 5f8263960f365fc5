"""A fake index that rejects and throttles documents, for failure simulations."""

from __future__ import annotations

import json
import sys
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from http import HTTPStatus

from pyspark import cloudpickle

from platerun.sinks.bulk import BulkItemResponse

# This module runs inside tasks. Pickle it by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class MapPointGate:
    """Rejects documents with invalid coordinates and throttles a sample of the rest once.

    This only decides whether to accept a document. The underlying table detects ID conflicts.
    """

    bulk_documents: int = 1000
    throttles_one_in: int = 16
    _turned_away: set[str] = field(default_factory=set)

    def create_documents(
        self, ids: Sequence[str], documents: Sequence[str]
    ) -> list[BulkItemResponse]:
        responses = list(map(self._answer, documents))
        self._turned_away = {
            document
            for document, response in zip(documents, responses)
            if response.status == HTTPStatus.TOO_MANY_REQUESTS
        }
        return responses

    def _answer(self, document: str) -> BulkItemResponse:
        point = json.loads(document)["location"]
        if abs(point["lat"]) > 90 or abs(point["lon"]) > 180:
            return BulkItemResponse(
                HTTPStatus.BAD_REQUEST, f"no map point: {point['lat']}, {point['lon']}"
            )
        should_throttle = zlib.crc32(document.encode()) % self.throttles_one_in == 0
        if should_throttle and document not in self._turned_away:
            return BulkItemResponse(HTTPStatus.TOO_MANY_REQUESTS, "too many requests")
        return BulkItemResponse(HTTPStatus.CREATED)
