"""Sending a task's documents to an index in bulks, and sorting out its answers."""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from platerun.schemas import INT, TEXT, build_schema
from platerun.sinks.writes import RetryPolicy

# This code runs inside tasks. It travels with them, so executors need not have the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Answers about the document itself, which would be the same on every attempt.
_REJECTED_STATUSES = (HTTPStatus.BAD_REQUEST, HTTPStatus.REQUEST_ENTITY_TOO_LARGE)
_TERMINAL_STATUSES = (HTTPStatus.CREATED, HTTPStatus.CONFLICT, *_REJECTED_STATUSES)


class SearchClusterError(RuntimeError):
    """The index failed a request, or went on turning a document away without refusing it."""


class BulkItemResponse(NamedTuple):
    status: int
    reason: str = ""


class BulkEndpoint(Protocol):
    bulk_documents: int

    def create_documents(
        self, ids: Sequence[str], documents: Sequence[str]
    ) -> list[BulkItemResponse]:
        """Ask to create the documents, in order, and return an answer for each."""


@dataclass(frozen=True)
class BulkSender:
    """Gets a final answer for every document. Only those that were turned away are sent again."""

    endpoint: BulkEndpoint
    retries: int
    first_pause_seconds: float

    def answers(
        self, ids: Sequence[str], documents: Sequence[str | None]
    ) -> list[BulkItemResponse | None]:
        """A null document isn't sent, and has no answer."""
        answers: list[BulkItemResponse | None] = [None] * len(ids)
        waiting = [n for n, document in enumerate(documents) if document is not None]
        for attempt in range(self.retries + 1):
            if not waiting:
                break
            time.sleep(attempt and self.first_pause_seconds * 2 ** (attempt - 1))
            bulk = [ids[n] for n in waiting], [documents[n] for n in waiting]
            for n, answer in zip(
                waiting, self.endpoint.create_documents(*bulk), strict=True
            ):
                answers[n] = answer
            waiting = [
                n for n in waiting if answers[n].status not in _TERMINAL_STATUSES
            ]
        if waiting:
            raise SearchClusterError(
                f"Document {ids[waiting[0]]} failed: {answers[waiting[0]]}"
            )
        return answers

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, self.endpoint.bulk_documents):
                bulk = batch.slice(start, self.endpoint.bulk_documents)
                answers = self.answers(
                    bulk["doc_id"].to_pylist(), bulk["doc"].to_pylist()
                )
                statuses = [answer and answer.status for answer in answers]
                reasons = [
                    a.reason if a and a.status in _REJECTED_STATUSES else None
                    for a in answers
                ]
                bulk = bulk.append_column("status", pa.array(statuses, pa.int32()))
                yield bulk.append_column(
                    "refusal_reason", pa.array(reasons, pa.string())
                )


def send_documents(
    documents: DataFrame, endpoint: BulkEndpoint, retry: RetryPolicy
) -> DataFrame:
    """Send each ``doc`` under its ``doc_id``, and add the ``status`` and any ``refusal_reason``.

    Evaluating the result sends the documents, and fails if one's retries run out.
    """
    sender = BulkSender(endpoint, retry.retries, retry.first_pause_seconds)
    schema = build_schema(documents.schema, status=INT, refusal_reason=TEXT)
    return documents.mapInArrow(sender.send, schema)
