"""Streaming version of the order producer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platerun.jobs.publish import prepare_orders, publish_prepared
from platerun.sources import tables
from platerun.streaming.job import StreamingJob
from platerun.workspace import cached


class RequestPublisher(StreamingJob):
    """Geocodes, prices and publishes order requests as new files arrive.

    The geocode lookups are reloaded for every batch. A restart skips requests that were already
    published, but an interrupted batch is resent, so delivery is at-least-once.
    """

    name = "publisher"

    def start(self, *, drain: bool = False) -> StreamingQuery:
        requests_df = tables.read_order_requests_stream(
            self.spark, self.config.require_input_dir()
        )
        return self._launch(requests_df.writeStream.foreachBatch(self._publish), drain)

    def _publish(self, requests_df: DataFrame, batch_id: int) -> None:
        lookups_df = tables.geocode_lookups(
            requests_df.sparkSession, self.config.require_input_dir()
        )
        with cached(prepare_orders(requests_df, lookups_df)) as prepared_df:
            publish_prepared(prepared_df, self.config)
