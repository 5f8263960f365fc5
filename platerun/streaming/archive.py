"""Archive the topic as date-partitioned JSON Lines, so it can be replayed after retention expires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    pmod,
    to_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from platerun.schemas import POSITION_COLUMNS
from platerun.sources.topic import JSON_LINES_OPTIONS, FileTopic
from platerun.streaming.job import StreamingJob


class TopicArchiver(StreamingJob):
    """Archives all messages, including malformed ones, partitioned by UTC arrival date.

    Spark's file sink records which files belong to which batch, so each message is archived
    exactly once even across failures. Messages are shuffled by date and a hash of their partition
    and offset, which bounds the files a batch writes per date regardless of input splits or order.
    """

    name = "archive"

    @property
    def archive(self) -> FileTopic:
        """The archive, which any job can use as its topic."""
        return FileTopic(f"{self.config.output_dir}/{self.name}", format="json")

    def start(self, *, drain: bool = False) -> StreamingQuery:
        file_bucket = pmod(
            xxhash64(*POSITION_COLUMNS), lit(self.config.archive_files_per_date)
        )
        writer = (
            self.config.topic.read_stream(self.spark)
            .withColumn("archive_date", to_date("msg_time"))
            .repartition("archive_date", file_bucket)
            .writeStream.format("json")
            .partitionBy("archive_date")
            .options(path=self.archive.path, **JSON_LINES_OPTIONS)
        )
        return self._launch(writer, drain)


def build_archive_manifest(messages: DataFrame) -> DataFrame:
    """Summarize the archive by date and partition, for reconciliation against the topic."""
    dated_messages = messages.withColumn("archive_date", to_date("msg_time"))
    return dated_messages.groupBy("archive_date", "msg_partition").agg(
        count("*").alias("message_count"),
        count_if(isnull("msg_key")).alias("null_key_count"),
        count_if(isnull("msg_value")).alias("null_value_count"),
        F.sum(zeroifnull(octet_length("msg_value"))).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("msg_time").alias("last_time"),
    )
