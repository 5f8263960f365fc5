"""The order topic, backed by either Kafka or files with the same five columns.

Both implementations support streaming from the earliest message, batch reads and publishing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from platerun.filesystem import StoragePath, as_stream_path
from platerun.functions.clock import wall_clock
from platerun.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS

# By default, the JSON writer truncates timestamps to milliseconds.
JSON_LINES_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# By default, a file stream silently skips files a week older than the newest one it has seen.
READ_ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

_SPLIT_BYTES = 128 * 2**20
_WORTH_SPREADING_BYTES = 2 * 2**20


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet or JSON Lines, in a single file or a directory tree.

    Attributes:
        max_bytes_per_batch: micro-batch size limit, so a large backlog is processed incrementally.
        partitions: number of topic partitions that ``publish`` hashes keys into.
    """

    path: str
    format: str = "parquet"
    max_bytes_per_batch: int = 256 * 2**30
    partitions: int = 12

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).schema(MESSAGE_SCHEMA)
        return self._spread(reader.load(self.path, recursiveFileLookup=True))

    def read_stream(self, spark: SparkSession, group: str | None = None) -> DataFrame:
        """Stream the files. ``group`` is ignored because file sources have no consumer groups."""
        reader = spark.readStream.format(self.format).schema(MESSAGE_SCHEMA)
        reader = reader.options(
            maxBytesPerTrigger=self.max_bytes_per_batch, **READ_ALL_FILES_OPTIONS
        )
        return self._spread(reader.load(as_stream_path(spark, self.path)))

    def publish(self, records: DataFrame) -> None:
        """Append rows of ``msg_key``, ``msg_value`` and ``msg_time``.

        As in Kafka, a key always maps to the same partition and new offsets are greater than
        existing ones. Offsets have gaps, because consecutive numbering would require a sort.
        """
        spark = records.sparkSession
        first_offset = self._next_offset(spark)
        observation = Observation()
        messages = records.withColumns(
            {
                "msg_partition": pmod(xxhash64("msg_key"), lit(self.partitions)),
                "msg_offset": monotonically_increasing_id() + first_offset,
            }
        ).observe(
            observation, expr(f"coalesce(max(msg_offset) + 1, {first_offset}L) AS next")
        )
        writer = messages.select(*MESSAGE_SCHEMA.fieldNames()).write.format(self.format)
        writer.mode("append").options(**JSON_LINES_OPTIONS).save(self.path)
        StoragePath(
            spark, f"{self._high_water(spark)}/{observation.get['next']}"
        ).create_folder()

    def _next_offset(self, spark: SparkSession) -> int:
        """Return the last recorded high-water mark, falling back to a scan of the offsets."""
        if not StoragePath(spark, self.path).exists():
            return 0
        if offset_markers := StoragePath(spark, self._high_water(spark)).child_names():
            return max(map(int, offset_markers))
        return (
            self.read(spark).selectExpr("coalesce(max(msg_offset) + 1, 0)").first()[0]
        )

    def _high_water(self, spark: SparkSession) -> str:
        """Return the high-water mark path, keyed by file count and size so any new file invalidates it."""
        file_count, total_bytes = StoragePath(spark, self.path).usage()
        return f"{self.path}/_next_offset/{file_count}-{total_bytes}"

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition across all cores when the topic consists of only a few small files.

        Decoding costs far more than this shuffle. A larger topic already has enough input splits
        and is returned unchanged.
        """
        spark = messages.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        file_count, total_bytes = StoragePath(spark, self.path).usage()
        split_count = max(file_count, total_bytes // _SPLIT_BYTES)
        if total_bytes >= _WORTH_SPREADING_BYTES and 2 * split_count < parallelism:
            return messages.repartition(parallelism, *POSITION_COLUMNS)
        return messages


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    Attributes:
        group_prefix: group ID prefix for jobs without a named consumer group.
        max_messages_per_batch: micro-batch size limit, so a large backlog is processed incrementally.
        max_messages_per_task: per-task limit, which splits a large partition across several tasks.
        options: additional connector options, such as ``kafka.security.protocol``.
    """

    bootstrap_servers: str
    name: str
    group_prefix: str = "platerun"
    max_messages_per_batch: int = 500_000_000
    max_messages_per_task: int = 500_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, group: str | None = None) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **(
                {"kafka.group.id": group}
                if group
                else {"groupIdPrefix": self.group_prefix}
            ),
            "maxRecordsPerPartition": str(self.max_messages_per_task),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def read_stream(self, spark: SparkSession, group: str | None = None) -> DataFrame:
        """Stream the topic. The connector splits partitions itself, so no repartition is needed."""
        options = {
            "maxOffsetsPerTrigger": self.max_messages_per_batch
        } | self.reader_options(group)
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(self, records: DataFrame) -> None:
        """Publish rows of ``msg_key``, ``msg_value`` and ``msg_time`` with at-least-once delivery."""
        to_kafka_records(records).write.save(format="kafka", **self.writer_options())


Topic = FileTopic | KafkaTopic


def arrived_before(utc_time: str) -> Column:
    """Return a predicate for messages that arrived before a UTC time such as ``2024-12-01 00:00:00``."""
    return col("msg_time") < wall_clock(utc_time)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the five columns of the message schema."""
    return records.selectExpr(
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS msg_value",
        "CAST(partition AS BIGINT) AS msg_partition",
        "offset AS msg_offset",
        "timestampadd(MILLISECOND, unix_millis(timestamp), timestamp_ntz'1970-01-01') AS msg_time",
    )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Encode keys and values as UTF-8 bytes. Kafka assigns the partition, offset and timestamp."""
    return records.selectExpr(
        "CAST(msg_key AS BINARY) AS key", "CAST(msg_value AS BINARY) AS value"
    )
