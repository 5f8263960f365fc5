"""Base class and shared settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platerun.config import JobConfig
from platerun.outputs import Outputs
from platerun.workspace import is_single_process

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_state_store_settings(spark: SparkSession, is_large: bool) -> dict[str, object]:
    """Return a query's state store defaults, unless the session already configures them."""
    settings: dict[str, object] = {}
    if is_large and spark.conf.get(_STATE_STORE_SETTING, None) is None:
        settings |= _ROCKSDB_SETTINGS
    if (
        is_single_process(spark)
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        settings[_SHUFFLE_PARTITIONS_SETTING] = spark.sparkContext.defaultParallelism
    return settings


class StreamingJob(ABC):
    """Base class for a job that runs a single streaming query with its own checkpoint.

    Attributes:
        name: The job's subdirectory under the configured checkpoint directory.
    """

    name: str

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        self.spark = spark
        self.config = config
        self.outputs = Outputs(spark, config)

    @property
    def checkpoint(self) -> str:
        return f"{self.config.checkpoint_dir}/{self.name}"

    @property
    def trigger_ms(self) -> int:
        """The processing-time trigger interval in milliseconds."""
        return 1000 * self.config.trigger_seconds

    @abstractmethod
    def start(self, *, drain: bool = False) -> StreamingQuery:
        """Start or resume the job. With ``drain``, stop after processing the available input."""

    def run(self, *, drain: bool = False) -> None:
        """Run the job until it terminates, raising the query's exception if it fails."""
        self.start(drain=drain).awaitTermination()

    def drain(self) -> Outputs:
        """Process all input available since the last checkpoint, then stop."""
        self.run(drain=True)
        return self.outputs

    def _launch(self, writer: DataStreamWriter, drain: bool) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if drain:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.trigger_ms} milliseconds").start()
