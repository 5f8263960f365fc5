"""Job configuration, defined in code or loaded from a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from platerun.functions.clock import BUSINESS_TIMEZONE
from platerun.sinks.database import Database
from platerun.sinks.search_index import SearchCluster
from platerun.sinks.writes import RetryPolicy
from platerun.sources.tables import get_order_topic
from platerun.sources.topic import FileTopic, KafkaTopic, Topic
from platerun.workspace import is_single_process, new_workspace

_DATABASE_CONF_PREFIX = "spark.platerun.database"


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or contains an unknown setting."""


@dataclass(frozen=True)
class JobConfig:
    """Source, sink and error-handling settings for a job.

    Attributes:
        topic: the order topic.
        output_dir: the directory for the Parquet output tables.
        checkpoint_dir: the directory where each streaming job stores its progress and state.
        input_dir: the directory of the input tables, for jobs that read them.
        zone: the time zone used for order dates, as a UTC offset or a region name.
        strict: fail on an invalid message instead of quarantining it.
        warm_start: initialise the running totals from the stored orders instead of from zero.
        trigger_seconds: the maximum interval between micro-batches, and thus between checkpoints.
        flush_ms: how often the main job polls for new messages, writes them and checkpoints.
        consumer_group: the optional consumer group under which the main job records its offsets.
        archive_files_per_date: the number of archive files written per date in each batch.
        erase_before: the erasure cutoff; accounts with no activity on or after it are lapsed.
        database: the database that replaces Parquet as the sink for the order table and totals.
        search: the search cluster that replaces Parquet as the sink for documents.
    """

    topic: Topic
    output_dir: str
    checkpoint_dir: str
    input_dir: str | None = None
    zone: str = BUSINESS_TIMEZONE
    strict: bool = False
    warm_start: bool = False
    trigger_seconds: int = 30
    flush_ms: int = 200
    consumer_group: str | None = None
    archive_files_per_date: int = 2
    erase_before: date | None = None
    retry: RetryPolicy = RetryPolicy()
    database: Database | None = None
    search: SearchCluster | None = None

    def require_input_dir(self) -> str:
        if self.input_dir is None:
            raise ConfigError("This job reads input tables, so it needs input_dir.")
        return self.input_dir

    @classmethod
    def in_new_workspace(
        cls,
        spark: SparkSession,
        purpose: str,
        topic: Topic | None = None,
        **settings: Any,
    ) -> JobConfig:
        """Create a config for a new workspace on shared storage, with an empty topic by default."""
        workspace = new_workspace(spark, purpose)
        return cls(
            topic=topic or FileTopic(f"{workspace}/topic"),
            output_dir=f"{workspace}/outputs",
            checkpoint_dir=f"{workspace}/checkpoints",
            **settings,
        )

    @classmethod
    def trial_on(cls, spark: SparkSession, data_dir: str, **settings: Any) -> JobConfig:
        """Create a config with topic and inputs in ``data_dir`` and outputs in a new workspace."""
        topic = get_order_topic(data_dir)
        return cls.in_new_workspace(
            spark, "trial", topic, input_dir=data_dir, **settings
        )

    @classmethod
    def from_toml(cls, path: str | Path) -> JobConfig:
        """Load a TOML file whose keys match the attributes, with a section per nested config."""
        try:
            settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"{path}: {error}") from error
        topic_cls = (
            KafkaTopic
            if "bootstrap_servers" in settings.get("topic", {})
            else FileTopic
        )
        section_classes = {
            "topic": topic_cls,
            "retry": RetryPolicy,
            "database": Database,
            "search": SearchCluster,
        }
        try:
            for name, section_cls in section_classes.items():
                if name in settings:
                    settings[name] = section_cls(**_resolve_password(settings[name]))
            return cls(**settings)
        except TypeError as error:
            raise ConfigError(f"{path}: {error}") from error


def get_session_database(spark: SparkSession) -> Database:
    """Return the database set by ``spark.platerun.database.url``, ``.user`` and ``.password``.

    If no URL is set, a single-process session falls back to a new in-memory database.
    """
    url, user, password = (
        spark.conf.get(f"{_DATABASE_CONF_PREFIX}.{name}", None)
        for name in ("url", "user", "password")
    )
    if url is not None:
        return Database(url, user, password)
    if not is_single_process(spark):
        raise ConfigError(
            f"Set {_DATABASE_CONF_PREFIX}.url to a database that executors can reach."
        )
    return Database.in_memory()


def _resolve_password(section: Mapping[str, Any]) -> dict[str, Any]:
    """Replace ``password_env`` with a ``password`` read from the environment variable it names."""
    settings = dict(section)
    env_var = settings.pop("password_env", None)
    if env_var is not None:
        if env_var not in os.environ:
            raise ConfigError(f"The environment variable {env_var} is not set.")
        settings["password"] = os.environ[env_var]
    return settings
