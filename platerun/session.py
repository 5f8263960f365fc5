"""SparkSession creation and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings don't affect results, so the library also works with an externally built session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch compiles more classes than the default cache size (100), so none get reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "platerun", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
