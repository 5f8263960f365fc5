"""Readers for the corpus tables, stored as ``<data_dir>/<name>.parquet`` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerun.filesystem import StoragePath

_SPLIT_BYTES = 128 * 2**20
_WORTH_SPREADING_BYTES = 2 * 2**20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A table with only a few small files is repartitioned across all cores, since text processing
    costs far more than the shuffle.
    """
    path = _path(data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    num_files, total_bytes = StoragePath(spark, path).usage()
    if (
        total_bytes >= _WORTH_SPREADING_BYTES
        and 2 * max(num_files, total_bytes // _SPLIT_BYTES) < num_cores
    ):
        return spark.read.parquet(path).repartition(num_cores, "doc_id")
    return spark.read.parquet(path)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 ``quality`` and ``toxic`` labels for a subset of documents."""
    return spark.read.parquet(_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(_path(data_dir, "embeddings"))


def _path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
