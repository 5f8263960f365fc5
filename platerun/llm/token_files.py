"""Binary file format for a tokenized corpus that gives trainers random access to documents.

A file starts with its documents' concatenated token ids as little-endian unsigned integers, so it
can be memory-mapped as an array. These are followed by two Elias-Fano sequences (document
boundaries, and document ids relative to the first) and a fixed-size footer. A boundary takes about
log2(mean document length) + 2 bits, compared with 64 in a plain offset table.

The output directory contains the token files and a Parquet ``manifest`` that lists them in
``doc_id`` order. Each task attempt writes unique file names and only files in the manifest are
read, so retries after executor loss are safe.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from platerun.filesystem import StoragePath
from platerun.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    split_text_batches,
    to_numpy,
)
from platerun.llm.byte_pairs import BatchEncoder
from platerun.llm.elias_fano import EliasFano
from platerun.llm.staging import (
    estimate_corpus_bytes,
    select_id_and_text,
    apply_global_window,
)
from platerun.operators.ordered_groups import RunningSum

_MAGIC = b"TOKENEF1"
# Footer fields: bytes per token id, first doc_id, byte sizes of the two sequences, magic bytes.
_FOOTER_FORMAT = "<IqII8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_TASK_BYTES = 128 * 2**20
_FILE_SCHEMA = "file string, first_doc_id long, n_docs long, n_tokens long"


class TokenFile:
    """Random-access reader for a token file on any filesystem that Arrow supports."""

    def __init__(self, location: str) -> None:
        filesystem, path = fs.FileSystem.from_uri(location)
        self._file = filesystem.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER_BYTES
        footer = self._file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError(f"{location} is not a whole token file.")
        itemsize, self._first_doc_id, bounds_size, doc_ids_size, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index = self._file.read_at(
            bounds_size + doc_ids_size, footer_offset - bounds_size - doc_ids_size
        )
        self.boundaries = EliasFano.from_bytes(index[:bounds_size])
        self._doc_ids = EliasFano.from_bytes(index[bounds_size:])
        self.dtype = np.dtype(f"<u{itemsize}")

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._doc_ids)

    def __getitem__(self, index: int) -> tuple[int, np.ndarray]:
        """Return the ``doc_id`` and token ids of the document at ``index`` in this file."""
        token_ids = self.tokens(self.boundaries[index], self.boundaries[index + 1])
        return self._first_doc_id + self._doc_ids[index], token_ids

    def doc_ids(self) -> np.ndarray:
        return self._doc_ids.decode().view(np.int64) + self._first_doc_id

    def tokens(self, start: int, end: int) -> np.ndarray:
        itemsize = self.dtype.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * itemsize, start * itemsize), self.dtype
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 2**23,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the tokens in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with a null id cannot be ordered and are
    dropped. Rows with duplicate ids are all written, sorted by text. Empty input produces an empty
    manifest.

    Args:
        output_dir: absolute path or URI of a new directory accessible to all executors.
        tokenizer_path: local path to a tokenizer file from the ``tokenizers`` library.
        tokens_per_file: token count at which the writer rolls over to a new file.
    """
    spark = docs.sparkSession
    if StoragePath(spark, f"{output_dir}/manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files.")
    StoragePath(spark, output_dir).create_folder()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = BatchEncoder(tokenizer_json)
        dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")
        pending, file_index = [], 0
        for batch in split_text_batches(batches):
            token_ids, offsets = flatten_lists(encoder.encode(batch["text"]))
            token_ids = np.insert(token_ids.astype(dtype), offsets[1:], end_id)
            pending.append(
                (to_numpy(batch["doc_id"]).copy(), np.diff(offsets) + 1, token_ids)
            )
            if sum(len(token_ids) for _, _, token_ids in pending) >= tokens_per_file:
                yield _write_file(
                    output_dir, file_index, *map(np.concatenate, zip(*pending))
                )
                pending, file_index = [], file_index + 1
        if pending:
            yield _write_file(
                output_dir, file_index, *map(np.concatenate, zip(*pending))
            )

    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    # Prefer large partitions, which encounter fewer uncached words per byte.
    num_partitions = max(
        -(-estimate_corpus_bytes(docs) // _TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = docs.repartitionByRange(num_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files_df = sorted_df.mapInArrow(write_partition, _FILE_SCHEMA)
    cumulative_tokens = RunningSum(col("n_tokens"))
    manifest_df = apply_global_window(
        files_df, ["first_doc_id", "file"], first_token=cumulative_tokens
    )
    manifest_df = manifest_df.withColumn("first_token", expr("first_token - n_tokens"))
    manifest_df.write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read all documents from the token files listed in the manifest.

    Returns:
        A DataFrame with ``doc_id``; ``start``, the document's token offset across all files;
        ``n_tokens``; ``ids_crc32``, the checksum of its token ids as little-endian unsigned 32-bit
        integers; and, if ``with_ids`` is set, the token ``ids``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenFile(f"{input_dir}/{entry['file']}") as file:
                bounds = np.array([file.boundaries[i] for i in range(len(file) + 1)])
                token_ids = file.tokens(0, int(bounds[-1])).astype("<u4")
                columns = {
                    "doc_id": file.doc_ids(),
                    "start": entry["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": [
                        zlib.crc32(token_ids[start:end])
                        for start, end in pairwise(bounds)
                    ],
                }
            if with_ids:
                columns["ids"] = to_list_array(token_ids.view(np.int32), bounds)
            yield pa.record_batch(columns)

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, schema + (", ids array<int>" if with_ids else "")
    )


def _write_file(
    output_dir: str,
    file_index: int,
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    token_ids: np.ndarray,
) -> pa.RecordBatch:
    file_name = f"{file_index:06d}-{uuid.uuid4().hex}.tokens"
    boundaries = EliasFano.encode(lengths_to_offsets(lengths)).to_bytes()
    relative_doc_ids = EliasFano.encode(
        (doc_ids - doc_ids[0]).view(np.uint64)
    ).to_bytes()
    footer = struct.pack(
        _FOOTER_FORMAT,
        token_ids.itemsize,
        doc_ids[0],
        len(boundaries),
        len(relative_doc_ids),
        _MAGIC,
    )
    filesystem, path = fs.FileSystem.from_uri(f"{output_dir}/{file_name}")
    with filesystem.open_output_stream(path) as file:
        for section in (token_ids.view(np.uint8), boundaries, relative_doc_ids, footer):
            file.write(section)
    entry = {
        "file": file_name,
        "first_doc_id": doc_ids[0],
        "n_docs": len(doc_ids),
        "n_tokens": len(token_ids),
    }
    return pa.RecordBatch.from_pylist([entry])
