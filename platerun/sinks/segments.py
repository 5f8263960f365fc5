"""Directory layout and discovery of a Parquet table's segments.

A long-lived table accumulates millions of superseded segments. They are therefore stored in a
directory tree keyed by their last write number, two digits per level, so that finding the live
segments only requires listing a few small folders.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from platerun.filesystem import StoragePath

_SEGMENT_NAME_PATTERN = re.compile(r"(\d+)_(\d+)_([\w.-]+)_[0-9a-f]{8}")
_WRITE_NUMBER_DIGITS = 10
_DIR_PREFIX_LENGTHS = (4, 6, 8, 10)
_UNTAGGED = "untagged"


class Segment(NamedTuple):
    """A folder containing the result of writes ``first`` through ``last``."""

    first: int
    last: int
    tag: str
    path: str


def new_segment(table_path: str, first: int, last: int, tag: str | None) -> Segment:
    tag = tag or _UNTAGGED
    padded_last = f"{last:0{_WRITE_NUMBER_DIGITS}d}"
    name = (
        f"{first:0{_WRITE_NUMBER_DIGITS}d}_{padded_last}_{tag}_{uuid.uuid4().hex[:8]}"
    )
    if not _SEGMENT_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
        )
    return Segment(
        first,
        last,
        tag,
        "/".join([table_path, *(padded_last[:n] for n in _DIR_PREFIX_LENGTHS), name]),
    )


def list_live_segments(spark: SparkSession, table_path: str) -> list[Segment]:
    """Return the minimal set of committed segments that covers all writes, oldest first."""
    live: list[Segment] = []
    for segment in _iter_segments_newest_first(
        spark, table_path, lambda: live[0].first if live else math.inf
    ):
        if StoragePath(spark, f"{segment.path}/_SUCCESS").exists():
            live.insert(0, segment)
    return live


def find_obsolete_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of replaced, compacted and orphaned segments of all tables under ``folder``.

    Deletion is left to the storage retention policy, since a slow reader may still be using them.
    """
    for name in sorted(StoragePath(spark, folder).child_names()):
        live = list_live_segments(spark, f"{folder}/{name}")
        upper_bound = live[-1].last + 1 if live else 0
        for segment in sorted(
            _iter_segments_newest_first(
                spark, f"{folder}/{name}", lambda bound=upper_bound: bound
            )
        ):
            if segment not in live:
                yield segment.path


def _iter_segments_newest_first(
    spark: SparkSession, folder: str, get_upper_bound: Callable[[], float]
) -> Iterator[Segment]:
    """Yield the segments whose last write number is below ``get_upper_bound()``, newest first.

    The bound may decrease during iteration.
    """
    names = StoragePath(spark, folder).child_names()
    for name in sorted(names, reverse=True):
        if (
            name.isdigit()
            and len(name) in _DIR_PREFIX_LENGTHS
            and int(name.ljust(_WRITE_NUMBER_DIGITS, "0")) < get_upper_bound()
        ):
            yield from _iter_segments_newest_first(
                spark, f"{folder}/{name}", get_upper_bound
            )
    segments = [
        Segment(int(match[1]), int(match[2]), match[3], f"{folder}/{match[0]}")
        for match in map(_SEGMENT_NAME_PATTERN.fullmatch, names)
        if match
    ]
    for segment in sorted(segments, key=lambda segment: (-segment.last, segment)):
        if segment.last < get_upper_bound():
            yield segment
