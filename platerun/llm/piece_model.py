"""Load the vocabulary, piece costs and normalisation settings from a SentencePiece model file."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from platerun.llm.arrays import (
    ArrowArray,
    to_list_array,
    to_string_array,
    expand_ranges,
    flatten_lists,
    lengths_to_offsets,
    flatten_strings,
    to_numpy,
    combine_chunks,
)
from platerun.llm.words import Words

# Longer runs with no safe split point are segmented in chunks of about this size.
MAX_WORD_BYTES = 256
MERGE_POSITIONS = 2 * MAX_WORD_BYTES

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED = 1, 4


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model with byte fallback. Pieces use plain spaces instead of space markers.

    Attributes:
        joining_pieces: each multi-character ``piece`` and its ``cost`` relative to its individual
            characters. For a unigram model, the cost is a negative log probability. For BPE, it
            lists the merges that build the piece, each packed as three digits in base
            ``MERGE_POSITIONS``: the rank and position that determine its order, then the position
            of the merged boundary.
        pieces: the text of each normal piece, indexed by id.
        surfaces: the decoded bytes for each id.
        may_cut: for each byte pair, whether it is a safe split point that no piece can span.
        normalizer: the serialised model, if normalisation requires the SentencePiece library.
    """

    is_bpe: bool
    joining_pieces: pa.Table
    pieces: pa.Array
    byte_ids: np.ndarray
    surfaces: pa.Array
    may_cut: np.ndarray
    prefix: str
    normalizer: bytes | None

    @classmethod
    def load(cls, path: str) -> PieceModel:
        proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        sections = dict(_iter_protobuf_fields(proto))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(sections.get(n, b"")))
            for n in (_TRAINER, _NORMALIZER)
        )
        piece_types = [
            dict(_iter_protobuf_fields(p)).get(_TYPE, _NORMAL)
            for n, p in _iter_protobuf_fields(proto)
            if n == _PIECES
        ]
        model_type = trainer_spec.get(_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or not trainer_spec.get(_BYTE_FALLBACK):
            raise ValueError(
                "Only BPE and unigram models with byte fallback are supported."
            )
        if _USER_DEFINED in piece_types or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "User-defined pieces and spaces as suffixes aren't supported."
            )

        texts = [
            processor.id_to_piece(i).replace(_SPACE_MARKER, " ")
            for i in range(len(piece_types))
        ]
        ids = {
            texts[i]: i
            for i, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        }
        scores = {piece: processor.get_score(i) for piece, i in ids.items()}
        costs = (
            _compute_merges(scores)
            if model_type == _BPE
            else _compute_extra_costs(scores)
        )
        cost_type = pa.list_(pa.int64()) if model_type == _BPE else pa.float64()
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = [text.encode() if text in ids else b"" for text in texts]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, i in enumerate(byte_ids):
            surfaces[i] = bytes([byte])
        is_identity = not normalizer_spec.get(
            _CHARACTER_MAP
        ) and not normalizer_spec.get(_SQUEEZE_SPACES, True)
        return cls(
            is_bpe=model_type == _BPE,
            joining_pieces=pa.table(
                {"piece": list(costs), "cost": pa.array(costs.values(), cost_type)}
            ),
            pieces=pa.array(
                [text if text in ids else None for text in texts], pa.large_string()
            ),
            byte_ids=np.array(byte_ids, np.int32),
            surfaces=pa.array(surfaces, pa.binary()),
            may_cut=_build_split_table(list(costs)),
            prefix=" " if normalizer_spec.get(_DUMMY_PREFIX, True) else "",
            normalizer=None if is_identity else proto,
        )

    def words(self, texts: ArrowArray) -> Words:
        """Normalise the texts and split them into words that can be segmented independently."""
        data, offsets = flatten_strings(
            self._normalize(combine_chunks(texts).fill_null(""))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
        is_boundary[1 : len(data)] = self.may_cut[byte_pairs]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        long_words = np.flatnonzero(np.diff(bounds) > MAX_WORD_BYTES)
        split_counts = (
            bounds[long_words + 1] - bounds[long_words] - 1
        ) // MAX_WORD_BYTES
        split_positions = (
            np.repeat(bounds[long_words], split_counts)
            + expand_ranges(1, split_counts) * MAX_WORD_BYTES
        )
        for _ in range(3):
            split_positions -= data[split_positions] & 0xC0 == 0x80
        is_boundary[split_positions] = True
        return Words.cut(data, offsets, is_boundary[:-1])

    def spell(
        self, vocabulary: pa.Array, segmented_indices: np.ndarray, splits: ArrowArray
    ) -> pa.Array:
        """Return the piece ids for each word in ``vocabulary``.

        Words at ``segmented_indices`` are split at ``splits``; the rest are split into characters.
        """
        data, offsets = flatten_strings(vocabulary)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_starts = np.searchsorted(char_offsets, offsets)
        split_positions, split_offsets = flatten_lists(splits)
        is_boundary = np.ones(len(char_offsets), bool)
        is_boundary[
            expand_ranges(
                word_starts[segmented_indices] + 1,
                np.diff(word_starts)[segmented_indices] - 1,
            )
        ] = False
        is_boundary[
            np.repeat(word_starts[segmented_indices], np.diff(split_offsets))
            + split_positions
        ] = True
        bounds = char_offsets[is_boundary]
        ids = to_numpy(
            pc.index_in(to_string_array(data, bounds), self.pieces).fill_null(-1)
        )
        counts = np.where(ids < 0, np.diff(bounds), 1)
        piece_ids = np.repeat(ids, counts)
        unknown = np.flatnonzero(ids < 0)
        piece_ids[piece_ids < 0] = self.byte_ids[
            data[expand_ranges(bounds[unknown], counts[unknown])]
        ]
        return to_list_array(
            piece_ids, lengths_to_offsets(counts)[np.searchsorted(bounds, offsets)]
        )

    def decode(self, id_lists: ArrowArray) -> pa.Array:
        """Decode each list of ids to text, preserving nulls. Invalid UTF-8 becomes U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        in_vocabulary = (ids >= 0) & (ids < len(self.surfaces))
        ids = np.where(in_vocabulary, ids, len(self.surfaces)).astype(np.int32)
        surfaces = pa.concat_arrays([self.surfaces, pa.array([b""])]).take(ids)
        joined = pc.binary_join(
            to_list_array(surfaces, offsets), pa.scalar(b"")
        ).to_pylist()
        texts = [
            data.decode(errors="replace").removeprefix(self.prefix) for data in joined
        ]
        return pc.if_else(
            combine_chunks(id_lists).is_valid(), pa.array(texts, pa.string()), None
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            processor = SentencePieceProcessor(model_proto=self.normalizer)
            texts = pa.array(
                [processor.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        else:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self.prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, _SPACE_MARKER, " ")


def _compute_merges(scores: dict[str, float]) -> dict[str, list[int]]:
    """Return the priority and position of each merge, for every piece that BPE can produce."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    merges_by_piece = {}
    for piece in scores:
        bounds, merges = list(range(len(piece) + 1)), []
        while candidates := [
            rank_by_score[scores[piece[start:end]]] * MERGE_POSITIONS + middle
            for start, middle, end in zip(bounds, bounds[1:], bounds[2:])
            if piece[start:end] in scores
        ]:
            merges.append(min(candidates))
            bounds.remove(merges[-1] % MERGE_POSITIONS)
        if merges and len(bounds) == 2:
            # Use a running maximum, since a merge can't precede the merges it depends on.
            priorities = accumulate(merges, max)
            merges_by_piece[piece] = [
                priority * MERGE_POSITIONS + merge % MERGE_POSITIONS
                for priority, merge in zip(priorities, merges)
            ]
    return merges_by_piece


def _compute_extra_costs(scores: dict[str, float]) -> dict[str, float]:
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    return {
        piece: sum(scores.get(character, unknown_score) for character in piece) - score
        for piece, score in scores.items()
        if len(piece) > 1
    }


def _build_split_table(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by byte pair as a little-endian uint16."""
    can_split = np.ones((256, 256), bool)
    can_split[0x80:0xC0] = False
    for left_char, right_char in {pair for piece in pieces for pair in pairwise(piece)}:
        can_split[right_char.encode()[0], left_char.encode()[-1]] = False
    return can_split.ravel()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
