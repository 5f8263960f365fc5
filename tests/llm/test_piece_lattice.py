"""Tests for lattice encoding against the SentencePiece library, and for round-trip decoding."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from platerun.llm import piece_lattice
from platerun.llm.piece_lattice import decode_piece_ids, encode_texts
from platerun.llm.piece_model import PieceModel
from platerun.llm.plans import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, generate_text
from tests.samples import create_dataframe


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))


def build_unigram_model_proto(scores):
    """Manually serialize a unigram model protobuf from a mapping of pieces to scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    return b"".join(
        [*pieces, encode_field(2, bytes([0x18, 1, 0x98, 2, 1])), encode_field(3, b"")]
    )


def test_bpe_ids_match_sentencepiece(spark, model, monkeypatch):
    monkeypatch.setattr(piece_lattice, "_BYTES_AT_ONCE", 2000)
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    rng = random.Random(15)
    pieces = model.pieces.drop_null().to_pylist()
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(1000)]
    texts += [
        f"x{part * count}y"
        for part in (" ", "a", "-", "ab", "=-")
        for count in range(1, 40)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], "a▁b", generate_text(rng, 5000)]
    actual = sorted(encode_texts(documents(spark, enumerate(texts)), model).collect())
    assert [row.piece_ids for row in actual] == reference_tokenizer.encode(texts)


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(16)
    pieces = [*"▁abdeiklmnorstu", *generate_words(rng, 200)]
    pieces += [f"▁{word}" for word in generate_words(rng, 60)]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model_proto({piece: -rng.uniform(3, 14) for piece in pieces})
    )
    texts = [*EDGE_CASE_TEXTS[1:], *(generate_text(rng, 40) for _ in range(40))]
    encoded_df = encode_texts(
        documents(spark, enumerate(texts)), PieceModel.load(str(path))
    )
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert [row.piece_ids for row in sorted(encoded_df.collect())] == expected


def test_encode_decode_round_trip(spark, model):
    rng = random.Random(17)
    long_words = ["a" * 50_000, "".join(rng.choices("acgt", k=3000)), "x" + "на" * 900]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_words]), (3, "one"), (None, "no id")]
    encoded_df = encode_texts(documents(spark, rows), model, with_digest=True)
    actual = encoded_df.select(
        "doc_id", decode_piece_ids("piece_ids", model), "decoded_sha256"
    ).collect()
    digests = [
        None if t is None else hashlib.sha256(t.encode()).hexdigest() for _, t in rows
    ]
    expected = [(*row, digest) for row, digest in zip(rows, digests)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert encode_texts(documents(spark, []), model).count() == 0


def test_decode_handles_special_and_invalid_ids(spark, model):
    letter_id = int(model.byte_ids[ord("a")])
    lead_byte_id = int(model.byte_ids[0xC3])
    id_lists = [
        [1, letter_id, 2],
        [None, -1, 10**6, letter_id],
        [lead_byte_id],
        [],
        None,
    ]
    ids_df = create_dataframe(
        spark, "ids array<int>", [(piece_ids,) for piece_ids in id_lists]
    )
    actual = [
        text for (text,) in ids_df.select(decode_piece_ids("ids", model)).collect()
    ]
    assert actual == ["a", "a", "�", "", None]
