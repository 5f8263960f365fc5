"""Tests for token files against the reference tokenizer, and for Elias-Fano round trips."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platerun.llm.byte_pairs import BatchEncoder
from platerun.llm.elias_fano import EliasFano
from platerun.llm.plans import resolve_tokenizer_path
from platerun.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture
def byte_level():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def encode_with_reference_tokenizer(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trips_via_decode_and_iteration(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.decode().tolist() == list(encoded) == values


def test_elias_fano_uses_about_log2_mean_gap_plus_two_bits_per_offset():
    offsets = np.cumsum(np.random.default_rng(12).geometric(1 / 1000, 3000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1000) + 2.25
    assert list(encoded) == offsets.tolist()
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(13)
    parts = [*" \t\n\r.,!?'-1aé국  \x85\x1c", "'s", "'ll", "the", "  ", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=25)) for _ in range(1500)),
    ]
    encoder = BatchEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    batches = texts[:700], texts[700:], texts[:9]
    actual = [
        ids for batch in batches for ids in encoder.encode(pa.array(batch)).to_pylist()
    ]
    assert actual == encode_with_reference_tokenizer(
        resolve_tokenizer_path(name), texts + texts[:9]
    )


def test_token_files_round_trip_documents_in_order(spark, tmp_path, byte_level):
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 20) for _ in range(300)),
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(10**6), len(texts) - 2)]
    rows = [*zip(doc_ids, texts), (-5, "b"), (-5, "a"), (-5, "a")]
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, [*rows, (None, "x")]), str(output_dir), byte_level, end_id=2
    )
    (output_dir / "left-by-a-lost-executor.tokens").write_bytes(b"half a file")

    rows.sort()
    encoded = [
        [*token_ids, 2]
        for token_ids in encode_with_reference_tokenizer(
            byte_level, [text for _, text in rows]
        )
    ]
    expected = [
        (
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for (doc_id, _), token_ids, offset in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == expected

    manifest = (
        spark.read.parquet(str(output_dir / "manifest"))
        .orderBy("first_token")
        .collect()
    )
    arrays = [
        np.memmap(output_dir / entry.file, "<u2", "r", shape=entry.n_tokens)
        for entry in manifest
    ]
    assert np.concatenate(arrays).tolist() == sum(encoded, [])
    with TokenFile(str(output_dir / manifest[-1].file)) as last_file:
        doc_id, token_ids = last_file[len(last_file) - 1]
    assert (doc_id, token_ids.tolist()) == (2**63 - 1, encoded[-1])
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(str(output_dir / "left-by-a-lost-executor.tokens"))


def test_handles_empty_corpus_and_rejects_existing_output(spark, tmp_path, byte_level):
    write_token_files(documents(spark, []), str(tmp_path), byte_level, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), byte_level, end_id=2)
