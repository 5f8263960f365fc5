"""SentencePiece encoding and decoding, with the segmentation lattice built in Spark SQL.

Each distinct word in the corpus is segmented once, without UDFs. Its substrings, up to the maximum
piece length, are exploded and joined to the piece table. The resulting edges are grouped by word,
and ``aggregate`` runs the Viterbi algorithm over them.

A path starts as single characters, and each edge merges a span of them. In a unigram model, an edge
adds a scalar to the path cost. BPE has no additive cost: it always applies the best-ranked
remaining merge, so it selects the path whose sorted merges are lexicographically smallest. Adding
the same edge to two paths preserves their order, so the same recurrence applies, and the ids match
those of the SentencePiece library.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    collect_list,
    expr,
    sort_array,
    struct,
)

from platerun.llm.arrays import (
    byte_lengths,
    flatten_lists,
    lengths_to_offsets,
    slice_by_size,
    to_numpy,
    combine_chunks,
)
from platerun.llm.piece_model import MERGE_POSITIONS, PieceModel
from platerun.llm.shards import TextShards
from platerun.llm.staging import stage
from platerun.llm.words import Words

_SHARD_BYTES = 16 * 2**20
_BYTES_AT_ONCE = _IDS_AT_ONCE = 2**20


def encode_texts(
    docs: DataFrame, model: PieceModel, with_digest: bool = False
) -> DataFrame:
    """Encode each row's full ``text``, returning ``doc_id`` and ``piece_ids``. Duplicates are kept.

    A null text yields null, and an empty text an empty list. Out-of-vocabulary characters use byte
    fallback. An unbroken run longer than ``MAX_WORD_BYTES`` is segmented in chunks, so its ids may
    differ from the library's at chunk boundaries, but still decode to the same text.

    Args:
        with_digest: also decode the ids and return the text's digest as ``decoded_sha256``.
    """
    shards = TextShards(docs, _SHARD_BYTES, one_per_id=False)

    def extract_vocabulary(docs: pa.Table) -> pa.Table:
        vocabulary = _split_words_in_batches(docs, model)[1].dictionary.cast(
            pa.string()
        )
        shard = pa.repeat(docs["shard"][0], len(vocabulary))
        slots = np.arange(len(vocabulary), dtype=np.int32)
        return pa.table({"word": vocabulary, "shard": shard, "slot": slots})

    def encode_shard(docs: pa.Table, segmentations: pa.Table) -> pa.Table:
        batches, slots = _split_words_in_batches(docs, model)
        word_piece_ids = model.spell(
            slots.dictionary, to_numpy(segmentations["slot"]), segmentations["cuts"]
        )
        starts = lengths_to_offsets([len(words.vocabulary) for _, words in batches])
        encoded = []
        for (rows, words), start in zip(batches, starts):
            ids = words.spell_out(
                word_piece_ids.take(slots.indices.slice(start, len(words.vocabulary)))
            )
            is_null = combine_chunks(rows["text"].is_null())
            ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=is_null)
            columns = {"doc_id": rows["doc_id"], "piece_ids": ids}
            if with_digest:
                columns["decoded_sha256"] = _compute_digests(model.decode(ids))
            encoded.append(pa.table(columns))
        return pa.concat_tables(encoded)

    # Words are deduplicated within each shard, which limits skew to one row per word and shard.
    shard_words = shards.apply(extract_vocabulary, "word string, shard int, slot int")
    shard_words = shard_words.repartition(2 * shards.count, "word")
    words = shard_words.groupBy("word").agg(
        expr("min((bigint(shard) << 32) + slot) AS word_id")
    )
    segmentations = stage(
        shard_words.join(segment_words(words, model), "word").drop("word"), "pieces"
    )
    digest_field = ", decoded_sha256 string" if with_digest else ""
    return shards.apply_with(
        segmentations, encode_shard, f"doc_id long, piece_ids array<int>{digest_field}"
    )


def decode_piece_ids(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode each list of piece ids to the normalised form of the original text.

    Null input yields null. Control ids, null ids and out-of-range ids are skipped. As in the
    SentencePiece library, the space marker character is decoded as a space.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            slices = slice_by_size(np.diff(flatten_lists(id_lists)[1]), _IDS_AT_ONCE)
            texts = [model.decode(id_lists[rows]) for rows in slices]
            yield pa.chunked_array(texts, pa.string()).combine_chunks()

    return decode(piece_ids)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Segment each ``word`` and return the best path's boundaries as character offsets in ``cuts``.

    The input also needs a ``word_id`` column. Words that contain no multi-character piece have no
    edges and are omitted.
    """
    piece_costs = words.sparkSession.createDataFrame(model.joining_pieces)
    max_piece_length = max(
        map(len, model.joining_pieces["piece"].to_pylist()), default=2
    )
    edges = (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS end")
        .filter("end > 1")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(end - {max_piece_length}, 0), end - 2)) AS start",
        )
        .selectExpr("*", "substr(word, start + 1, end - start) AS piece")
        # Safe to broadcast: one row per model piece, regardless of corpus size.
        .join(broadcast(piece_costs), "piece")
    )
    lattices = edges.groupBy("word_id", "word").agg(
        sort_array(collect_list(struct("end", "start", "cost"))).alias("edges")
    )
    cuts_sql = f"array_except(sequence(1, length(word) - 1), {_viterbi_sql(model)})"
    return lattices.select("word", expr(cuts_sql).cast("array<smallint>").alias("cuts"))


def _viterbi_sql(model: PieceModel) -> str:
    """Build a SQL expression that returns the character boundaries merged by the best path.

    Edges are processed in order of end position. ``best`` is the best path to the latest end
    position, and ``earlier[n]`` is the best path to an earlier position ``n``.
    """
    prefix_path = "coalesce(get(state.earlier, edge.start), state.best)"
    if model.is_bpe:
        # The trailing max-value sentinel makes a list sort after one with an additional merge.
        empty_path = f"array({2**63 - 1}L)"
        shifted_merges = f"transform(edge.cost, merge -> merge + edge.start * {MERGE_POSITIONS + 1}L)"
        extended_path = f"sort_array(concat({prefix_path}, {shifted_merges}))"
        merged_positions = (
            f"transform(state.best, merge -> int(merge % {MERGE_POSITIONS}))"
        )
    else:
        empty_path = "named_struct('cost', 0D, 'joined', array(0))"
        extended_path = f"""named_struct(
            'cost', {prefix_path}.cost + edge.cost,
            'joined', concat({prefix_path}.joined, sequence(edge.start + 1, edge.end - 1)))"""
        merged_positions = "state.best.joined"
    return f"""
        aggregate(
            edges,
            named_struct('best', {empty_path}, 'earlier', array({empty_path})),
            (state, edge) -> named_struct(
                'best', least(state.best, {extended_path}),
                'earlier', if(
                    size(state.earlier) = edge.end,
                    state.earlier,
                    concat(
                        state.earlier, array_repeat(state.best, edge.end - size(state.earlier))))),
            state -> {merged_positions})"""


def _split_words_in_batches(
    docs: pa.Table, model: PieceModel
) -> tuple[list[tuple[pa.Table, Words]], pa.DictionaryArray]:
    """Split a shard into words in batches, and dictionary-encode the combined vocabularies."""
    batches = [
        docs[rows] for rows in slice_by_size(byte_lengths(docs["text"]), _BYTES_AT_ONCE)
    ]
    batches = [(rows, model.words(rows["text"])) for rows in batches]
    return (
        batches,
        pa.concat_arrays(
            [words.vocabulary for _, words in batches]
        ).dictionary_encode(),
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    contents = texts.cast(pa.binary()).to_pylist()
    digests = [
        None if data is None else hashlib.sha256(data).hexdigest() for data in contents
    ]
    return pa.array(digests, pa.string())
