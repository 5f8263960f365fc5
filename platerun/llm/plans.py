"""Ready-to-run plans, each applying one operator to a full table as it runs in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32

from platerun.llm import tables
from platerun.llm.embedding_dedup import EmbeddingDedup
from platerun.llm.jaccard_join import JaccardJoin
from platerun.llm.mixing import assign_cyclic_weights, plan_copies
from platerun.llm.piece_lattice import encode_texts
from platerun.llm.piece_model import PieceModel
from platerun.llm.quality import QualityClassifier
from platerun.llm.repeated_passages import SubstringDeduplicator
from platerun.llm.secret_scan import find_secrets, build_secret_report
from platerun.llm.token_files import read_token_files, write_token_files
from platerun.llm.toxicity import ToxicityClassifier
from platerun.workspace import new_workspace

SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
EOS_TOKEN_ID = 2


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and a digest of the decoded text."""
    encoded = encode_texts(
        tables.documents(spark, data_dir), load_piece_model(), with_digest=True
    )
    return encoded.withColumn("n_pieces", array_size("piece_ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings linked by a cosine similarity of at least 0.9."""
    return EmbeddingDedup(threshold=0.9).link(tables.embeddings(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as byte-level BPE token files and read back a per-document summary."""
    output_dir = new_workspace(spark, "tokens")
    docs = tables.documents(spark, data_dir)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path("byte_bpe_50k.json"), EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir, with_ids=False)


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).link(tables.documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture 1.5x the corpus size."""
    docs = tables.documents(spark, data_dir)
    return plan_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with 25% of the labels held out, then score every document."""
    docs = tables.documents(spark, data_dir)
    model = QualityClassifier.fit(
        docs, tables.labels(spark, data_dir).filter(~_is_held_out())
    )
    return _predict(docs, model.score("text"), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with 25% of the labels held out, then score every document."""
    docs = tables.documents(spark, data_dir)
    model = ToxicityClassifier.fit(
        docs, tables.labels(spark, data_dir).filter(~_is_held_out())
    )
    return _predict(docs, model.score("text"), TOXICITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating substrings of at least 100 bytes removes from each document."""
    return SubstringDeduplicator(min_length=100).remove(
        tables.documents(spark, data_dir), with_bytes=False
    )


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document."""
    docs = tables.documents(spark, data_dir)
    return build_secret_report(docs, find_secrets(docs))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
