"""Detect and redact credentials in text using only native Spark expressions.

Three regexes match secrets with a recognizable format. All other long tokens go through
statistical randomness tests. To compute offsets, only the matches are shuffled, not the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from platerun.functions.logic import projection_barrier
from platerun.llm.randomness import P_VALUE_CUTOFFS, filter_random_tokens, with_p_values
from platerun.llm.staging import select_id_and_text, stage

_ASSIGNED_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
# Prefilter: every assignment has an operator, which is much cheaper to scan for than the key names.
_ASSIGNMENT_OPERATOR_PATTERN = (
    r"""(?i)[:=](?<=(?:password|passwd|secret|token|key|["'\x20])[:=])"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
# Regex for each kind of finding. Findings with the same start offset are listed in this order.
PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN + _ASSIGNED_VALUE_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}
BASE_KINDS = ("assign", "access", "hex")

_DOCUMENT_KEY_COLUMNS = ["doc_id", "doc_hash"]


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Scan the full ``text`` and return one row per finding, without the secret values.

    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. Null text
    is treated as empty. Rows with the same id and text are deduplicated, and null is a valid id.

    Returns:
        ``doc_id``; ``doc_hash``, which distinguishes texts with the same id; ``kind``; ``start``
        and exclusive ``end`` in code points, including the key name for ``assign``;
        ``value_start``, the offset of the secret value; ``value_byte``, that offset in UTF-8 bytes;
        and, for ``random``, the token's ``encoding`` and ``p_value``.
    """
    matches = stage(
        _with_match_offsets(_extract_matches(select_id_and_text(docs))).transform(
            _apply_randomness_tests
        ),
        "secrets",
    )
    random_tokens = filter_random_tokens(
        matches.filter("kind = 'random'"), false_discovery_rate
    )
    return (
        matches.filter("kind != 'random'")
        .unionByName(random_tokens)
        .drop("token_hash", "length")
    )


def build_secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Summarize ``findings``, returning one row for each row of ``docs``.

    Returns:
        ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``, the digest of those
        three kinds' spans; ``spans``, all findings as comma-separated ``kind:start:end``, sorted by
        start and kind; and ``n_random``. Documents without findings have zero counts and no spans.
    """
    kind_order = array_position(lit(list(PATTERNS)), col("kind")).alias("order")
    span = struct(
        "start",
        kind_order,
        "kind",
        concat_ws(":", "kind", "start", "end").alias("text"),
    )
    spans_by_doc = findings.groupBy(_document_join_key()).agg(
        sort_array(collect_list(span)).alias("found")
    )
    keyed_docs = _with_doc_hash(select_id_and_text(docs)).select(
        "doc_id", _document_join_key()
    )

    def filter_spans(*kinds: str) -> Column:
        spans = F.filter("found", lambda span: span.kind.isin(*kinds)).getField("text")
        return coalesce(spans, array())

    return keyed_docs.join(stage(spans_by_doc, "spans"), "identity", "left").select(
        "doc_id",
        *[
            array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(array_join(filter_spans(*BASE_KINDS), ","), 256).alias("base_sha256"),
        array_join(filter_spans(*PATTERNS), ",").alias("spans"),
        array_size(filter_spans("random")).cast("long").alias("n_random"),
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, leaving the rest of ``docs`` unchanged.

    Overlapping or adjacent findings are merged into one mask. Assignments keep their key name.
    """
    doc_window = Window.partitionBy("identity").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unredacted_span = struct(
        zeroifnull("reached").alias("start"), col("first").alias("end")
    )
    redactions = (
        findings.select(
            _document_join_key(),
            col("value_byte").alias("first"),
            expr("value_byte + end - value_start AS last"),
        )
        .withColumn("reached", prev_max_end)
        .groupBy("identity")
        .agg(
            sort_array(
                collect_list(
                    when(expr("reached IS NULL OR reached < first"), unredacted_span)
                )
            ).alias("kept"),
            F.max("last").alias("tail"),
        )
    )
    keyed_docs = docs.select(struct("*").alias("row"))
    keyed_docs = keyed_docs.withColumns(
        {"doc_id": col("row.doc_id").cast("long"), "text": col("row.text")}
    )
    keyed_docs = _with_doc_hash(keyed_docs).select("row", _document_join_key())
    # Byte offsets resolve in constant time; code point offsets would rescan the text per slice.
    segments_expr = """
        array_append(
            transform(kept, part -> string(substr(bytes, part.start + 1, part.end - part.start))),
            string(substr(bytes, tail + 1)))"""
    redacted_text = coalesce(array_join(expr(segments_expr), mask), "row.text")
    return (
        keyed_docs.join(stage(redactions, "redactions"), "identity", "left")
        .select(
            "*", projection_barrier(bytes=expr("nvl2(tail, binary(row.text), NULL)"))
        )
        .select(col("row").withField("text", redacted_text).alias("row"))
        .select("row.*")
    )


def _with_doc_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_hash", xxhash64("text"))


def _document_join_key() -> Column:
    """Return a null-safe join key: a struct that matches even when the id is null."""
    return struct(*_DOCUMENT_KEY_COLUMNS).alias("identity")


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract all matches of each pattern, with the gap since that pattern's previous match."""
    matches_by_kind = {
        kind: regexp_extract_all("text", lit(pattern), 0)
        for kind, pattern in PATTERNS.items()
    }
    # Access keys and hex strings only occur inside long tokens, so most texts can skip those scans.
    has_token = array_size("random") > 0
    has_operator = col("text").rlike(_ASSIGNMENT_OPERATOR_PATTERN)
    prefilters = {"assign": has_operator, "access": has_token, "hex": has_token}
    base_matches = {
        kind: when(prefilters[kind], matches_by_kind[kind]) for kind in BASE_KINDS
    }

    def zip_with_gaps(kind: str) -> Column:
        paired = zip_with(
            kind,
            F.slice(split("text", PATTERNS[kind]), 1, array_size(kind)),
            lambda token, gap: struct(
                lit(kind).alias("kind"),
                token.alias("token"),
                F.length(gap).alias("gap"),
                octet_length(gap).alias("gap_bytes"),
            ),
        )
        return when(array_size(kind) > 0, paired).otherwise(array())

    return (
        docs.select(
            "doc_id", "text", projection_barrier(random=matches_by_kind["random"])
        )
        .select("*", projection_barrier(doc_hash=xxhash64("text"), **base_matches))
        .select(
            *_DOCUMENT_KEY_COLUMNS, posexplode(concat(*map(zip_with_gaps, PATTERNS)))
        )
        .select(*_DOCUMENT_KEY_COLUMNS, "pos", "col.*")
        .distinct()
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Add offsets as running sums of gap and match lengths. Matches are ASCII (1 byte per char)."""
    running_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, "kind").orderBy("pos")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("token")
    prefix = when(
        col("kind") == "assign", regexp_extract("token", _ASSIGNMENT_PATTERN, 0)
    )
    value_length = length - zeroifnull(F.length(prefix))
    end = F.sum(col("gap") + length).over(running_window)
    with_offsets = matches.select(
        *_DOCUMENT_KEY_COLUMNS,
        "kind",
        "token",
        (end - length).alias("start"),
        end.alias("end"),
        (end - value_length).alias("value_start"),
        (F.sum(col("gap_bytes") + length).over(running_window) - value_length).alias(
            "value_byte"
        ),
    )
    return with_offsets.filter(
        f"kind != 'assign' OR end - value_start >= {_MIN_ASSIGNED_VALUE_LENGTH}"
    )


def _apply_randomness_tests(matches: DataFrame) -> DataFrame:
    """Drop ``random`` matches below the lowest cutoff; replace tokens with a hash and length."""
    is_candidate = col("kind") == "random"
    scored = with_p_values(
        matches.withColumn("token", when(is_candidate, col("token")))
    )
    return scored.filter(~is_candidate | (col("p_value") >= P_VALUE_CUTOFFS[0])).select(
        *[name for name in matches.columns if name != "token"],
        "encoding",
        "p_value",
        xxhash64("token").alias("token_hash"),
        F.length("token").alias("length"),
    )
