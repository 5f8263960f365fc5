"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional number of copies per document. Rounding each independently
would give an error that grows with the square root of the document count. Instead, fractional parts
are paired, and mass is randomly transferred between them until one reaches 0 or 1. The other moves
to the next level of a reduction tree. Mass is measured in words and conserved, so a source's only
error comes from rounding the last fraction at the root, and is at most half a document.

All logic uses Spark expressions, and all randomness comes from hashing the seed, source and id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from platerun.functions.logic import finite_or_null, projection_barrier
from platerun.llm.staging import apply_global_window, stage
from platerun.llm.words import WORD_PATTERN
from platerun.operators.ordered_groups import GroupSum, RunningSum
from platerun.operators.skew import salted_join

# Base-2 logarithm of the approximate number of children per node in the reduction tree.
_FAN_IN_BITS = 7

# Reduce a node's fractions pairwise. ``held`` is the unresolved fraction, and ``raised`` lists the
# units that were rounded up. Each step transfers as much mass as possible to either ``held`` or
# ``next``, with probabilities that preserve the expected mass of both.
_PIVOTAL_SAMPLING_SQL = """
    aggregate(
        slice(fractions, 2, array_size(fractions)),
        named_struct('held', fractions[0], 'raised', cast(array() AS array<bigint>)),
        (state, next) -> aggregate(
            array(named_struct(
                'can_gain', least(state.held.size - state.held.mass, next.mass),
                'can_lose', least(next.size - next.mass, state.held.mass),
                'draw', shiftrightunsigned(xxhash64(state.held.unit, next.unit), 11) / pow(2, 53))),
            array(state.held, next),
            (pair, odds) -> if(
                odds.draw * (odds.can_gain + odds.can_lose) < odds.can_lose, pair, reverse(pair)),
            pair -> if(
                pair[0].mass + pair[1].mass >= pair[0].size,
                named_struct(
                    'held', named_struct(
                        'unit', pair[1].unit, 'size', pair[1].size,
                        'mass', pair[0].mass + pair[1].mass - pair[0].size),
                    'raised', array_append(state.raised, pair[0].unit)),
                named_struct(
                    'held', named_struct(
                        'unit', pair[0].unit, 'size', pair[0].size,
                        'mass', pair[0].mass + pair[1].mass),
                    'raised', state.raised))))"""


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings for a data mixture. Sizes are measured in words.

    Attributes:
        budget: total output size across all sources, as a multiple of the corpus size.
        max_epochs: maximum number of passes over any source. A capped source's shortfall is
            redistributed to the others by weight; if all are capped, the remainder goes unused.
    """

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source", isnull("source").alias("last")).distinct()
    numbered = apply_global_window(
        sources, ["last", "source"], number=RunningSum(lit(1))
    )
    weight_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(cycle)), weight_index).alias("weight")
    )


def plan_copies(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute each document's copy count. The result is deterministic regardless of partitioning.

    Null is treated as a regular source. Sources without a positive, finite weight are not sampled,
    and multiple weights for the same source are summed. Documents without words get zero copies.
    Rows with the same source and id, including nulls, are rounded together and are all returned.

    Args:
        docs: ``doc_id``, ``text`` and ``source``; other columns are ignored.
        weights: ``source`` and ``weight``.

    Returns:
        ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words
        sampled across all copies), ``copies`` and ``source``.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    sizes = stage(docs.select("doc_id", "source", word_count.alias("size")), "sizes")
    sizes = sizes.withColumns(_sampling_key_columns(config))
    targets = _allocate_budget(sizes, weights, config)
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    with_rates = salted_join(sizes, targets, ["origin"]).withColumn("rate", rate)
    max_source_rows = targets.agg(F.max("source_rows")).first()[0] or 0
    rounded_up = _sample_extra_copies(with_rates, max_source_rows).withColumn(
        "raised", lit(1)
    )
    copies = when(col("size") > 0, floor("rate") + zeroifnull("raised")).otherwise(0)
    return with_rates.join(rounded_up, ["origin", "unit"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its copy count from ``plan_copies``."""
    key_columns = [
        column.alias(name) for name, column in _sampling_key_columns(config).items()
    ]
    copy_counts = (
        plan_copies(docs, weights, config)
        .filter("copies > 0")
        .select(*key_columns, "copies")
    )
    non_blank_docs = docs.filter(col("text").rlike(WORD_PATTERN))
    rows = non_blank_docs.select(*key_columns, struct("*").alias("row"))
    joined = rows.join(stage(copy_counts.distinct(), "copies"), ["origin", "unit"])
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _sampling_key_columns(config: MixtureConfig) -> dict[str, Column]:
    """Build ``origin``, a null-safe source join key, and ``unit``, a reduction tree position."""
    unit = xxhash64(lit(config.seed), "source", "doc_id")
    return {"origin": _source_join_key(), "unit": unit}


def _source_join_key() -> Column:
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Allocate the budget by weight, subject to each source's cap (water-filling).

    The targets are ``min(cap, level * weight)`` for a common level. Assuming that the first ``k``
    sources to saturate are capped gives a lower bound on the level, exact for the correct ``k``.
    """
    weight = greatest(finite_or_null(col("weight").cast("double")), lit(0.0))
    weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum(weight).alias("weight")
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .join(weights, "origin", "left")
        .withColumn("weight", zeroifnull("weight"))
        .withColumn("cap", col("source_size") * float(config.max_epochs))
        .withColumn("full_at", try_divide("cap", "weight"))
    )
    running_totals = apply_global_window(
        sources,
        ["full_at", "origin"],
        corpus_size=GroupSum(col("source_size")),
        all_weight=GroupSum(col("weight")),
        weight_so_far=RunningSum(col("weight")),
        caps_so_far=RunningSum(expr("if(weight > 0, cap, 0D)")),
    )
    remaining_budget = col("corpus_size") * config.budget - expr("caps_so_far - cap")
    lower_bound = try_divide(
        remaining_budget, expr("all_weight - weight_so_far + weight")
    )
    level = (
        running_totals.filter("weight > 0").agg(F.max(lower_bound)).first()[0] or 0.0
    )
    target = least("cap", col("weight") * level).alias("target")
    return stage(
        running_totals.select("origin", "source_size", "source_rows", target), "targets"
    )


def _sample_extra_copies(with_rates: DataFrame, max_source_rows: int) -> DataFrame:
    """Return the ``origin`` and ``unit`` of the documents whose copy count is rounded up.

    Tree nodes are keyed by a prefix of the unit hash, so they stay balanced for any source size.
    """
    fractions = (
        with_rates.filter("rate % 1 > 0")
        .groupBy("origin", "unit")
        .agg(F.sum("size").alias("size"), expr("sum(size) * max(rate % 1) AS mass"))
    )
    rounded_up = []
    for prefix_bits in [
        *range(max_source_rows.bit_length() - _FAN_IN_BITS, 0, -_FAN_IN_BITS),
        0,
    ]:
        node = shiftright("unit", 64 - prefix_bits) if prefix_bits else lit(0)
        nodes = fractions.groupBy("origin", node.alias("node")).agg(
            sort_array(collect_list(struct("unit", "size", "mass"))).alias("fractions")
        )
        reduced = stage(
            nodes.select(
                "origin", projection_barrier(fold=expr(_PIVOTAL_SAMPLING_SQL))
            ),
            "pivots",
        )
        rounded_up.append(
            reduced.select("origin", explode("fold.raised").alias("unit"))
        )
        fractions = reduced.select("origin", "fold.held.*")
    rounded_up.append(fractions.filter("2 * mass >= size").select("origin", "unit"))
    return reduce(DataFrame.unionByName, rounded_up)
