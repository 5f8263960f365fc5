"""Statistical tests in Spark SQL for whether a token was drawn at random from an alphabet.

Each test returns the probability that a random token would look at least as structured. P-values
are therefore uniformly distributed for random keys and near zero for words, paths and identifiers.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    cbrt,
    col,
    create_map,
    exp,
    explode,
    expr,
    floor,
    isnotnull,
    length,
    lit,
    ln,
    log2,
    regexp_count,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from platerun.functions.logic import first_matching_label, projection_barrier

_BASE62 = ascii_uppercase + ascii_lowercase + digits
# Alphabets of common encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}
# Candidate minimum p-values for classifying tokens of a given encoding and length as random.
P_VALUE_CUTOFFS = (0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)

_CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase + "+/-_")


def with_p_values(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s detected ``encoding`` and its randomness p-values under that encoding.

    ``p_symbols`` and ``p_classes`` are chi-squared tests of symbol and character class (digit,
    uppercase, other) frequencies. ``p_runs`` is a runs test on the classes, and ``p_serial`` tests
    the correlation of adjacent symbols. ``p_value`` combines the four using Fisher's method. All
    are null if the token is null, is a single character, or matches none of the alphabets.
    """
    # Test letter-only tokens as base62, so the absence of digits is evidence against randomness.
    encoding_conditions = {
        name: (translate("token", alphabet, "") == "")
        & (col("token").rlike("[0-9]") | lit(len(alphabet) >= len(_BASE62)))
        for name, alphabet in ALPHABETS.items()
    }
    alphabet_map = create_map(
        *[lit(text) for entry in ALPHABETS.items() for text in entry]
    )
    token_features = projection_barrier(
        alphabet=alphabet_map[col("encoding")],
        symbols=split("token", ""),
        n=when(isnotnull("encoding"), length("token").cast("double")),
    )
    tests = {
        "p_symbols": _symbol_uniformity_p_value(),
        "p_classes": _class_uniformity_p_value(),
        "p_runs": _runs_test_p_value(),
        "p_serial": _serial_correlation_p_value(),
    }
    x = col("surprise")
    return (
        tokens.select(
            "*",
            projection_barrier(
                encoding=when(
                    length("token") > 1, first_matching_label(encoding_conditions)
                )
            ),
        )
        .select("*", token_features)
        .select("*", projection_barrier(shares=array(*_class_proportions("alphabet"))))
        .select("*", projection_barrier(**tests))
        .withColumn("surprise", -sum(ln(col(name) + 1e-300) for name in tests))
        .withColumn("p_value", exp(-x) * (1 + x + x**2 / 2 + x**3 / 6))
        .select(*tokens.columns, "encoding", *tests, "p_value")
    )


def filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the rows whose ``p_value`` meets the cutoff for their ``encoding`` and ``length``.

    The tests have low power on short tokens, so non-random ones pass more often. The corpus is
    therefore stratified by encoding and length bucket (two per doubling), with one cutoff per
    stratum. Half of all random tokens have a p-value of at least 0.5, which gives an estimate of
    their count (Storey, 2002); the remaining tokens above a cutoff are false discoveries. Each
    stratum uses the lowest cutoff at which the false discovery proportion, minus its sampling
    error, is within ``false_discovery_rate``. Tokens are counted once per ``token_hash``.
    """
    stratum_keys = ["encoding", "length_class"]
    tokens = tokens.withColumn("length_class", floor(2 * log2("length")))
    counts = (
        tokens.select(*stratum_keys, "token_hash", "p_value")
        .distinct()
        .withColumn("cutoff", explode(lit(list(P_VALUE_CUTOFFS))))
        .groupBy(*stratum_keys, "cutoff")
        .agg(
            expr("count_if(p_value >= cutoff) AS passed"),
            expr("count_if(p_value >= 0.5) AS high"),
        )
    )
    estimated_random_count = expr("2 * (1 - cutoff) * (high + sqrt(passed))")
    cutoffs = (
        counts.filter(
            estimated_random_count >= (1 - false_discovery_rate) * col("passed")
        )
        .groupBy(*stratum_keys)
        .agg(F.min("cutoff").alias("cutoff"))
    )
    # Safe to broadcast: there are at most 62 length buckets per alphabet.
    random_tokens = tokens.join(broadcast(cutoffs), stratum_keys).filter(
        "p_value >= cutoff"
    )
    return random_tokens.drop("length_class", "cutoff")


def _class_proportions(column: str) -> list[Column]:
    return [
        1 - length(translate(column, chars, "")) / length(column)
        for chars in _CHARACTER_CLASSES
    ]


def _symbol_uniformity_p_value() -> Column:
    occurrences = "n - length(replace(token, symbol))"
    sum_squares = f"aggregate(split(alphabet, ''), 0D, (sum, symbol) -> sum + pow({occurrences}, 2))"
    dof = length("alphabet") - 1
    chi_squared = expr(f"length(alphabet) / n * {sum_squares} - n")
    # Wilson-Hilferty approximation: the cube root of a chi-squared variable is nearly normal.
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance))


def _class_uniformity_p_value() -> Column:
    expected = col("shares")
    chi_squared = col("n") * sum(
        zeroifnull(try_divide((observed - expected[i]) ** 2, expected[i]))
        for i, observed in enumerate(_class_proportions("token"))
    )
    two_class_p = when(
        array_contains(expected, 0.0), 2 * _normal_tail(sqrt(chi_squared))
    )
    return two_class_p.otherwise(exp(-chi_squared / 2))


def _runs_test_p_value() -> Column:
    """Test for too few character class runs, which is typical of words and identifiers.

    The test is one-sided because hand-typed keys tend to have too many runs.
    """
    n = col("n")
    transitions = regexp_count("token", lit("[0-9]+|[A-Z]+|[^0-9A-Z]+")) - 1
    p_two_same, p_three_same = (
        sum(col("shares")[i] ** power for i in range(len(_CHARACTER_CLASSES)))
        for power in (2, 3)
    )
    variance = (n - 1) * p_two_same * (1 - p_two_same) + 2 * (n - 2) * (
        p_three_same - p_two_same**2
    )
    return _normal_tail(((n - 1) * (1 - p_two_same) - transitions) / sqrt(variance))


def _serial_correlation_p_value() -> Column:
    centred = "(instr(alphabet, {}) - (length(alphabet) + 1) / 2)"
    product = f"{centred.format('symbols[i - 1]')} * {centred.format('symbols[i]')}"
    sum_products = expr(
        f"aggregate(sequence(1, int(n) - 1), 0D, (sum, i) -> sum + {product})"
    )
    variance = (length("alphabet") ** 2 - 1) / 12
    return 2 * _normal_tail(F.abs(sum_products) / variance / sqrt(col("n") - 1))


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function to within 0.0002 (Bowling et al., 2009)."""
    return transform(array(z), lambda x: 1 / (1 + exp(0.07056 * x**3 + 1.5976 * x)))[0]
