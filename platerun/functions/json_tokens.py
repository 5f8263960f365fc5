"""Schemaless JSON object parsing that preserves value types.

``from_json`` can return every field as a string, but that loses whether ``3450.0`` or ``[1]`` was
quoted, which validation needs to know. To preserve this, a space is inserted after every unescaped
quote before parsing. After a closing quote it is ignored as whitespace; after an opening quote it
becomes a prefix of the string. A single parse then yields *tokens* encoding both type and value:

=====================  ==========================
JSON value             token
=====================  ==========================
``"12"``, any string   a space, then the text
``12``, ``true``       ``12``, ``true``
``[1]``, ``{}``        text starting ``[``, ``{``
``null``               null
=====================  ==========================

Field names are strings, so they are encoded as tokens too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substr,
    when,
)

STRING_PREFIX = " "
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_QUOTED_INTEGER_PATTERN = rf"\A{STRING_PREFIX}-?(?:0|[1-9][0-9]*+)"
_FRACTION_EXPONENT_PATTERN = r"(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# The parser emits these tokens for unquoted numbers that overflow a double.
_OVERFLOW_TOKENS = ('"Infinity"', '"-Infinity"')
# The parser normalises an unquoted -0 and rejects numbers longer than 1,000 digits.
_LONG_NUMBER_MIN_LENGTH = 500
_UNSAFE_NUMBER_PATTERN = (
    rf"(?:-0|(?=[-+.0-9eE]{{{_LONG_NUMBER_MIN_LENGTH}}})-?(?:0|[1-9][0-9]*+){_FRACTION_EXPONENT_PATTERN})"
    r"(?=\s*+[,}\]])"
)
_UP_TO_UNSAFE_NUMBER_PATTERN = rf'\G((?:{STRING_PATTERN}|[^-+.\w"]++|(?!{_UNSAFE_NUMBER_PATTERN})[-+.\w]++)*+)({_UNSAFE_NUMBER_PATTERN})'


def parse_object(json_text: Column) -> Column:
    """Parse the strict JSON object at the start of ``json_text``; null if invalid.

    The result maps top-level name tokens to value tokens, preserving field order and duplicate
    keys. Read it with ``map_keys`` and ``map_values``.
    """
    prefixed = replace(json_text, lit('"'), lit('"' + STRING_PREFIX))
    escapes_restored = replace(prefixed, lit('\\"' + STRING_PREFIX), lit('\\"'))
    # Quote unsafe numbers without the string prefix so they parse verbatim as numeric tokens.
    numbers_quoted = regexp_replace(
        escapes_restored, _UP_TO_UNSAFE_NUMBER_PATTERN, '$1"$2"'
    )
    may_have_unsafe_number = (
        octet_length(json_text) > _LONG_NUMBER_MIN_LENGTH
    ) | json_text.rlike(r"-0[\s,}]")
    preprocessed = (
        when(may_have_unsafe_number, numbers_quoted)
        .when(json_text.contains('\\"'), escapes_restored)
        .otherwise(prefixed)
    )
    return from_json(preprocessed, "map<string,string>", STRICT_JSON_OPTIONS)


def string_token(text: str) -> str:
    """Return the token for the JSON string ``text``."""
    return STRING_PREFIX + text


def is_string(token: Column) -> Column:
    return token.startswith(STRING_PREFIX)


def is_nested(token: Column) -> Column:
    """Return whether the value is an object or an array."""
    return token.startswith("{") | token.startswith("[")


def is_blank(token: Column) -> Column:
    """Return whether the value is missing, null or an empty string."""
    return token.isNull() | (token == STRING_PREFIX)


def to_text(token: Column) -> Column:
    """Strip the prefix from a string token, leaving other tokens unchanged."""
    return when(is_string(token), substr(token, lit(2))).otherwise(token)


def to_number(token: Column, *, quoted_fractions: bool = True) -> Column:
    """Cast a quoted or unquoted JSON number to double; null for any other value."""
    pattern = (
        _QUOTED_INTEGER_PATTERN
        + (_FRACTION_EXPONENT_PATTERN if quoted_fractions else "")
        + r"\z"
    )
    number = token.try_cast("double")
    return (
        when(is_string(token), when(token.rlike(pattern), number))
        .when(token.isin(*_OVERFLOW_TOKENS), btrim(token, lit('"')).cast("double"))
        .otherwise(number)
    )
