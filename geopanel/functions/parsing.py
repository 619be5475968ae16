"""Strict parsers for string columns. Each returns null for invalid input.

Spark's built-in casts are too permissive for feed data: they accept bare years, time zone suffixes,
``NaN`` and ``1d``. The format is therefore validated with a regex before casting.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    translate,
    trim,
)

TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
NUMBER_PATTERN = r"\A *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
WHITE_SPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Use a random key so that input text cannot spoof the end of the JSON envelope.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def wall_clock(name: str) -> Column:
    """Text such as ``2023-08-01T10:00:00.000`` as a timestamp without a zone."""
    return F.expr(
        f"if({name} RLIKE r'{TIME_PATTERN}', try_cast({name} AS timestamp_ntz), NULL)"
    )


def decimal_number(name: str) -> Column:
    """Parse a decimal string as a double. Large exponents overflow, so follow with `finite_or_null`."""
    return F.expr(
        f"if({name} RLIKE r'{NUMBER_PATTERN}', try_cast({name} AS double), NULL)"
    )


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({name}) < double('infinity'), {name}, NULL)")


def whole_number(name: str) -> Column:
    """Parse an integer-valued string, such as ``007``, ``7.0`` or ``0.7e1``, as a bigint.

    A cast would round ``6.5`` to 7. The rounded value equals the input only when both have the
    same significant digits, a check that works for any number of decimal places.
    """

    def significant_digits(expr: str) -> str:
        return f"btrim(regexp_replace({expr}, '[eE].*|[^0-9]', ''), '0')"

    rounded = f"try_cast(try_cast({name} AS decimal(38, 0)) AS bigint)"
    return F.expr(f"""
        CASE WHEN NOT {name} RLIKE r'{NUMBER_PATTERN}' THEN NULL
             WHEN NOT {name} RLIKE '[.eE]' THEN try_cast({name} AS bigint)
             WHEN {significant_digits(name)} = '' THEN 0
             WHEN abs(try_cast({name} AS double)) NOT BETWEEN 1 AND 1e19 THEN NULL
             WHEN {significant_digits(name)} = {significant_digits(f"string({rounded})")} THEN {rounded}
        END""")


def collapse_whitespace(name: str) -> Column:
    """Replace each run of Unicode whitespace with a single space."""
    return regexp_replace(name, WHITE_SPACE_PATTERN, " ")


def ascii_label(name: str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    return translate(trim(name), string.ascii_lowercase, string.ascii_uppercase)


def parse_json_strict(name: str, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null unless the entire string matches that type.

    By itself, ``from_json`` ignores trailing text, accepts a single object as an array and returns
    partial results. Wrapping the input in a sentinel-terminated envelope detects all three.
    """
    return _parse_envelope(name, data_type)["value"]


def is_json(name: str) -> Column:
    """Test whether a string contains exactly one JSON value."""
    return _parse_envelope(name, "string").isNotNull()


def _parse_envelope(name: str, data_type: str) -> Column:
    """Wrap the input in a JSON envelope and return its parsed members, or null if malformed."""
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
            name,
            lit(f',"{_SENTINEL_KEY}":null}}}}'),
        ),
        f"{_SENTINEL_KEY} map<string, {data_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    members = f"parsed.{_SENTINEL_KEY}"
    is_valid = f"parsed.corrupt IS NULL AND map_keys({members}) = array('value', '{_SENTINEL_KEY}')"
    unwrap = F.expr(f"parsed -> if({is_valid}, {members}, NULL)")
    return get(call_function("transform", array(envelope), unwrap), 0)
