"""Parsing of list fields, which are exported as comma-separated text, JSON or double-encoded JSON."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    to_json,
    when,
)

from cardloom.functions.sql_text import sql_literal

# Prefix and suffix of a double-encoded JSON list.
ESCAPED_PREFIX = '"[\\"'
ESCAPED_SUFFIX = '\\"]"'

# Match a JSON array of strings, optionally wrapped in one pair of quotes. Spark's JSON parser also
# accepts numbers, single quotes and trailing text, which must be treated as comma-separated text.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _WHITESPACE_PATTERN
)
_JSON_ARRAY_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_JSON_STRING_PATTERN}(?:,{_WHITESPACE_PATTERN}{_JSON_STRING_PATTERN})*+)?+\]{_WHITESPACE_PATTERN}"
_JSON_LIST_PATTERN = rf'\A("?+)({_JSON_ARRAY_PATTERN})\1\z'


def unescape_list_literal(value: Column) -> Column:
    """Remove all backslashes from a double-encoded list, keeping its outer quotes."""
    is_escaped = value.startswith(ESCAPED_PREFIX) & value.endswith(ESCAPED_SUFFIX)
    return when(is_escaped, replace(value, lit("\\"))).otherwise(value)


def split_list(value: Column, sep: str = ",") -> Column:
    """Split on ``sep`` without trimming or dropping empty items. An empty string returns null."""
    return split(nullif(value, lit("")), re.escape(sep))


def parse_list(value: Column, sep: str = ",") -> Column:
    """Parse a list field in any supported format into an array of strings."""
    unescaped = unescape_list_literal(value)
    json_text = nullif(regexp_extract(unescaped, _JSON_LIST_PATTERN, 2), lit(""))
    return coalesce(F.from_json(json_text, "array<string>"), split_list(unescaped, sep))


def _unescape_sql(value: str) -> str:
    prefix, suffix, backslash = map(sql_literal, (ESCAPED_PREFIX, ESCAPED_SUFFIX, "\\"))
    is_escaped = f"startswith({value}, {prefix}) AND endswith({value}, {suffix})"
    return f"if({is_escaped}, replace({value}, {backslash}), {value})"


def parse_list_sql(value: str) -> str:
    """Return the SQL equivalent of ``parse_list`` for a SQL expression."""
    unescaped = _unescape_sql(value)
    pattern = sql_literal(_JSON_LIST_PATTERN)
    from_json = f"from_json(nullif(regexp_extract({unescaped}, {pattern}, 2), ''), 'array<string>')"
    return f"coalesce({from_json}, split(nullif({unescaped}, ''), ','))"


def is_broken_list(value: Column) -> Column:
    """Check whether the value starts like a JSON list but is malformed."""
    has_list_prefix = value.startswith("[") | value.startswith('"[')
    return has_list_prefix & ~unescape_list_literal(value).rlike(_JSON_LIST_PATTERN)


def is_malformed_list_sql(value: str) -> str:
    """Return the SQL equivalent of ``is_broken_list`` for a SQL expression."""
    prefix_pattern = sql_literal(r'\A"?\[')
    list_pattern = sql_literal(_JSON_LIST_PATTERN)
    return f"{value} RLIKE {prefix_pattern} AND {_unescape_sql(value)} NOT RLIKE {list_pattern}"


def list_to_text(items: Column) -> Column:
    """Serialize an array as compact JSON for databases without an array type, preserving nulls."""
    return to_json(items)
