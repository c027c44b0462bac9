"""Expressions that parse delimited text stored in a column into records and fields.

Spark's CSV reader applies one header to all files, rewrites line breaks inside quotes and does not
expose a record's field count. These expressions avoid those limitations and run in the JVM. The
regexes use possessive quantifiers, so matching takes linear time and constant stack space for any
input length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    transform,
    when,
)

# An escaped (doubled) quote is matched as the end of one quoted segment and the start of the next.
_QUOTED_PATTERN = r'(?:"[^"]*")++'
# Optional byte-order mark (BOM) and empty lines before the first record.
_PREAMBLE_PATTERN = r"\A\uFEFF?+(?:\r?\n)*+"


def _record_pattern(sep: str) -> str:
    # Quotes only open at the start of a field, so a stray quote cannot consume subsequent lines.
    body = rf'(?:{_QUOTED_PATTERN})?+(?:[^"\r\n]+|(?<={re.escape(sep)}){_QUOTED_PATTERN}|"|\r(?!\n))*+'
    return rf"(?:\A﻿)?+(?!\r?\n|\z)({body})"


def _closed_fields_pattern(sep: str) -> str:
    """Build a regex that matches the fields of a record with no unclosed quotes."""
    field_pattern = rf'(?:{_QUOTED_PATTERN})?+(?!")[^{re.escape(sep)}\n]*+'
    return rf"{field_pattern}(?:{re.escape(sep)}{field_pattern})*+"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def split_records(text: Column, sep: str = ",") -> Column:
    """Split text into CSV records, dropping the BOM, line terminators and empty lines."""
    return regexp_extract_all(text, lit(_record_pattern(sep)), 1)


def first_record(text: Column, sep: str = ",") -> Column:
    """Return the first record that ``split_records`` would produce, or null if there is none."""
    return nullif(regexp_extract(text, _record_pattern(sep), 1), lit(""))


def has_record(text: Column) -> Column:
    """Check whether the text contains anything other than a BOM and empty lines."""
    return ~text.rlike(rf"{_PREAMBLE_PATTERN}\z")


def has_unclosed_quote(text: Column, sep: str = ",") -> Column:
    """Check whether the text ends inside a quoted field. It must start at a record boundary."""
    fields_pattern = _closed_fields_pattern(sep)
    return ~text.rlike(rf"\A﻿?+{fields_pattern}(?:\n{fields_pattern})*+\z")


def record_length(text: Column, sep: str = ",") -> Column:
    """Count the characters up to and including the line feed that terminates the first record.

    Returns null if the first record is unterminated.
    """
    return length(
        regexp_substr(text, lit(rf"{_PREAMBLE_PATTERN}{_closed_fields_pattern(sep)}\n"))
    )


def split_raw_fields(record: Column, sep: str = ",") -> Column:
    """Split a record into raw fields, preserving quotes."""
    escaped_sep = re.escape(sep)
    pattern = rf"({_QUOTED_PATTERN}[^{escaped_sep}]*|[^{escaped_sep}]*){escaped_sep}"
    return regexp_extract_all(concat(record, lit(sep)), lit(pattern), 1)


def split_fields(record: Column, sep: str = ",", null_marker: str = "") -> Column:
    """Split a record into unquoted fields, converting those equal to ``null_marker`` to null."""
    return transform(
        split_raw_fields(record, sep), lambda field: _parse_field(field, null_marker)
    )


def _parse_field(field: Column, null_marker: str) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    unquoted = when(field.endswith('"'), unescaped).otherwise(field)
    quoted_value = when(field != f'"{null_marker}"', unquoted)
    return when(field.startswith('"'), quoted_value).when(field != null_marker, field)
