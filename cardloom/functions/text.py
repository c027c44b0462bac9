"""Column expressions for normalizing, validating and tokenizing text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    replace,
)
from pyspark.sql.types import StringType

REPLACEMENT_CHARACTER = "\ufffd"


def flatten_newlines(value: Column) -> Column:
    """Replace each LF with a space. CRs and nulls are preserved, and repeats are not collapsed."""
    return replace(value, lit("\n"), lit(" "))


def stringify_nulls(value: Column, token: str = "None") -> Column:
    """Cast the value to a string, replacing null with ``token``."""
    return coalesce(value.cast("string"), lit(token))


def utf8_check(value: Column) -> Column:
    """Check whether the value contains U+FFFD or invalid UTF-8 that would decode to it."""
    return make_valid_utf8(value).contains(REPLACEMENT_CHARACTER)


def any_invalid_utf8(column_names: tuple[str, ...]) -> Column:
    """Check whether ``utf8_check`` flags any of the given columns. Never returns null."""
    return utf8_check(concat_ws(" ", *column_names))


def contains_ignoring_case(value: Column, term: Column) -> Column:
    """Check for a case-insensitive substring match. ``%`` and ``_`` are not wildcards."""
    return lower(value).contains(lower(term))


def _normalize_nfd(values: pd.Series) -> pd.Series:
    return values.astype("string").str.normalize("NFD")


def fold_accents(value: Column) -> Column:
    """Lowercase the text and strip nonspacing marks: é becomes e, while ø, æ and ß are unchanged.

    Spark has no built-in Unicode normalization, so that step uses a pandas UDF.
    """
    decomposed = pandas_udf(_normalize_nfd, StringType())(lower(value))
    return regexp_replace(decomposed, r"\p{Mn}+", "")


def words(value: Column, digits: bool = False) -> Column:
    """Tokenize text into lowercase sequences of letters, including digits if ``digits`` is set."""
    pattern = r"[\p{L}\p{Nd}]+" if digits else r"\p{L}+"
    return regexp_extract_all(lower(value), lit(pattern), 0)
