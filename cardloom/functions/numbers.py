"""Expressions for numbers stored as strings. None fails on invalid input, even in ANSI mode.

A string is *numeric* if it consists of an optional sign, ASCII digits and an optional decimal point
followed by zero or more digits. Whitespace and exponents are not allowed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_substr,
    translate,
    when,
)
from pyspark.sql.types import DataType

from cardloom.functions.sql_text import sql_literal

_NUMERIC_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]*+)?\z"
_INTEGER_PART_PATTERN = r"\A[+-]?[0-9]++(?=(?:\.[0-9]*+)?\z)"
_NONZERO_FRACTION_PATTERN = r"\.0*+[1-9]"


def is_numeric(value: Column) -> Column:
    """Check whether the string is numeric. Returns false for null."""
    return value.isNotNull() & value.rlike(_NUMERIC_PATTERN)


def lenient_integer(value: Column, dtype: DataType | str = "bigint") -> Column:
    """Cast a string to an integer, truncating toward zero; null if non-numeric or out of range."""
    return regexp_substr(value, lit(_INTEGER_PART_PATTERN)).try_cast(dtype)


def lenient_integer_sql(value: str, dtype: str = "bigint") -> str:
    """Return the SQL equivalent of ``lenient_integer`` for a SQL expression."""
    return f"try_cast(regexp_substr({value}, {sql_literal(_INTEGER_PART_PATTERN)}) AS {dtype})"


def plain_int(value: Column) -> Column:
    """Parse one to nine ASCII digits, such as a rank or page number; otherwise return null."""
    return when(value.rlike(r"\A[0-9]{1,9}\z"), value.try_cast("int"))


def floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide an integer column, avoiding the precision loss of ``/``."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def numeric_sort_key(value: Column) -> Column:
    """Build a string key that sorts in exact numeric order at any length; null if not numeric.

    The key is the number of integer digits followed by the significant digits. Negative values use
    the nines' complement plus a high-sorting terminator, which reverses their order.
    """
    integer_part = regexp_extract(value, r"\A[+-]?0*+([0-9]*+)", 1)
    fraction = regexp_extract(value, r"\.([0-9]*[1-9])", 1)
    magnitude = concat(
        lpad(length(integer_part).cast("string"), 10, "0"), integer_part, fraction
    )
    complement = concat(
        lit("-"), translate(magnitude, "0123456789", "9876543210"), lit("~")
    )
    is_negative = value.rlike(r"\A-[0.]*+[1-9]")
    return when(is_numeric(value), when(is_negative, complement).otherwise(magnitude))


def numeric_at_most(value: Column, limit: int) -> Column:
    """Check that the string is numeric and its exact value is at most ``limit``; false for null."""
    as_double = value.try_cast("double")
    exact_check = numeric_sort_key(value) <= numeric_sort_key(lit(str(limit)))
    # The exact comparison is only needed when the value's nearest double equals the limit.
    return is_numeric(value) & (
        (as_double < limit) | ((as_double == limit) & exact_check)
    )


def numeric_at_most_sql(value: str, limit: int) -> str:
    """Return the SQL equivalent of ``numeric_at_most``, except that null input yields null."""
    as_double = f"try_cast({value} AS double)"
    integer_part = lenient_integer_sql(value, "decimal(37, 0)")
    ceiling = f"{integer_part} + if({value} RLIKE {sql_literal(r'\A\+?[0-9]++' + _NONZERO_FRACTION_PATTERN)}, 1, 0)"
    return (
        f"{value} RLIKE {sql_literal(_NUMERIC_PATTERN)} "
        f"AND ({as_double} < {limit:d} OR {as_double} = {limit:d} AND {ceiling} <= {limit:d})"
    )


def integer_loss_reason_sql(value: str) -> str:
    """Build SQL that reports why a string cannot be cast losslessly to a 32-bit integer.

    The reason is ``junk``, ``beyond_64``, ``beyond_32`` or ``fraction``, or null if none applies.
    """
    return (
        f"CASE WHEN {value} IS NULL THEN NULL "
        f"WHEN {value} NOT RLIKE {sql_literal(_NUMERIC_PATTERN)} THEN 'junk' "
        f"WHEN {lenient_integer_sql(value)} IS NULL THEN 'beyond_64' "
        f"WHEN {lenient_integer_sql(value, 'int')} IS NULL THEN 'beyond_32' "
        f"WHEN {value} RLIKE {sql_literal(_NONZERO_FRACTION_PATTERN)} THEN 'fraction' END"
    )
