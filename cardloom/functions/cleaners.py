"""Column cleaners implemented as Python UDFs."""

import re
import unicodedata
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]+")


def scalar_udf(
    cleaner: Callable[[Any], Any], return_type: DataType | str = "string"
) -> Callable[[Column], Column]:
    """Wrap a one-argument function in an Arrow-optimized UDF. Nulls are passed to it as None."""
    return udf(lambda value: cleaner(value), return_type, useArrow=True)


def tidy_text(value: str | None) -> str | None:
    """Normalize to NFC, collapse and trim whitespace, and return None if the result is empty."""
    if value is None:
        return None
    return (
        _WHITESPACE_PATTERN.sub(" ", unicodedata.normalize("NFC", value)).strip(" ")
        or None
    )
