"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    md5,
    regexp_extract_all,
    rtrim,
    struct,
    substring,
    to_json,
)

ZIP_LENGTH = 5


def zip5(zip_code: Column | str) -> Column:
    """Truncate a ZIP code to five characters, dropping any ZIP+4 suffix."""
    return substring(zip_code, 1, ZIP_LENGTH)


def text_length(text: Column | str) -> Column:
    """Return the character count, excluding the trailing spaces that pad fixed-width fields."""
    return length(rtrim(text))


def tokens(text: Column | str) -> Column:
    """Split text into tokens on Unicode whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"(?U)\S+"), 0)


def row_key(*columns: Column | str) -> Column:
    """Hash the columns into a deterministic key that is stable when a row is recomputed."""
    return md5(to_json(struct(*columns)))
