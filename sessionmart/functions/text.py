"""Text expressions: JSON shape tests and masking of personal data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a complete JSON object; false for truncated JSON,
    arrays, scalars, non-JSON text such as keep-alive pings, and an object with
    anything but white space after it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))


def salted_sha256(value: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of salt followed by value; null stays null."""
    return F.sha2(F.concat(F.lit(salt), value), 256)


def strip_query_string(url: Column) -> Column:
    """The url before its first '?', or the whole url when it has none."""
    return F.substring_index(url, "?", 1)
