"""Restore column types of rows fetched as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def coerce_types(text_rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast each text column to its type in ``schema``; text that does not parse becomes null.

    ``try_cast`` never fails the job, even with ANSI mode on.
    """
    return text_rows.select(
        *[
            F.col(field.name) if isinstance(field.dataType, T.StringType) else F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema.fields
        ]
    )
