"""DataFrame steps on raw stream payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.functions.text import decode_payload as decode_column
from tidelake.functions.text import strip_control_chars as strip_column
from tidelake.operators.nested import col


def decode_payload(df: DataFrame, column: str = "data", alias: str | None = None, keep=()) -> DataFrame:
    """The payload bytes in ``column`` as UTF-8 text; transport columns are dropped unless listed in ``keep``.

    Bad byte sequences never fail the job.
    """
    return df.select(*[col(c) for c in keep], decode_column(col(column)).alias(alias or column))


def strip_control_chars(df: DataFrame, column: str, chars: str = "\n\t") -> DataFrame:
    """Delete every line feed and tab (or ``chars``) from text column ``column``, in place."""
    return df.select(*[strip_column(col(c)).alias(c) if c == column else col(c) for c in df.columns])
