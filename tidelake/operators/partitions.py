"""Day partition keys on DataFrames and the rule that keeps undated rows out of publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.dates import date_text_day_keys, epoch_ms_day_keys
from tidelake.layouts import DAY_KEYS


def _without_keys(df: DataFrame) -> list[str]:
    return [f"`{c}`" for c in df.columns if c not in DAY_KEYS]


def partition_by_epoch_ms(df: DataFrame, col: str = "creationTimestamp") -> DataFrame:
    """Add year, month, day: the UTC date of epoch milliseconds held as text in ``col``."""
    return df.select(*_without_keys(df), *epoch_ms_day_keys(col))


def partition_by_time_text(df: DataFrame, col: str = "time") -> DataFrame:
    """Add year, month, day: the date as written at the start of the time text in ``col``."""
    return df.select(*_without_keys(df), *date_text_day_keys(col))


def exclude_undated(df: DataFrame) -> DataFrame:
    """Rows with a day key; undated rows stay in the raw zone only."""
    return df.where(F.col("year").isNotNull())
