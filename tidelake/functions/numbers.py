"""Numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text_to_double(c) -> Column:
    """Text read as a number (decimal and exponent forms, outer white space allowed), else null."""
    return _col(c).try_cast("double")


def epoch_ms_long(c) -> Column:
    """Epoch milliseconds held as text, as a whole number; null when not numeric.

    Whole numbers are read exactly; fractional or exponent forms are rounded
    down to the millisecond.
    """
    c = _col(c)
    as_double = c.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(9.2e18))
    return F.coalesce(
        c.try_cast("bigint"),
        F.when(finite, F.floor(as_double)),
    )


def digits_order_key(c) -> Column:
    """Sort key that orders digit strings by numeric value.

    Stream sequence numbers can be longer than any Spark numeric type holds,
    so they are compared as (number of significant digits, digits).
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"^0+(?=\d)", "")
    return F.struct(F.length(stripped).alias("n_digits"), stripped.alias("digits"))
