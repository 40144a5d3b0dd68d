"""Day partition keys.

The two lake tables define a day differently: the change history uses the
item's creation time as epoch milliseconds (a UTC instant), the request log
uses the date as written in its ISO-style time text, ignoring clock and
offset. Both give ``year`` (int) and two-digit ``month`` and ``day`` strings,
and null keys for anything they cannot read, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.functions.numbers import numeric_text_to_double

MS_PER_DAY = 86_400_000
# Unix day numbers of 0001-01-01 and 9999-12-31, the range of a Spark date.
FIRST_UNIX_DAY = -719_162
LAST_UNIX_DAY = 2_932_896
# yyyy, yyyy-m or yyyy-m-d, optionally followed by T or a space and anything.
DATE_TEXT_PATTERN = r"^\d{4}(-\d{1,2}(-\d{1,2}([T ].*)?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_keys_from_date(d: Column) -> list[Column]:
    """year (int), month and day (two-digit strings) of a date column."""
    return [
        F.year(d).alias("year"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("day"),
    ]


def epoch_ms_date(c) -> Column:
    """UTC calendar date of epoch milliseconds held as text.

    The date is computed arithmetically from the day number, so it does not
    depend on the session time zone. Non-numeric text, NaN, infinities and
    instants outside years 1 to 9999 give null.
    """
    ms = numeric_text_to_double(c)
    unix_day = F.floor(ms / F.lit(float(MS_PER_DAY)))
    in_range = (~F.isnan(ms)) & (unix_day >= FIRST_UNIX_DAY) & (unix_day <= LAST_UNIX_DAY)
    return F.when(in_range, F.date_from_unix_date(unix_day.cast("int")))


def epoch_ms_day_keys(c) -> list[Column]:
    return day_keys_from_date(epoch_ms_date(c))


def leading_date(c) -> Column:
    """Calendar date written at the start of a time text, else null.

    Accepts yyyy, yyyy-m and yyyy-m-d (missing parts are the first), alone
    or followed by ``T`` or a space and anything; outer white space is
    ignored. Impossible dates give null.
    """
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(text.rlike("(?s)" + DATE_TEXT_PATTERN), text.try_cast("date"))


def date_text_day_keys(c) -> list[Column]:
    return day_keys_from_date(leading_date(c))
