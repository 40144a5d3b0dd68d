"""Text decoding and ``key(value)`` field extraction."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(c) -> Column:
    """Bytes as UTF-8 text.

    A plain cast never fails: bad byte sequences are kept as they are and
    show up as replacement characters, where ``decode`` would raise.
    """
    return _col(c).cast("string")


def strip_control_chars(c, chars: str = "\n\t") -> Column:
    """Delete every occurrence of the given characters (line feed and tab by default).

    One byte-level ``replace`` per character: several times faster than
    ``translate``, which looks every character of the text up in a map.
    """
    out = _col(c)
    for ch in dict.fromkeys(chars):
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def extract_log_field(line, key: str) -> Column:
    r"""Value of ``key(...)`` in a firewall log line.

    The value runs from the first occurrence of ``key(`` anywhere in the line
    (keys are not anchored, so ``time(`` also matches inside
    ``request_time(``) to the next ``)``. A missing key, a missing closing
    parenthesis or a value holding a carriage return gives ''. A null line
    gives null.

    The value and its closing parenthesis are optional in the pattern, so it
    always matches at the first ``key(`` and never goes on to a later one.
    Each field refers to the line once, so a filter that Spark pushes below
    the extraction repeats no work, and is one search, since every regular
    expression decodes its text anew.
    """
    return F.regexp_extract(_col(line), re.escape(key) + r"\((?:([^)\r]*+)\))?", 1)
