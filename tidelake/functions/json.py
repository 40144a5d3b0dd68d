"""Parsing JSON documents held in text columns.

Spark's ``from_json`` reads a document as a stream of tokens and stops when
its schema is satisfied, so text cut off at some points (right after a field
name, say) or followed by other text can still yield fields. The lake treats
such text as unparseable: only a single complete JSON object in valid UTF-8
is parsed, anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A brace, then text in which double-quoted strings hold no raw control character
#: and nothing outside them is a single quote or a control character but white space.
STRICT_CHARACTERS = (
    r"""^\s*+\{(?:[^"'\x00-\x08\x0B\x0C\x0E-\x1F]++|"(?:[^"\\\x00-\x1F]++|\\[^\x00-\x1F])*+")*+\z"""
)


def is_json_object(text) -> Column:
    """True when ``text`` is exactly one complete JSON object (outer white space allowed) in valid UTF-8.

    Spark's variant parser is strict but stops after the first value. Put in
    an array with its own hash after it, text is one complete value only if
    the hash is then the second element. The parser refuses an object that
    repeats a name, which is allowed here, so text that does not pass is looked
    at again by ``_is_object_with_repeats``.
    """
    text = _col(text)
    own = F.xxhash64(text)
    followed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own.cast("string"), F.lit("]"))), "$[1]", "bigint")
    complete = F.when(F.ltrim(text, F.lit(" \n\t\r")).startswith("{") & (followed == own), True).otherwise(_is_object_with_repeats(text))
    return F.coalesce(F.is_valid_utf8(text) & complete, F.lit(False))


def _is_object_with_repeats(text: Column) -> Column:
    """The check of ``is_json_object`` without the variant parser, several times slower.

    Put in an array alone, and before one more element, the text gives lengths
    one and two only if it is one complete JSON value. Spark's length function
    lets single quotes and raw control characters pass, so these are looked
    for first.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return text.rlike(STRICT_CHARACTERS) & alone & followed


#: What stands before the next number of a JSON text, strings as a whole, and that number.
NEXT_NUMBER = r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)"""


def numbers_as_written(text) -> Column:
    """JSON text with every number turned into a string of its digits, so that ``1.10`` and ``1.1`` stay different.

    Spark's JSON functions write numbers anew. The string starts with U+FFFF,
    which Unicode reserves, so it equals no string of the text itself.
    """
    return F.regexp_replace(_col(text), NEXT_NUMBER, '$1"\uffff$2"')


def parse_json_object(text, schema, options: dict | None = None) -> Column:
    """``from_json`` of ``text`` when it is one complete JSON object, else null.

    Within a complete object a value of the wrong type still nulls only its
    own field.
    """
    text = _col(text)
    return F.when(is_json_object(text), F.from_json(text, schema, options or {}))
