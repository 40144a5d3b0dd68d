"""Column expressions used by the lake transforms.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so it runs inside whole-stage code generation on both batch and
streaming plans, and never raises on malformed input.
"""

from tidelake.functions.dates import (
    date_text_day_keys,
    day_keys_from_date,
    epoch_ms_date,
    epoch_ms_day_keys,
    leading_date,
)
from tidelake.functions.numbers import digits_order_key, epoch_ms_long, numeric_text_to_double
from tidelake.functions.text import decode_payload, extract_log_field, strip_control_chars

__all__ = [
    "date_text_day_keys",
    "day_keys_from_date",
    "decode_payload",
    "digits_order_key",
    "epoch_ms_date",
    "epoch_ms_day_keys",
    "epoch_ms_long",
    "extract_log_field",
    "leading_date",
    "numeric_text_to_double",
    "strip_control_chars",
]
