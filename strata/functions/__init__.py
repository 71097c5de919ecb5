"""Column expressions: text comparison keys, code decoding, date and amount repair."""

from strata.functions.text import (
    decode, decode_country, first_known, leading_space_visible, norm, remove_chars,
    smallest_spelling, split_key, strip_prefix, trim_spaces, untrimmed,
)
from strata.functions.dates import int_to_date, null_if_after
from strata.functions.amounts import repair_amount, repair_price

__all__ = [
    "decode", "decode_country", "first_known", "leading_space_visible", "norm", "remove_chars",
    "smallest_spelling", "split_key", "strip_prefix", "trim_spaces", "untrimmed",
    "int_to_date", "null_if_after", "repair_amount", "repair_price",
]
