"""Column-level helpers: exact rounding, NaN policy and number rendering."""

from tickmart.functions.numeric import (
    nan_to_null,
    round_half_away,
    round_half_even_scaled,
    safe_div,
    to_bigint_half_even,
)
from tickmart.functions.text import fixed_text, grouped_fixed_text, grouped_int_text, rounded_text

__all__ = [
    "fixed_text",
    "grouped_fixed_text",
    "grouped_int_text",
    "nan_to_null",
    "round_half_away",
    "round_half_even_scaled",
    "rounded_text",
    "safe_div",
    "to_bigint_half_even",
]
