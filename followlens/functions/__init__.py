"""Column expressions: text trimming and splitting, strict integer parsing,
canonical pairs and line rendering."""

from .format import format_record, render
from .pairs import canonical_pair
from .parse import parse_int, parse_long
from .text import (
    first_two_tokens_label,
    space_tokens,
    split_drop_trailing,
    strip_one_cr,
    trim_control,
)

__all__ = [
    "canonical_pair",
    "first_two_tokens_label",
    "format_record",
    "parse_int",
    "parse_long",
    "render",
    "space_tokens",
    "split_drop_trailing",
    "strip_one_cr",
    "trim_control",
]
