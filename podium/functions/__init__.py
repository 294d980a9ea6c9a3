"""Column expressions shared by the operators and loaders."""

from podium.functions.arithmetic import truncated_div
from podium.functions.sample_keys import sample_key
from podium.functions.text import attribute_value, has_attribute, is_blank, parse_long

__all__ = [
    "attribute_value",
    "has_attribute",
    "is_blank",
    "parse_long",
    "sample_key",
    "truncated_div",
]
