"""Column expressions shared by the operators."""

from encore.functions.durations import parse_duration, duration_seconds
from encore.functions.money import cents, coverage_days, coverage_end, floor_div
from encore.functions.keys import key_text, null_safe_semi_or_anti

__all__ = [
    "parse_duration", "duration_seconds", "cents", "coverage_days", "coverage_end", "floor_div",
    "null_safe_semi_or_anti", "key_text",
]
