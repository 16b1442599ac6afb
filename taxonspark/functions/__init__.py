"""Column expressions shared by the operators."""

from taxonspark.functions.care import care_advice
from taxonspark.functions.ids import canonical_id, is_valid_id, valid_canonical_id
from taxonspark.functions.text import ascii_lower, name_matches, words

__all__ = [
    "ascii_lower",
    "canonical_id",
    "care_advice",
    "is_valid_id",
    "name_matches",
    "valid_canonical_id",
    "words",
]
