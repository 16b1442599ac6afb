"""Canonical UUID spelling as Column expressions.

Ids arrive upper-case, braced, as ``urn:uuid:`` names, as 32 bare hex digits or
padded with spaces. The canonical form is trimmed, lower-cased, stripped of
braces and of a leading ``urn:uuid:``, and hyphenated 8-4-4-4-12; an id is valid
when that form is 8-4-4-4-12 hex. Everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_BARE_HEX = r"^([0-9a-f]{8})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{12})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_id(c: Column | str) -> Column:
    """Canonical spelling of an id; null stays null, invalid text is only normalised."""
    t = F.lower(F.trim(_col(c)))
    t = F.regexp_replace(t, r"^urn:uuid:", "")
    t = F.regexp_replace(t, r"^\{|\}\z", "")
    return F.regexp_replace(t, _BARE_HEX, "$1-$2-$3-$4-$5")


def is_valid_id(c: Column | str) -> Column:
    """True when the id is well formed in an accepted spelling; false for null."""
    return F.coalesce(canonical_id(c).rlike(UUID_PATTERN), F.lit(False))


def valid_canonical_id(c: Column | str) -> Column:
    """The canonical id when valid, else null; used as a join key."""
    return F.nullif(F.regexp_extract(canonical_id(c), UUID_PATTERN, 0), F.lit(""))
