"""Text predicates: the name search pattern and word splitting.

Name search follows the standard SQL ``LIKE '%term%'`` rules for a plain (non-escaped) pattern:
``%`` is any run and ``_`` any one character, there is no escape character,
and only the ASCII letters A-Z fold case. Spark's ``like`` treats backslash as
an escape, so backslashes in the term are doubled; ``ilike`` would also fold
non-ASCII letters, so both sides are lower-cased with ``translate`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def name_pattern(term: Column | str) -> Column:
    """The ``%term%`` pattern for ``like``, with the term's backslashes made literal."""
    t = F.lit(term) if isinstance(term, str) else term
    escaped = F.regexp_replace(ascii_lower(t), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def name_matches(name: Column | str, term: Column | str) -> Column:
    """True when ``name`` contains ``term`` as a search pattern; null names never match."""
    return F.coalesce(F.like(ascii_lower(name), name_pattern(term)), F.lit(False))


# A word is a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(c: Column | str) -> Column:
    """Lower-cased words of a text as an array, repeats kept, in order.

    Words are found in the text as written and lower-cased afterwards, so a
    letter whose lower case is not a single letter never splits a word.
    """
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def is_blank(c: Column | str) -> Column:
    """True for null, empty text and text of white space only (Unicode spaces included)."""
    return _col(c).isNull() | _col(c).rlike(r"^[\s\p{Z}]*$")
