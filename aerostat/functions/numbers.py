"""Parsing delivered text into numbers.

The delivered files carry numbers as text with rare damage (``1O``, ``-``,
``?``, ``NA `` with a space).  A value counts as a number only when it is an
optional minus sign followed by ASCII digits and fits in 32 bits; anything else
is missing.  ``try_cast`` alone is too lenient (it trims blanks and accepts a
plus sign), so the text is matched first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer, anchored at both ends of the text.
SIGNED_INT_PATTERN = r"^-?[0-9]+\z"
# Digits only, as used for manufacture years.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def is_int_text(c: Column | str) -> Column:
    """True when the text is an optional '-' plus digits within 32-bit range.

    The range is checked on a BIGINT reading rather than an INT cast on
    purpose: the typed projection aliases ``try_cast(x AS INT)``, and a
    filter holding the same expression makes the optimizer's constraint
    inference grow with every aliased field.  Text too long for BIGINT is
    out of range as well.
    """
    c = _col(c)
    in_range = F.coalesce(c.try_cast("bigint").between(INT_MIN, INT_MAX), F.lit(False))
    return c.rlike(SIGNED_INT_PATTERN) & in_range


def parse_int(c: Column | str) -> Column:
    """The text as INT when it is a signed decimal integer in range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT_PATTERN), c.try_cast("int"))


def parse_digits(c: Column | str) -> Column:
    """The text as INT when it is digits only (no sign), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def is_numeric_or_missing(c: Column | str, missing: str = "NA") -> Column:
    """True for the missing marker or a parsable integer; NULL stays NULL."""
    c = _col(c)
    return (c == F.lit(missing)) | is_int_text(c)
