"""Text-to-number casts that accept only well-formed input.

A plain cast is too lenient for loading (it takes "NaN" as a double and
" 12 " as an int), so each cast checks the shape first and uses try_cast
for the range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces, optional sign, digits, optional fraction.
DECIMAL_TEXT_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def decimal_text_to_double(c: Column) -> Column:
    """Optional spaces, optional sign, digits and an optional fraction, as
    a double; anything else (NaN, '1,25', '') is null."""
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), F.trim(c).try_cast("double"))


def integer_text(c: Column, type_name: str) -> Column:
    """Optional sign and digits, within the range of type_name (int, smallint)."""
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast(type_name))


def long_to_int(c: Column) -> Column:
    """A long within the 32-bit range as an int; null outside it."""
    return F.when(c.between(-(2**31), 2**31 - 1), c.cast("int"))
