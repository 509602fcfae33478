"""UUID text: validation, canonical form and name-based ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "[0-9a-fA-F]"
_HYPHENATED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
_PLAIN = f"{_HEX}{{32}}"
# 32 hex digits, hyphenated 8-4-4-4-12 or not, optionally inside braces.
UUID_PATTERN = rf"^(\{{({_HYPHENATED}|{_PLAIN})\}}|{_HYPHENATED}|{_PLAIN})\z"


def _hyphenate(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def canonical_uuid(c: Column) -> Column:
    """Lower-case hyphenated UUID text, or null when c is not a UUID."""
    digits = F.lower(F.regexp_replace(c, r"[{}\-]", ""))
    return F.when(c.rlike(UUID_PATTERN), _hyphenate(digits))


def uuid_from_parts(*parts: Column) -> Column:
    """A name-based UUID (version 5 layout) from the given values: equal for
    equal inputs, distinct for distinct ones with overwhelming probability.
    Nulls are encoded distinctly from any text."""
    encoded = [F.coalesce(F.concat(F.lit("v"), p.cast("string")), F.lit("n")) for p in parts]
    digest = F.sha2(F.concat_ws("\u0001", *encoded), 256)
    # Version nibble 5; variant bits 10xx on the first nibble of group four.
    nibble = F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
    variant_hex = F.lower(F.conv((F.lit(8) + F.pmod(nibble, F.lit(4))).cast("string"), 10, 16))
    hex32 = F.concat(
        F.substring(digest, 1, 12),
        F.lit("5"),
        F.substring(digest, 14, 3),
        variant_hex,
        F.substring(digest, 18, 15),
    )
    return _hyphenate(hex32)
