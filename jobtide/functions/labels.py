"""Arrays of fixed labels, such as reject reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fired_labels(checks: list[tuple[str, Column]]) -> Column:
    """The labels whose check fires (is non-null), in ascending order. Each
    check is (label, column that is the label or null). The labels are fixed,
    so they are ordered here once, and concat_ws drops the checks that did
    not fire: no lambda function is involved, so the expression stays in
    generated code. Labels must not contain a comma."""
    ordered = [check for _, check in sorted(checks, key=lambda c: c[0])]
    joined = F.concat_ws(",", *ordered)
    return F.when(joined == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(joined, ","))
