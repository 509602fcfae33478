"""Array values as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pg_array_literal(c: Column) -> Column:
    """The PostgreSQL text form of a string array, e.g. {<br/>,"<p>a b</p>"}.

    An element is double-quoted when it is empty, spells NULL in any case, or
    holds white space, a brace, comma, quote or backslash; quotes and
    backslashes inside are escaped with a backslash. A null element is a
    bare NULL and an empty array is {}."""

    def element(x: Column) -> Column:
        needs_quotes = (x == F.lit("")) | (F.upper(x) == F.lit("NULL")) | x.rlike(r'[\s{}",\\]')
        escaped = F.regexp_replace(x, r'(["\\])', r"\\$1")
        return (
            F.when(x.isNull(), F.lit("NULL"))
            .when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"')))
            .otherwise(x)
        )

    return F.when(c.isNotNull(), F.concat(F.lit("{"), F.array_join(F.transform(c, element), ","), F.lit("}")))
