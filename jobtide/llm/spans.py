"""Where patterns match in a text, as Spark columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values that are summed up at a time; the sums of these groups come next.
GROUP = 256


def let(given: Column, use: Callable[[Column], Column]) -> Column:
    """use(given), with given computed once."""
    return F.transform(F.array(given), use)[0]


def _short_sums(values: Column) -> Column:
    # Appending copies the array, so this is for short ones.
    add = lambda sums, x: F.array_append(sums, F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + x)
    return F.aggregate(values, F.array().cast("array<int>"), add)


def running_sums(values: Column) -> Column:
    """The sum of an int array up to and with each value, however long it is."""

    def joined(groups: Column) -> Column:
        totals = _short_sums(F.transform(groups, lambda g: F.get(g, F.size(g) - 1)))
        return let(totals, lambda t: F.flatten(F.transform(groups, lambda g, i: F.transform(g, lambda x: x + F.coalesce(F.get(t, i - 1), F.lit(0))))))

    begins = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(GROUP))
    return let(F.transform(begins, lambda b: _short_sums(F.slice(values, b, F.lit(GROUP)))), joined)


def matches(text: Column, pattern: str, group: int = 0, context: int | None = 40) -> Column:
    """The matches of a pattern, as an array of at and end (in characters, end
    exclusive), value, part (a group of the pattern), and before and after: the
    text around it up to the next match, context characters at most."""
    found = F.struct(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.lit(None).cast("array<string>")).alias("parts"),
    )

    def spans(m: Column) -> Column:
        sizes = F.transform(m["all"], lambda value, i: F.char_length(F.get(m["between"], i)) + F.char_length(value))
        near = lambda t, side: t if context is None else side(t, F.lit(context))

        def span(value: Column, i: Column, ends: Column) -> Column:
            return F.struct(
                (F.get(ends, i) - F.char_length(value)).alias("at"),
                F.get(ends, i).alias("end"),
                value.alias("value"),
                (F.get(m["parts"], i) if group else value).alias("part"),
                near(F.get(m["between"], i), F.right).alias("before"),
                near(F.get(m["between"], i + 1), F.left).alias("after"),
            )

        return let(running_sums(sizes), lambda ends: F.transform(m["all"], lambda value, i: span(value, i, ends)))

    none = F.array().cast("array<struct<at: int, end: int, value: string, part: string, before: string, after: string>>")
    # Most texts hold no match, and are searched once.
    return F.when(text.rlike(pattern), let(found, spans)).otherwise(none)
