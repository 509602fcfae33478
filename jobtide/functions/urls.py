"""URL query strings: parsing to a map and encoding components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decode(c: Column) -> Column:
    # A % not followed by two hex digits stays literal; + is a space.
    return F.try_url_decode(F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25"))


def query_params(url: Column) -> Column:
    """The decoded parameter map of a URL's query string.

    The query runs from the first ? to the first # or the end. Items without
    a value (k= or a bare name) are dropped, each item is split at its first
    =, both halves are percent-decoded as UTF-8, and the first item of each
    name wins. No query gives an empty map; a null URL gives null."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    items = F.filter(F.split(query, "&"), lambda item: item.rlike(r"(?s)^[^=]*=."))
    entries = F.transform(
        items,
        lambda item: F.struct(
            _decode(F.regexp_extract(item, r"(?s)^([^=]*)=(.*)$", 1)).alias("key"),
            _decode(F.regexp_extract(item, r"(?s)^([^=]*)=(.*)$", 2)).alias("value"),
        ),
    )
    entries = F.filter(entries, lambda e: e["key"].isNotNull() & e["value"].isNotNull())
    names = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.when(url.isNotNull(), F.map_from_entries(first))


def encode_component(c: Column) -> Column:
    """Percent-encode the UTF-8 bytes of every character except A-Z, a-z, 0-9
    and - _ . ~, with upper-case hex; a space becomes %20, never +."""
    form = F.url_encode(c)
    return F.replace(
        F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )
