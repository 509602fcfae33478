"""Flattening nested columns: structs to columns, arrays to rows, maps to
one column per key."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: The most keys of a map that become columns unless they are named.
MOST_KEYS = 10_000


def _check_clash(existing: list[str], new: list[str]) -> None:
    taken = set(existing)
    for name in new:
        if name in taken:
            raise ValueError(f"flattening would create the column {name!r} twice")
        taken.add(name)


def flatten_struct(df: DataFrame, column: str, sep: str = "_", placement: str = "last") -> DataFrame:
    """Replace a struct column by one column per field, named
    parent<sep>child. placement is "last" (after the other columns) or
    "in_place" (where the struct was). A null struct gives nulls."""
    field = df.schema[column]
    if not isinstance(field.dataType, T.StructType):
        raise TypeError(f"{column!r} is not a struct column")
    parent = F.col(f"`{column}`")
    expanded = [parent[f.name].alias(f"{column}{sep}{f.name}") for f in field.dataType.fields]
    others = [c for c in df.columns if c != column]
    _check_clash(others, [f"{column}{sep}{f.name}" for f in field.dataType.fields])
    if placement == "last":
        return df.select(*[F.col(f"`{c}`") for c in others], *expanded)
    if placement == "in_place":
        cols = []
        for c in df.columns:
            cols.extend(expanded if c == column else [F.col(f"`{c}`")])
        return df.select(*cols)
    raise ValueError(f"unknown placement {placement!r}")


def explode_array(df: DataFrame, column: str) -> DataFrame:
    """One row per element of an array column, in its place. A null or empty
    array keeps its row, with a null element."""
    cols = [F.explode_outer(f"`{c}`").alias(c) if c == column else F.col(f"`{c}`") for c in df.columns]
    return df.select(*cols)


def distinct_map_keys(df: DataFrame, column: str) -> DataFrame:
    """Every non-null key of a map column, once. The distinct runs as a
    partial aggregate on each partition before a shuffle of keys only."""
    return (
        df.select(F.explode(F.map_keys(F.col(f"`{column}`"))).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def flatten_map(
    df: DataFrame,
    column: str,
    sep: str = "_",
    keys: list | None = None,
) -> DataFrame:
    """Replace a map column by one column per key, named parent<sep>key,
    placed last and null where a row lacks the key.

    Without keys, they are discovered with distinct_map_keys and sorted. As
    each becomes a column, a map with more than MOST_KEYS is refused. A stream
    cannot discover keys this way and must pass them."""
    if keys is None:
        if df.isStreaming:
            raise ValueError("a streaming map column needs explicit keys")
        found = distinct_map_keys(df, column).limit(MOST_KEYS + 1).collect()
        if len(found) > MOST_KEYS:
            raise ValueError(f"{column!r} has over {MOST_KEYS} keys; name those that should become columns")
        keys = sorted((r["key"] for r in found), key=lambda k: str(k))
    names = [f"{column}{sep}{k}" for k in keys]
    others = [c for c in df.columns if c != column]
    _check_clash(others, names)
    m = F.col(f"`{column}`")
    return df.select(
        *[F.col(f"`{c}`") for c in others],
        *[F.try_element_at(m, F.lit(k)).alias(n) for k, n in zip(keys, names)],
    )


def _leaves(value: Column, name: str, kind: T.DataType, sep: str) -> Iterator[tuple[str, Column, T.DataType]]:
    """What is left of a value once its structs, at any depth, are columns."""
    if not isinstance(kind, T.StructType):
        yield name, value, kind
        return
    for field in kind.fields:
        yield from _leaves(value[field.name], f"{name}{sep}{field.name}", field.dataType, sep)


def flatten(
    df: DataFrame,
    sep: str = "_",
    arrays: str = "leading",
    map_keys: dict[str, list] | None = None,
) -> DataFrame:
    """df without struct and map columns.

    Structs are expanded in place, all their levels in one projection; maps
    become one column per key. arrays chooses what happens to array columns:
    "leading" explodes an array only when no struct or map stands before it in
    the input (one level), "keep" never explodes, and "all" explodes every
    array, so rows multiply."""
    if arrays not in ("leading", "keep", "all"):
        raise ValueError(f"unknown arrays mode {arrays!r}")
    if arrays == "leading":
        nested = [f for f in df.schema.fields if isinstance(f.dataType, (T.StructType, T.MapType, T.ArrayType))]
        if nested and isinstance(nested[0].dataType, T.ArrayType):
            df = explode_array(df, nested[0].name)
    leaves = [leaf for f in df.schema.fields for leaf in _leaves(F.col(f"`{f.name}`"), f.name, f.dataType, sep)]
    _check_clash([], [name for name, _, _ in leaves])
    flat = df.select(*[value.alias(name) for name, value, _ in leaves])
    maps = [name for name, _, kind in leaves if isinstance(kind, T.MapType)]
    lists = [name for name, _, kind in leaves if arrays == "all" and isinstance(kind, T.ArrayType)]
    for name in maps:
        flat = flatten_map(flat, name, sep, (map_keys or {}).get(name))
    for name in lists:
        flat = explode_array(flat, name)
    # Map values and array elements may be nested themselves.
    return flatten(flat, sep, "all" if arrays == "all" else "keep", map_keys) if maps or lists else flat
