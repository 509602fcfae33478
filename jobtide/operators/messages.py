"""Topic records: decoding bytes and parsing JSON messages to fixed schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.schemas import JOB_MESSAGE_SCHEMA, SEARCH_MESSAGE_SCHEMA

_CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes, NaN/Infinity or leading zeros.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}


def utf8_text(c: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def is_one_object(text: Column) -> Column:
    """Whether text is a single JSON object: it begins as one and nothing but
    white space follows it. JSON readers stop after the first value, so the
    text is put into an array before a mark that depends on it: only behind
    one whole value is the mark found in second place."""
    mark = F.xxhash64(text).cast("string")
    second = F.get_json_object(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "$[1]")
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (second == mark), F.lit(False))


def decode_messages(topic: DataFrame) -> DataFrame:
    """Topic records with key and value as text, broker metadata dropped
    except the record's name (topic, partition, offset)."""
    return topic.select(
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )


def _parse(decoded: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    # The parse and the check run inside a one-element generator. Filters on
    # the parsed fields (such as reject reasons) cannot be pushed below a
    # generator, so the optimizer does not copy either into every predicate
    # that uses a field, and each record is read once.
    fields = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    parsed = decoded.select(
        *keep,
        F.col("value"),
        F.explode(
            F.array(
                F.struct(
                    F.from_json("value", fields, JSON_OPTIONS).alias("message"),
                    is_one_object(F.col("value")).alias("is_object"),
                )
            )
        ).alias("_p"),
    )
    p, is_object = F.col("_p.message"), F.col("_p.is_object")
    blank = F.col("value").isNull() | (F.col("value") == F.lit(""))
    malformed = F.when(blank, F.lit(False)).otherwise(~is_object | p[_CORRUPT].isNotNull())
    return parsed.select(
        *keep,
        *[F.when(is_object, p[f.name]).alias(f.name) for f in schema.fields],
        malformed.alias("malformed"),
        (~blank & is_object).alias("is_object"),
    )


def parse_job_messages(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record with the job message fields; malformed marks a
    record that is not a JSON object or has a member of the wrong type.
    is_object tells whether the record was a JSON object at all."""
    return _parse(decoded, JOB_MESSAGE_SCHEMA, keep if keep is not None else ["partition", "offset"])


def parse_search_messages(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record with the search message fields and malformed flag."""
    return _parse(decoded, SEARCH_MESSAGE_SCHEMA, keep if keep is not None else ["partition", "offset"])
