"""HTTP envelopes and the flat record contracts of the ingest API.

An envelope is a JSON object whose member Message holds a message as a JSON
string. Checks read the body as a variant, which keeps each value's JSON
type (string, number, object, ...), so a number is never mistaken for
text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.numbers import INTEGER_TEXT_PATTERN
from jobtide.operators.messages import is_one_object

# Flat job record contract: required members, names exact.
JOB_CONTRACT = [
    "SearchId", "PageNumber", "JobId", "ScrapeDt", "Title", "Company", "Location", "JobUrl",
    "ScrapTime", "Description", "SeniorityLevel", "EmploymentType", "JobFunction", "Industries",
    "JobPostedDt",
]
JOB_CONTRACT_INTEGERS = ["PageNumber"]

# Flat search record contract.
SEARCH_CONTRACT = [
    "SearchId", "SearchUrl", "SearchDt", "Keywords", "Location", "GeoId", "PostedDateFilter",
    "OnSiteRemote",
]
SEARCH_CONTRACT_INTEGERS = ["GeoId"]

ROUTES = ["job", "search"]


def _member(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _is_json_object(text: Column, v: Column) -> Column:
    return v.isNotNull() & is_one_object(text)


def unwrap(body: Column) -> tuple[Column, Column]:
    """(message, reason) of an envelope body: the Message string, or null and
    the first reason that applies: invalid_body, missing_message,
    message_not_string."""
    v = F.try_parse_json(body)
    m = _member(v, "Message")
    reason = (
        F.when(~F.coalesce(_is_json_object(body, v), F.lit(False)), F.lit("invalid_body"))
        .when(m.isNull(), F.lit("missing_message"))
        .when(F.schema_of_variant(m) != F.lit("STRING"), F.lit("message_not_string"))
    )
    message = F.when(reason.isNull(), F.variant_get(v, "$.Message", "string"))
    return message, reason


def unwrap_envelope(requests: DataFrame) -> DataFrame:
    """One row per request: ok, the carried message text or the reason."""
    message, reason = unwrap(F.col("body"))
    return requests.select(
        "request_id",
        reason.isNull().alias("ok"),
        message.alias("message"),
        reason.alias("reason"),
    )


def wrap(message: Column) -> Column:
    """The envelope body for a message text."""
    return F.to_json(F.struct(message.alias("Message")))


def wrap_envelope(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each message with its envelope body; keep names columns to carry."""
    keep = keep or []
    return messages.select(*keep, F.col("message"), wrap(F.col("message")).alias("body"))


def envelope_roundtrip(requests: DataFrame) -> DataFrame:
    """For each accepted envelope: unwrap, wrap again, unwrap again, and
    tell whether the message came back unchanged."""
    first = unwrap_envelope(requests).where("ok")
    again, _ = unwrap(wrap(F.col("message")))
    return first.select(
        "request_id",
        "message",
        F.coalesce(again == F.col("message"), F.lit(False)).alias("same"),
    )


def ingest(requests: DataFrame) -> DataFrame:
    """Each request with record_type, the message value, and a reason when
    refused: unknown_route, then the envelope reasons."""
    message, reason = unwrap(F.col("body"))
    route_ok = F.col("route").isin(ROUTES)
    final_reason = F.when(~F.coalesce(route_ok, F.lit(False)), F.lit("unknown_route")).otherwise(reason)
    return requests.select(
        "request_id",
        "received_at",
        F.col("route").alias("record_type"),
        F.when(final_reason.isNull(), message).alias("value"),
        final_reason.alias("reason"),
    )


def contract_reasons(message: Column, required: list[str], integers: list[str]) -> Column:
    """Sorted reasons a message breaks a flat contract; empty when it holds.
    A missing or null member is missing:NAME; an integer member must be a
    JSON integer or a string of an optional sign and digits; other members
    must be a string, number or boolean, else not_text:NAME."""
    v = F.try_parse_json(message)
    checks = []
    for name in required:
        # One check per member, so the member is looked up once: it gives
        # the member's label, or null when the member is fine.
        m = _member(v, name)
        kind = F.schema_of_variant(m)
        missing = m.isNull() | F.is_variant_null(m)
        if name in integers:
            text = F.variant_get(m, "$", "string")
            integer = (
                # As written: the variant reads 12.0 as the integer 12.
                ((kind != F.lit("STRING")) & F.get_json_object(message, f"$.{name}").rlike(r"^-?[0-9]+\z"))
                | ((kind == F.lit("STRING")) & text.rlike(INTEGER_TEXT_PATTERN))
            )
            bad = F.when(~integer, F.lit(f"not_integer:{name}"))
        else:
            bad = F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(f"not_text:{name}"))
        checks.append(F.when(missing, F.lit(f"missing:{name}")).otherwise(bad))
    found = F.array_sort(F.array_compact(F.array(*checks)))
    return F.when(F.coalesce(_is_json_object(message, v), F.lit(False)), found).otherwise(F.array(F.lit("not_object")))


def check_contract(requests: DataFrame, route: str, required: list[str], integers: list[str]) -> DataFrame:
    """Accepted envelopes of one route checked against a flat contract."""
    message, reason = unwrap(F.col("body"))
    accepted = requests.where((F.col("route") == F.lit(route)) & reason.isNull()).select("request_id", message.alias("message"))
    # Reasons are computed in their own projection, so ok reads them rather
    # than checking the message a second time.
    checked = accepted.select("request_id", contract_reasons(F.col("message"), required, integers).alias("reasons"))
    return checked.select("request_id", (F.size("reasons") == 0).alias("ok"), "reasons")
