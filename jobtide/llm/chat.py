r"""Chat turns as training text, with images, audio and documents in place.

A turn's content is an array of typed parts. Each kind of part has a visitor
that renders it: text is escaped, anything else becomes a numbered placeholder,
and its reference and the tokens it will take once expanded are recorded.

    <|turn|>user<|content|>What is this? <|image:1|><|end|>

Control marks begin with "<". In texts and roles every "\" and "<" gets a "\"
before it, so no text can pass for a mark and all can be read back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a part may hold; fields that don't apply to its kind are null.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
#: Tokens of an attachment: per square tile of so many pixels, per second, per page.
TILE, PER_TILE, PER_SECOND, PER_PAGE = 512, 170, 25, 800

PLAIN = r"((?:[^\\<]+|\\.)*+)"
TURN = re.compile(rf"<\|turn\|>{PLAIN}<\|content\|>((?:[^\\<]+|\\.|<\|\w+:\d+\|>)*+)<\|end\|>", re.S)
PLACEHOLDER = re.compile(r"(\\.)|<\|\w+:\d+\|>", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("\\<"))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _tiles(part: Column) -> Column:
    return F.ceil(part["width"] / TILE) * F.ceil(part["height"] / TILE) * PER_TILE


#: Per kind of attachment, the tokens it expands to.
VISITORS: dict[str, Callable[[Column], Column]] = {
    "image": _tiles,
    "audio": lambda part: F.ceil(part["seconds"] * PER_SECOND),
    "document": lambda part: part["pages"] * PER_PAGE,
}


def _visit(part: Column, place: Column) -> Column:
    """A part rendered: out (what stands in the text) and tokens (null for text)."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    tokens = F.lit(None).cast("long")
    for name, expand in VISITORS.items():
        tokens = F.when(kind == name, F.coalesce(expand(part).cast("long"), F.lit(0))).otherwise(tokens)
    mark = F.concat(F.lit("<|"), kind, F.lit(":"), place.cast("string"), F.lit("|>"))
    return F.struct(
        F.when(kind.isin(*VISITORS), mark).otherwise(escape(part["text"])).alias("out"),
        F.when(kind.isin(*VISITORS), kind).alias("kind"),
        part["ref"].alias("ref"),
        tokens.alias("tokens"),
    )


def text_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text as turns with one text part each."""
    part = F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), F.coalesce("text", F.lit("")))
    for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")):
        part = part.withField(name, F.lit(None).cast(kind))
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_turns(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Render turns (conv_id, turn, role, parts: array of PART).

    Returns conv_id, turn, formatted, loss (the begins and ends, in characters
    of formatted, of the texts to learn: those of the role learn),
    attachments (kind, ref and tokens in order of their placeholders) and
    expanded_tokens, their sum. A conversation is its turns' formatted texts
    in order; each turn is rendered where it is read, with no shuffle.

    Null roles, texts and parts count as empty; a part of unknown kind is
    taken as text. Repeated rows are repeated turns. Other columns are ignored."""
    head = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|content|>"))
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role") == learn, F.lit(False)).alias("learnt"),
        head.alias("head"),
        F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p, i: _visit(p, i + 1)).alias("seen"),
    )
    spans = "array<struct<begin: int, end: int>>"

    def walk(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part["out"])
        span = F.array(F.struct(state["at"].alias("begin"), end.alias("end")))
        text = F.col("learnt") & part["kind"].isNull()
        return F.struct(end.alias("at"), F.when(text, F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    begin = F.struct(F.char_length("head").alias("at"), F.array().cast(spans).alias("loss"))
    attached = F.filter("seen", lambda p: p["kind"].isNotNull())
    return rows.select(
        "conv_id",
        "turn",
        F.concat("head", F.array_join(F.col("seen.out"), ""), F.lit("<|end|>")).alias("formatted"),
        F.aggregate("seen", begin, walk, lambda state: state["loss"]).alias("loss"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, p: n + p["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text, without placeholders."""
    return [
        (unescape(role), unescape(PLACEHOLDER.sub(lambda m: m[1] or "", content))) for role, content in TURN.findall(formatted)
    ]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the output of format_turns holds, read back from it.

    Per conversation: n_turns, turns_sha256 (of role, new line, text, new line
    per turn), loss_chars and loss_sha256 (of all learnt texts, joined) and
    formatted_chars. Turns with equal numbers are ordered by their text, null
    numbers come first.

    Rows are sorted by conversation and digested as they stream by, so a
    conversation of any length takes constant memory."""
    ordered = formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "formatted").drop("turn")
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def fresh(conversation: object) -> dict:
            return {"conv_id": conversation, "n": 0, "turns": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "all": 0}

        def results(type_: pa.DataType) -> pa.RecordBatch:
            columns = [
                pa.array([x["conv_id"] for x in done], type_),
                pa.array([x["n"] for x in done], pa.int64()),
                pa.array([x["turns"].hexdigest() for x in done]),
                pa.array([x["chars"] for x in done], pa.int64()),
                pa.array([x["loss"].hexdigest() for x in done]),
                pa.array([x["all"] for x in done], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        type_ = None
        for batch in batches:
            type_ = batch.schema.field("conv_id").type
            for conversation, text, loss in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if now is None or now["conv_id"] != conversation:
                    if now is not None:
                        done.append(now)
                    now = fresh(conversation)
                for role, said in read_turns(text):
                    now["n"] += 1
                    now["turns"].update(f"{role}\n{said}\n".encode())
                now["all"] += len(text)
                for span in loss:
                    learnt = unescape(text[span["begin"] : span["end"]])
                    now["chars"] += len(learnt)
                    now["loss"].update(learnt.encode())
            yield results(type_)
            done.clear()
        if now is not None:
            done.append(now)
            yield results(type_)

    return ordered.mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def format_and_check(turns: DataFrame) -> DataFrame:
    """Format plain text turns and return each conversation's digests."""
    return conversation_digests(format_turns(text_turns(turns)))
