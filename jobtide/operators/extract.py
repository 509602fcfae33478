"""Extraction of job cards and posting details from fetched HTML pages.

Each page is parsed once, inside mapInArrow on the executors, and only the
extracted values leave the Python worker. Pages that nobody asks for can be
left out before they are parsed. Select the page columns you need before calling these, since
column pruning does not pass through mapInArrow."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.operators.html import parse
from jobtide.operators.parallelism import spread

CARD_CLASS = "job-search-card"
TITLE = ("h3", "base-search-card__title")
COMPANY = ("h4", "base-search-card__subtitle")
LOCATION = ("span", "job-search-card__location")
LINK = ("a", "base-card__full-link")
DESCRIPTION = ("div", "show-more-less-html__markup")
CRITERIA_LIST = ("ul", "description__job-criteria-list")
LD_JSON = "application/ld+json"

_POSTED = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def page_cards(html: str | None):
    """(position, title, company, location, link) of each card on a result
    page, position being 1-based among the page's cards."""
    doc = parse(html)
    for position, card in enumerate(doc.find_all("div", CARD_CLASS), start=1):
        fields = []
        for tag, token in (TITLE, COMPANY, LOCATION):
            node = card.find(tag, token)
            fields.append(None if node is None else node.text().strip())
        anchor = card.find(*LINK)
        link = None if anchor is None else anchor.attrs.get("href")
        yield (position, *fields, link)


def posted_date(doc) -> str:
    """datePosted of the first JSON-LD script, as UTC ISO-8601, or ''."""
    script = next((s for s in doc.find_all("script") if s.attrs.get("type") == LD_JSON), None)
    if script is None:
        return ""
    try:
        value = json.loads(script.raw_text())["datePosted"]
        if not isinstance(value, str) or not _POSTED.fullmatch(value):
            return ""
        return datetime(*(int(g) for g in _POSTED.fullmatch(value).groups())).isoformat() + "+00:00"
    except Exception:
        return ""


def description_fragments(doc) -> list[str]:
    """Outer HTML of every descendant tag of each description block."""
    return [node.outer_html() for block in doc.find_all(*DESCRIPTION) for node in block.iter()]


def _clean(text: str) -> str:
    return text.replace("\n", " ").strip()


def criteria(doc) -> list[tuple[str, str]]:
    """(key, value) of each criteria item: the first and second descendant
    elements of each li. Keys are lower case with spaces as underscores; a
    later item replaces an earlier one of the same key; an item with fewer
    than two descendant elements is skipped."""
    found: dict[str, str] = {}
    for block in doc.find_all(*CRITERIA_LIST):
        for item in block.find_all("li"):
            parts = list(item.iter())
            if len(parts) < 2:
                continue
            key = _clean(parts[0].text()).lower().replace(" ", "_")
            found.pop(key, None)
            found[key] = _clean(parts[1].text())
    return list(found.items())


CARD_FIELDS = [
    T.StructField("position", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("link", T.StringType()),
]

DETAIL_FIELDS = [
    T.StructField("job_date_posted", T.StringType()),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("criteria", T.MapType(T.StringType(), T.StringType())),
]


def _pass_through(batch: pa.RecordBatch, names: list[str], index: list[int]) -> list[pa.Array]:
    take = pa.array(index, type=pa.int64())
    return [batch.column(batch.schema.get_field_index(n)).take(take) for n in names]


def _source(pages: DataFrame, keep: list[str], only: DataFrame | None) -> DataFrame:
    """The keep columns and HTML of pages, or of those whose values for all
    columns of only are in it. A small only is broadcast and no HTML moves;
    beyond Spark's broadcast threshold pages are shuffled once, which costs
    far less than parsing those that only leaves out."""
    source = spread(pages.select(*keep, "html"))
    return source if only is None else source.join(only, only.columns, "left_semi")


def extract_cards(pages: DataFrame, keep: list[str], only: DataFrame | None = None) -> DataFrame:
    """One row per job card of each page: the keep columns of its page,
    then position, title, company, location and link. Pages without cards
    or without HTML give no rows. only limits the pages by some of the keep
    columns."""
    source = _source(pages, keep, only)
    schema = T.StructType([source.schema[c] for c in keep] + CARD_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column(batch.schema.get_field_index("html")).to_pylist()
            index, rows = [], []
            for i, page in enumerate(html):
                for card in page_cards(page):
                    index.append(i)
                    rows.append(card)
            columns = _pass_through(batch, keep, index)
            columns.append(pa.array([r[0] for r in rows], type=pa.int32()))
            for k in range(1, 5):
                columns.append(pa.array([r[k] for r in rows], type=pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return source.mapInArrow(run, schema)


DETAIL_PARTS = ("job_date_posted", "description", "criteria")


def extract_details(pages: DataFrame, keep: list[str], parts: tuple[str, ...] = DETAIL_PARTS, only: DataFrame | None = None) -> DataFrame:
    """One row per posting page with the keep columns and the chosen parts:
    the posted date ('' when unknown), the description fragments and the
    criteria map. All parts come from one parse of the page. only limits the
    pages by some of the keep columns."""
    source = _source(pages, keep, only)
    fields = [f for f in DETAIL_FIELDS if f.name in parts]
    schema = T.StructType([source.schema[c] for c in keep] + fields)
    readers = {"job_date_posted": posted_date, "description": description_fragments, "criteria": criteria}
    types = {
        "job_date_posted": pa.string(),
        "description": pa.list_(pa.string()),
        "criteria": pa.map_(pa.string(), pa.string()),
    }
    wanted = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column(batch.schema.get_field_index("html")).to_pylist()
            values = {name: [] for name in wanted}
            for page in html:
                doc = parse(page)
                for name in wanted:
                    values[name].append(readers[name](doc))
            columns = _pass_through(batch, keep, list(range(batch.num_rows)))
            columns.extend(pa.array(values[name], type=types[name]) for name in wanted)
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return source.mapInArrow(run, schema)


def distinct_cards(cards: DataFrame) -> DataFrame:
    """Cards of identical page rows once: copies of a page share search_id,
    page_url and fetched_at, so their cards do too. Only the small card
    rows are shuffled."""
    return cards.dropDuplicates(["search_id", "page_url", "fetched_at", "position"])


def with_criteria_columns(details: DataFrame, keys: list[str]) -> DataFrame:
    """The criteria map flattened to one column per known key."""
    return details.select(
        *[c for c in details.columns if c != "criteria"],
        *[F.try_element_at(F.col("criteria"), F.lit(k)).alias(k) for k in keys],
    )
