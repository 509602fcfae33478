"""Plain-Python statements of the job and search loads, record by record,
used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
from urllib.parse import unquote_plus

UUID = re.compile(r"\{?([0-9a-fA-F]{8}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{4}-?[0-9a-fA-F]{12})\}?")
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
)


def _reject_constant(name):
    raise ValueError(name)


def load_json(text):
    return json.loads(text, parse_constant=_reject_constant)


def canonical_uuid(v):
    if v is None:
        return None
    m = UUID.fullmatch(v)
    if not m:
        return None
    braced = v.startswith("{")
    if braced != v.endswith("}"):
        return None
    body = m.group(1)
    if "-" in body and body.count("-") != 4:
        return None
    h = body.replace("-", "").lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def parse_instant(v):
    if v is None:
        return None
    m = ISO.fullmatch(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micro = int((frac or "").ljust(6, "0")[:6])
    if zone in (None, "Z"):
        tz = dt.timezone.utc
    else:
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:] or 0)
        try:
            tz = dt.timezone(sign * dt.timedelta(hours=hours, minutes=minutes))
        except ValueError:
            return None
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro, tzinfo=tz).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def decimal_text(v):
    if v is None or not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", v):
        return None
    return float(v.strip())


def integer_text(v, bits):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def pg_array(items):
    if items is None:
        return None
    out = []
    for x in items:
        if x is None:
            out.append("NULL")
        elif x == "" or x.upper() == "NULL" or re.search(r'[ \t\n\r\x0b\x0c{}",\\]', x):
            out.append('"' + x.replace("\\", "\\\\").replace('"', '\\"') + '"')
        else:
            out.append(x)
    return "{" + ",".join(out) + "}"


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


JOB_FIELDS = ["search_id", "job_id", "scrape_dt", "title", "company", "location", "link", "scrape_time", "job_date_posted"]
CRITERIA = ["seniority_level", "employment_type", "job_function", "industries"]
JOB_LIMITS = {"job_url": 1000, "title": 255, "company": 255, "job_location": 255, "seniority_level": 255,
              "employment_type": 255, "job_function": 500, "industries": 500}


def parse_job(value: bytes | None):
    """(is_object, staged dict) of a job record."""
    if value is None or value == b"":
        return False, None
    text = value.decode("utf-8", errors="replace")
    try:
        obj = load_json(text)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    page = obj.get("page_number")
    page = page if isinstance(page, int) and not isinstance(page, bool) and -(2**63) <= page < 2**63 else None
    desc = obj.get("description")
    desc = [_text(x) for x in desc] if isinstance(desc, list) else None
    crit = obj.get("description_criteria")
    crit = crit if isinstance(crit, dict) else {}
    staged = {f: _text(obj.get(f)) for f in JOB_FIELDS}
    staged.update(page_number=page, description=desc)
    staged.update({k: _text(crit.get(k)) for k in CRITERIA})
    staged["job_url"] = staged.pop("link")
    staged["job_location"] = staged.pop("location")
    return True, staged


def job_reasons(is_object, s):
    if not is_object:
        return ["not_object"]
    r = []
    if s["job_id"] is None:
        r.append("missing:job_id")
    if s["job_id"] is not None and canonical_uuid(s["job_id"]) is None:
        r.append("invalid:job_id")
    if s["search_id"] is not None and canonical_uuid(s["search_id"]) is None:
        r.append("invalid:search_id")
    if s["page_number"] is not None and not (-(2**31) <= s["page_number"] < 2**31):
        r.append("invalid:page_number")
    if s["scrape_dt"] is not None and parse_instant(s["scrape_dt"]) is None:
        r.append("invalid:scrape_dt")
    if s["job_date_posted"] not in (None, "") and parse_instant(s["job_date_posted"]) is None:
        r.append("invalid:job_posted_dt")
    if s["scrape_time"] is not None and decimal_text(s["scrape_time"]) is None:
        r.append("invalid:scrape_time")
    for c, n in JOB_LIMITS.items():
        if s[c] is not None and len(s[c]) > n:
            r.append(f"too_long:{c}")
    return sorted(r)


def typed_job(s):
    scrape = parse_instant(s["scrape_dt"])
    posted = s["job_date_posted"]
    return {
        "search_id": canonical_uuid(s["search_id"]),
        "page_number": s["page_number"],
        "job_id": canonical_uuid(s["job_id"]),
        "scrape_dt": scrape,
        "job_url": s["job_url"],
        "job_posted_dt": None if posted in (None, "") else parse_instant(posted),
        "title": s["title"],
        "company": s["company"],
        "job_location": s["job_location"],
        "scrape_time": decimal_text(s["scrape_time"]),
        "description_raw": pg_array(s["description"]),
        **{k: s[k] for k in CRITERIA},
        "scrape_date": None if scrape is None else scrape.date(),
    }


def job_load(folder: str):
    """(rejects {(partition, offset): reasons}, inserted {job_id: row})."""
    topic = pq.read_table(f"{folder}/job_messages.parquet").to_pylist()
    loaded = {r["job_id"] for r in pq.read_table(f"{folder}/loaded_jobs.parquet", columns=["job_id"]).to_pylist() if r["job_id"]}
    rejects, first = [], {}
    for rec in sorted(topic, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        is_object, staged = parse_job(rec["value"])
        reasons = job_reasons(is_object, staged)
        if reasons:
            rejects.append(((rec["partition"], rec["offset"]), tuple(reasons)))
            continue
        row = typed_job(staged)
        first.setdefault(row["job_id"], row)
    inserted = {k: v for k, v in first.items() if k not in loaded}
    return rejects, inserted


PARAM_FIELDS = {"f_TPR": "posted_date_filter", "f_WT": "on_site_remote", "geoId": "geo_id", "keywords": "keywords", "location": "location"}
SEARCH_LIMITS = {"search_url": 1000, "keywords": 500, "location": 255}


def parse_search(value: bytes | None):
    if value is None or value == b"":
        return False, None
    try:
        obj = load_json(value.decode("utf-8", errors="replace"))
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    params = obj.get("url_params")
    params = params if isinstance(params, dict) else {}
    staged = {"search_dt": _text(obj.get("search_dt")), "search_id": _text(obj.get("search_id")), "search_url": _text(obj.get("url"))}
    staged.update({name: _text(params.get(member)) for member, name in PARAM_FIELDS.items()})
    return True, staged


def search_reasons(is_object, s):
    if not is_object:
        return ["not_object"]
    r = []
    if s["search_id"] is None:
        r.append("missing:search_id")
    elif canonical_uuid(s["search_id"]) is None:
        r.append("invalid:search_id")
    if s["search_dt"] is not None and parse_instant(s["search_dt"]) is None:
        r.append("invalid:search_dt")
    if s["geo_id"] is not None and integer_text(s["geo_id"], 32) is None:
        r.append("invalid:geo_id")
    if s["on_site_remote"] is not None and integer_text(s["on_site_remote"], 16) is None:
        r.append("invalid:on_site_remote")
    for c, n in SEARCH_LIMITS.items():
        if s[c] is not None and len(s[c]) > n:
            r.append(f"too_long:{c}")
    return sorted(r)


def search_load(folder: str):
    topic = pq.read_table(f"{folder}/search_messages.parquet").to_pylist()
    loaded = {r["search_id"] for r in pq.read_table(f"{folder}/loaded_searches.parquet", columns=["search_id"]).to_pylist()}
    rejects, first = [], {}
    for rec in sorted(topic, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        is_object, s = parse_search(rec["value"])
        reasons = search_reasons(is_object, s)
        if reasons:
            rejects.append(((rec["partition"], rec["offset"]), tuple(reasons)))
            continue
        when = parse_instant(s["search_dt"])
        row = {
            "search_dt": when,
            "search_id": canonical_uuid(s["search_id"]),
            "search_url": s["search_url"],
            "keywords": s["keywords"],
            "search_location": s["location"],
            "geo_id": integer_text(s["geo_id"], 32),
            "on_site_remote": integer_text(s["on_site_remote"], 16),
            "search_date": None if when is None else when.date(),
        }
        first.setdefault(row["search_id"], row)
    return rejects, {k: v for k, v in first.items() if k not in loaded}


def python_query_params(url):
    if url is None:
        return None
    rest = url.split("#", 1)[0]
    if "?" not in rest:
        return {}
    query = rest.split("?", 1)[1]
    out = {}
    for item in query.split("&"):
        if "=" not in item:
            continue
        name, value = item.split("=", 1)
        if value == "":
            continue
        out.setdefault(unquote_plus(name, errors="replace"), unquote_plus(value, errors="replace"))
    return out
