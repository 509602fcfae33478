import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.functions.arrays import pg_array_literal
from jobtide.functions.ids import canonical_uuid, uuid_from_parts
from jobtide.functions.times import iso_utc, parse_iso_instant
from jobtide.functions.urls import encode_component, query_params
from jobtide.operators import crawl, envelope, nested
from jobtide.operators.messages import decode_messages, parse_job_messages
from jobtide.schemas import TOPIC_SCHEMA


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def _topic(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, dt.datetime(2025, 1, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_parse_follows_json_rules(spark):
    values = [
        "{}",
        '{"JOB_ID":"x"}',
        '{"title":{"x": 1},"page_number":2,"zzz":1}',
        '{"title":3,"page_number":"25"}',
        "{bad",
        '[{"title":"x"}]',
        "",
        None,
        '{"description":"text"}',
        '{"description":["a",null,1]}',
        '{"description_criteria":{}}',
        '{"description_criteria":[1]}',
        '{"page_number":1.0}',
    ]
    rows = parse_job_messages(decode_messages(_topic(spark, values))).orderBy("offset").collect()
    got = [(r["title"], r["page_number"], r["description"], r["description_criteria"], r["malformed"]) for r in rows]
    assert got[0] == (None, None, None, None, False)
    assert got[1] == (None, None, None, None, False)  # names are case-sensitive
    assert got[2][:2] == ('{"x":1}', 2) and not got[2][4]
    assert got[3][:2] == ("3", None) and got[3][4]
    assert got[4] == (None, None, None, None, True)
    assert got[5] == (None, None, None, None, True)
    assert got[6] == (None, None, None, None, False)
    assert got[7] == (None, None, None, None, False)
    assert got[8][2] is None and got[8][4]
    assert got[9][2] == ["a", None, "1"] and not got[9][4]
    assert tuple(got[10][3]) == (None, None, None, None) and not got[10][4]
    assert got[11][3] is None and got[11][4]
    assert got[12][1] is None and got[12][4]


def test_invalid_utf8_becomes_replacement(spark):
    # Deliberately broken bytes, made up for the test.
    rows = [(None, b"ab\xffc", "t", 0, 0, dt.datetime(2025, 1, 1), 0)]
    decoded = decode_messages(spark.createDataFrame(rows, TOPIC_SCHEMA)).first()
    assert decoded["value"] == "ab�c" and decoded["key"] is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("00000000-0000-4000-8000-000000000001", "00000000-0000-4000-8000-000000000001"),
        ("{00000000-0000-4000-8000-00000000000A}", "00000000-0000-4000-8000-00000000000a"),
        ("000000000000400080000000000000AB", "00000000-0000-4000-8000-0000000000ab"),
        ("N/A", None),
        ("", None),
        ("{00000000-0000-4000-8000-000000000001", None),
    ],
)
def test_canonical_uuid(spark, text, expected):
    assert _one(spark, canonical_uuid(F.col("v")), text) == expected


def test_name_based_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([("s", 0, 1), ("s", 0, 2), ("s", 25, 1), ("s", 0, 1)], "a string, b int, c int")
    ids = [r["i"] for r in df.select(uuid_from_parts(F.col("a"), F.col("b"), F.col("c")).alias("i")).collect()]
    assert ids[0] == ids[3] and len(set(ids)) == 3
    assert all(len(i) == 36 and i[14] == "5" for i in ids)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-05-22T23:30:00-07:00", dt.datetime(2023, 5, 23, 6, 30)),
        ("2025-02-03T03:55:41Z", dt.datetime(2025, 2, 3, 3, 55, 41)),
        ("2025-02-03T03:55:41.5", dt.datetime(2025, 2, 3, 3, 55, 41, 500000)),
        ("2025-02-30T00:00:00Z", None),
        ("2023", None),
        ("", None),
    ],
)
def test_parse_iso_instant(spark, text, expected):
    got = _one(spark, parse_iso_instant(F.col("v")), text)
    assert (got.replace(tzinfo=None) if got else None) == expected


def test_iso_utc_drops_zero_fraction(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 1, 1, 0, 0, tzinfo=dt.timezone.utc),), (dt.datetime(2025, 1, 1, 0, 0, 0, 42, tzinfo=dt.timezone.utc),)],
            "t timestamp",
        )
        assert [r["s"] for r in df.select(iso_utc(F.col("t")).alias("s")).collect()] == [
            "2025-01-01T00:00:00+00:00",
            "2025-01-01T00:00:00.000042+00:00",
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "items,expected",
    [
        (["<br/>", "<p>a b</p>"], '{<br/>,"<p>a b</p>"}'),
        ([], "{}"),
        (["", "null", None, 'a"b', "a\\b", "x,y", "{z}"], '{"","null",NULL,"a\\"b","a\\\\b","x,y","{z}"}'),
    ],
)
def test_pg_array_literal(spark, items, expected):
    assert _one(spark, pg_array_literal(F.col("v")), items, "v array<string>") == expected


@pytest.mark.parametrize(
    "url,expected",
    [
        ("https://x/s?k=a%20b+c&k=2&start=", {"k": "a b c"}),
        ("https://x/s?k=&k=2", {"k": "2"}),
        ("https://x/s?k=a=b&flag", {"k": "a=b"}),
        ("https://x/s?k=a%26b", {"k": "a&b"}),
        ("https://x/s?k=1#x=2", {"k": "1"}),
        ("https://x/s?a%20b=%C3%A9", {"a b": "é"}),
        ("https://x/s?k=100%", {"k": "100%"}),
        ("https://x/s", {}),
    ],
)
def test_query_params(spark, url, expected):
    assert _one(spark, query_params(F.col("v")), url) == expected


def test_encode_component(spark):
    assert _one(spark, encode_component(F.col("v")), "c++ dev/ops ~*é") == "c%2B%2B%20dev%2Fops%20~%2A%C3%A9"


def test_search_urls_leave_out_null_parts(spark):
    runs = spark.createDataFrame(
        [("s1", "data analyst", None, 7, None, 2)],
        "search_id string, keywords string, location string, geo_id int, posted_date_filter string, on_site_remote int",
    )
    url = crawl.build_search_urls(runs, base="https://h/search?", trk="t").first()["url"]
    assert url == "https://h/search?keywords=data%20analyst&geoId=7&f_WT=2&trk=t&position=1&pageNum=0&start="
    pages = crawl.page_requests(crawl.build_search_urls(runs)).collect()
    assert [r["page_number"] for r in pages] == [0, 25, 50, 75]
    assert pages[1]["page_url"].endswith("start=25")
    assert crawl.page_requests(crawl.build_search_urls(runs), pages=0).count() == 0


def test_fixed_width_seconds_round_half_even(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", start, start + dt.timedelta(microseconds=m)) for m in (125000, 1230000, 1015000)] + [("b", start, None)]
    df = spark.createDataFrame(rows, "link string, fetch_start timestamp, fetch_end timestamp")
    got = [r["scrape_time"] for r in crawl.stamp_records(df).orderBy("link", "scrape_time").collect()]
    assert sorted(got[:3]) == sorted(["  0.12", "  1.23", "%6.2f" % 1.015])
    assert got[3] is None


def test_flatten_rules(spark):
    df = spark.createDataFrame([(1, (2, (3,), 4))], "id int, s struct<a:int, t:struct<b:int>, c:int>")
    assert nested.flatten(df).columns == ["id", "s_a", "s_t_b", "s_c"]
    lead = spark.createDataFrame([([1, 2], (3,))], "xs array<int>, s struct<a:int>")
    assert nested.flatten(lead).count() == 2
    trail = spark.createDataFrame([((3,), [1, 2])], "s struct<a:int>, xs array<int>")
    out = nested.flatten(trail)
    assert out.count() == 1 and dict(out.dtypes)["xs"] == "array<int>"
    empty = spark.createDataFrame([([],), (None,)], "xs array<struct<a:int>>")
    assert [r["xs_a"] for r in nested.flatten(empty).collect()] == [None, None]
    maps = spark.createDataFrame([({"x": 1},), ({"y": 2},), ({},)], "m map<string,int>")
    flat = nested.flatten(maps)
    assert flat.columns == ["m_x", "m_y"] and flat.count() == 3
    clash = spark.createDataFrame([((1,), 2)], "s struct<a:int>, s_a int")
    with pytest.raises(ValueError):
        nested.flatten(clash)


def test_explode_keeps_empty_rows(spark):
    df = spark.createDataFrame([(1, ["a", None]), (2, []), (3, None)], "id int, d array<string>")
    got = sorted(((r["id"], r["d"]) for r in nested.explode_array(df, "d").collect()), key=repr)
    assert got == sorted([(1, None), (1, "a"), (2, None), (3, None)], key=repr)


def test_unwrap_reasons(spark):
    # Made-up request bodies for the test.
    bodies = [
        (1, '{"Message": "{\\"a\\": 1}", "extra": 2}'),
        (2, '{"message": "x"}'),
        (3, '{"Message": null}'),
        (4, '{"Message": {"a": 1}}'),
        (5, "not json"),
        (6, ""),
        (7, "[1]"),
        (8, "a=b&c=d"),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {r["request_id"]: (r["ok"], r["message"], r["reason"]) for r in envelope.unwrap_envelope(df).collect()}
    assert got[1] == (True, '{"a": 1}', None)
    assert got[2] == (False, None, "missing_message")
    assert got[3] == (False, None, "message_not_string")
    assert got[4] == (False, None, "message_not_string")
    assert all(got[i][2] == "invalid_body" for i in (5, 6, 7, 8))


def test_wrap_round_trip_any_text(spark):
    # Made-up message text with quotes, backslashes and control characters.
    texts = ['{"a": "q\\"x"}', "line\nbreak\ttab\\back", "日本語 é", "\u0001"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, message string")
    bodies = envelope.wrap_envelope(df, keep=["request_id"]).select("request_id", "body")
    back = {r["request_id"]: r["message"] for r in envelope.unwrap_envelope(bodies).collect()}
    assert back == dict(enumerate(texts))


def test_contract_reasons(spark):
    good = '{"SearchId": "s", "SearchUrl": "u", "SearchDt": "d", "Keywords": "k", "Location": "l", "GeoId": "12", "PostedDateFilter": "r", "OnSiteRemote": 1}'
    bad = '{"SearchId": null, "SearchUrl": [1], "SearchDt": "d", "Keywords": "k", "Location": "l", "GeoId": 12.5, "PostedDateFilter": "r"}'
    df = spark.createDataFrame([(good,), (bad,), ("[1]",)], "m string")
    reasons = envelope.contract_reasons(F.col("m"), envelope.SEARCH_CONTRACT, envelope.SEARCH_CONTRACT_INTEGERS)
    got = [r["r"] for r in df.select(reasons.alias("r")).collect()]
    assert got[0] == []
    assert got[1] == ["missing:OnSiteRemote", "missing:SearchId", "not_integer:GeoId", "not_text:SearchUrl"]
    assert got[2] == ["not_object"]


def test_archive_day_needs_a_whole_object(spark):
    from jobtide.sources.archive import archive_rows

    values = [
        '{"scrape_dt": "2025-03-03T23:30:00-02:00"}',
        '{"scrape_dt": "2025-03-03T10:00:00+00:00", "title": "cut',
        '[{"scrape_dt": "2025-03-03T10:00:00+00:00"}]',
        '{"scrape_dt": "2025-03-03T10:00:00"}',
        '{"scrape_dt": 5}',
    ]
    rows = archive_rows(_topic(spark, values), "job", "scrape_dt").orderBy("offset").collect()
    assert [r["day"] for r in rows] == [dt.date(2025, 3, 4), None, None, None, None]
    assert rows[0]["json"] == values[0] and rows[0]["file_stamp"] == "2025-01-01_00-00-00"


def test_create_tables_and_mirror_a_topic(spark):
    import uuid

    from jobtide.schemas import CURATED_JOBS_SCHEMA
    from jobtide.session import run_folder
    from jobtide.sources.archive import archive_rows, read_archive, write_archive
    from jobtide.sources.tables import create_tables, read_curated
    from jobtide.sources.topics import mirror_topic, read_topic_files

    base = run_folder(spark, f"tables-{uuid.uuid4().hex[:6]}")
    paths = create_tables(spark, base)
    assert read_curated(spark, paths["jobs"], CURATED_JOBS_SCHEMA).count() == 0
    assert create_tables(spark, base) == paths
    topic = _topic(spark, ['{"scrape_dt": "2025-01-01T00:00:00Z"}', "[]", None])
    folders = mirror_topic(topic, f"{base}/mirror", slices=2)
    assert len(folders) == 2
    stream = read_topic_files(spark, f"{base}/mirror", sliced=True)
    query = stream.writeStream.format("memory").queryName("mirror_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.sql("select count(*) from mirror_rows").first()[0] == 3
    write_archive(archive_rows(topic, "job", "scrape_dt"), f"{base}/archive")
    back = read_archive(spark, f"{base}/archive", "job").collect()
    assert sorted(r["offset"] for r in back) == [0, 1]
