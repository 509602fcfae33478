"""Properties over generated values, checked in batches on Spark."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from brute_force import pg_array, python_query_params
from jobtide.functions.arrays import pg_array_literal
from jobtide.functions.urls import query_params
from jobtide.operators import envelope

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_unwrap_undoes_wrap(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "request_id long, message string")
    bodies = envelope.wrap_envelope(df, keep=["request_id"])
    back = {r["request_id"]: r["message"] for r in envelope.unwrap_envelope(bodies).collect()}
    assert back == dict(enumerate(texts))


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), TEXT), max_size=6), min_size=1, max_size=30))
def test_array_literal_matches_its_statement(spark, arrays):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<string>")
    got = {r["i"]: r["s"] for r in df.select("i", pg_array_literal(F.col("a")).alias("s")).collect()}
    assert got == {i: pg_array(a) for i, a in enumerate(arrays)}


QUERY_PART = st.text(alphabet="ab=&%+#?2F0é ", max_size=12)


@SETTINGS
@given(st.lists(QUERY_PART, min_size=1, max_size=40))
def test_query_params_match_urllib(spark, queries):
    urls = ["https://h/p?" + q for q in queries]
    df = spark.createDataFrame(list(enumerate(urls)), "i int, url string")
    got = {r["i"]: r["m"] for r in df.select("i", query_params(F.col("url")).alias("m")).collect()}
    assert got == {i: python_query_params(u) for i, u in enumerate(urls)}
    assert all(re.match(r"^https://h/p\?", u) for u in urls)
