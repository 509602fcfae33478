"""All personal data in these tests is made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from jobtide.llm.personal_data import KNOWN, find_personal_data
from jobtide.llm.spans import matches, running_sums

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(part) < 256 for part in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            found += [(kind, m.start(), m.end())] * right
    return found


def test_known_kinds_match_their_patterns(spark, documents):
    draw = random.Random(2)
    parts = ["a.b@c.de", "x@y", "@", ".", "_d", "é", "😀", " ", "-", "+1 (202) 555-0143", "+", "10.0.0.255", "1.2.3.400", "4111 1111 1111 1111", "4111-1111-1111-1112", "0", "12", ")", "\n", "name"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(800)] + [None, "", "a@b.c" * 700]
    got = find_personal_data(documents(list(enumerate(texts)) + [(5, texts[5])])).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        assert [(s["kind"], s["at"], s["end"]) for s in row["spans"] if s["kind"] in KNOWN] == plain(texts[row["doc_id"]])


def test_proposals_are_judged_by_form_and_context(spark, documents):
    """Lines with words and numbers that the trees never saw."""
    personal = [
        "Hi Tom, my mobile has changed to 415-555-0177 since May.", "Employee SSN 219-09-9999 on file.", "Her passport 533401829 was copied.",
        "Please wire it to my account GB29 NWBK 6016 1331 9268 19 today.", "He lives at 42 Maple Leaf Avenue now.", "You can write to kim.lee [at] mailhub [dot] org any time.",
        "Patient born 14/02/1961 came in.", "Home phone (312) 555-0190, evenings only.",
    ]
    other = [
        "Your order 20938475610 has shipped.", "See ISBN 978-3-16-148410-0 for more.", "Released 14/02/2021 in stores.", "Serial 8829301928374650 is valid.",
        "Pages 1021-1077 are blank.", "A total of 120 400 300 votes.", "Tracking 4400 1192 8831 2278 sent.", "Version 10.12.2021 fixes it.", "Just 7783920 and 2019/2020.",
    ]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(list(enumerate(personal + other)))).collect()}
    found = [bool(got[i]) for i in range(len(personal + other))]
    assert sum(found[: len(personal)]) >= 7
    assert sum(found[len(personal) :]) == 0


def test_running_sums_of_long_arrays(spark):
    sums = spark.range(1).select(running_sums(F.transform(F.sequence(F.lit(1), F.lit(3001)), lambda x: x % 7)).alias("s")).first()["s"]
    expected, total = [], 0
    for x in range(1, 3002):
        total += x % 7
        expected.append(total)
    assert sums == expected
    assert spark.range(1).select(running_sums(F.array().cast("array<int>")).alias("s")).first()["s"] == []


@pytest.mark.parametrize("text", ["7" * 1_000_000, "a" * 1_000_000, "+1" * 200_000, "1.2.3.4 x@y.zz " * 20_000, "(at" * 100_000])
def test_long_texts_take_no_longer(spark, documents, text):
    assert find_personal_data(documents([(1, text)])).first() is not None


def test_matches_keep_what_is_around_them(spark):
    got = spark.createDataFrame([("ab1cd22",)], "t string").select(matches(F.col("t"), "[0-9]+", context=1).alias("m")).first()["m"]
    assert [tuple(m) for m in got] == [(2, 3, "1", "1", "b", "c"), (5, 7, "22", "22", "d", "")]
