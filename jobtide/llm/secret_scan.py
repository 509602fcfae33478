"""Secrets in texts.

Known shapes (assignments to password-like names, access key ids, long hex
strings) are found by pattern. Keys without a known shape give themselves away
by being random. So every other long string is tested as a sample of the
alphabet it seems to be written in: are its characters spread evenly
(chi-squared), do high and low ones alternate as by chance (runs), and is each
independent of the one before (serial correlation)?

Ordinary writing also passes such tests more or less, the shorter the better. So
each string is held against writing of its length: how likely is it that this
scores as low? Of these chances, false discoveries are controlled over the whole
corpus, so one clearly random key is reported whatever else there is.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.spans import let, matches
from jobtide.session import run_folder
from jobtide.sources.tables import read_table

#: Kind, pattern, the group whose length counts, and its least length.
KNOWN = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # These two match whole runs, so the least length can stand in the pattern.
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
LETTERS = "A-Za-z0-9+/_-"
LONG = rf"(?<![{LETTERS}])[{LETTERS}]{{24,}}"  # shorter ones say too little
#: Encodings by the characters they use, the narrowest first.
ALPHABETS = [
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.ascii_letters,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
    string.digits + string.ascii_letters + "+/-_",
]
#: The share of ordinary strings among reported ones that is put up with.
FALSE_SHARE = 0.05
#: The lengths at which ordinary writing is measured: half powers of two, up to
#: the last.
LENGTHS = range(8, 19)


def _at_least(size: int):
    return lambda m: F.char_length(m["part"]) >= size


def _spans(matches: Column, rank: int, kind: str) -> Column:
    return F.transform(
        matches, lambda m: F.struct(m["at"].alias("at"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    )


def _score(value: Column) -> Column:
    """How far a string is from random: the squared deviations, in standard
    errors, of the three tests summed up. Steps bind what later ones use more
    than once."""

    def written(letters: str) -> Column:
        """The alphabet, and the string with 0 for its lower half and 1 for the upper."""
        half = len(letters) // 2
        return F.struct(F.lit(letters).alias("alphabet"), F.translate(value, letters, "0" * half + "1" * half).alias("halves"))

    narrowest = written(ALPHABETS[-1])
    for letters in reversed(ALPHABETS[:-1]):
        others = "[^" + letters.replace("-", r"\-") + "]"
        narrowest = F.when(~value.rlike(others), written(letters)).otherwise(narrowest)
    total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda a, x: a + of(x))
    fewer = lambda text, part, left: F.octet_length(text) - F.octet_length(F.replace(text, part, F.lit(left)))
    place = lambda s, c: F.call_function("instr", s["alphabet"], c)

    def counted(s: Column) -> Column:
        letters = F.transform(F.array_distinct(F.split(value, "")), lambda c: F.struct(fewer(value, c, "").cast("double").alias("n"), place(s, c).alias("at")))
        return let(letters, lambda found: let(F.transform(F.split(value, ""), lambda c: place(s, c)), lambda codes: tests(s, found, codes)))

    def tests(s: Column, found: Column, codes: Column) -> Column:
        k, n = F.char_length(s["alphabet"]).cast("double"), F.size(codes).cast("double")
        chi = total(found, lambda c: c["n"] * c["n"]) * k / n - n
        even = (F.cbrt(chi / (k - 1)) - (1 - 2 / (9 * (k - 1)))) / F.sqrt(2 / (9 * (k - 1)))
        ups = fewer(s["halves"], F.lit("1"), "").cast("double")
        turns = fewer(s["halves"], F.lit("01"), "0") + fewer(s["halves"], F.lit("10"), "1")
        expected = 2 * ups * (n - ups) / n
        spread = expected * (expected - 1) / (n - 1)
        runs = F.when(spread > 0, (turns - expected) / F.sqrt(spread)).otherwise(F.sqrt(n))
        pairs = F.transform(codes, lambda x, i: x * F.coalesce(F.get(codes, i + 1), F.lit(0)))
        sums = F.struct(total(found, lambda c: c["n"] * c["at"]).alias("one"), total(pairs, lambda x: x).alias("next"))

        def serial(v: Column) -> Column:
            mean = v["one"] / n
            apart = total(found, lambda c: c["n"] * (c["at"] - mean) * (c["at"] - mean))
            ends = codes[0] + F.get(codes, F.size(codes) - 1)
            following = v["next"] - mean * (2 * v["one"] - ends) + (n - 1) * mean * mean
            return F.when(F.size(found) > 1, F.pow(following / apart, 2) * n).otherwise(n)

        return F.pow(F.greatest(even, F.lit(0.0)), 2) + F.pow(runs, 2) + let(sums, serial)

    return let(narrowest, counted)


def _length_class(size: Column) -> Column:
    return F.least(F.floor(2 * F.log2(size)), F.lit(LENGTHS[-1])).cast("int")


def _ordinary(texts: DataFrame) -> dict[int, tuple[float, float]]:
    """How ordinary writing scores, by length: the middle of the logarithms, and
    how far a standard deviation below it lies, by the lowest 5 or 1 in 100.
    All letters of all texts count once, but for long strings, which are what is
    held against it: each text is cut into pieces of every length in turn."""
    sizes = [int(2 ** (c / 2)) for c in LENGTHS]
    letters = F.regexp_replace("text", f"{LONG}|[^{LETTERS}]+", "")
    rounds = texts.select(F.explode(F.regexp_extract_all(letters, F.lit(f".{{1,{sum(sizes)}}}"), F.lit(0))).alias("t"))
    pieces = rounds.select(F.explode(F.array(*[F.substring("t", sum(sizes[:i]) + 1, size) for i, size in enumerate(sizes)])).alias("piece"))
    pieces = pieces.where(F.char_length("piece") >= sizes[0])
    scores = pieces.select(_length_class(F.char_length("piece")).alias("length"), F.round(F.log1p(_score(F.col("piece"))), 3).alias("x"))
    counts = scores.groupBy("length", "x").agg(F.count(F.lit(1)).alias("n"))
    low = F.percentile("x", F.array(F.lit(0.5), F.lit(0.05), F.lit(0.01)), F.col("n"))
    rows = counts.groupBy("length").agg(low.alias("q"), F.sum("n").alias("n")).collect()
    return {r["length"]: (r["q"][0], max((r["q"][0] - r["q"][1]) / 1.645, (r["q"][0] - r["q"][2]) / 2.326, 0.05)) for r in rows if r["n"] >= 20}


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id_column and spans, an array of (at, rank, kind, end) in
    order: begin and end in characters, end exclusive, rank the kind's place
    in KNOWN, and kind "random" for strings that only the tests found. Those
    don't overlap any other span.

    Texts are searched whole. A null text has no spans. Repeated rows repeat
    their result; an empty table gives an empty one. What was found is written
    to a run folder. The driver gets counts of the strings' chances. How ordinary
    writing scores is measured on all texts; lengths of which they give fewer
    than 20 pieces are judged like the longest that was measured. Where none was,
    no string counts as random."""
    spark = docs.sparkSession
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("id"), text.alias("text"))
    found = rows.select(
        "id", *[matches(F.col("text"), p, g, context=0).alias(k) for k, p, g, _ in KNOWN], matches(F.col("text"), LONG, context=0).alias("long")
    )
    known = F.concat(*[_spans(F.filter(k, _at_least(least)), i, k) for i, (k, _, _, least) in enumerate(KNOWN)])
    ordinary = _ordinary(rows)
    below = lambda c: ordinary.get(c) or next((ordinary[k] for k in reversed(LENGTHS) if k in ordinary and k <= c), (0.0, 1.0))
    measured = F.array(*[F.array(*map(F.lit, below(c))) for c in LENGTHS])

    def deviation(m: Column) -> Column:
        """In standard deviations below ordinary writing, by tenths."""
        of = F.get(measured, _length_class(F.char_length(m["value"])) - LENGTHS[0])
        return let(of, lambda q: F.floor(10 * (q[0] - F.log1p(_score(m["value"]))) / q[1]).cast("int"))

    scored = found.select(
        "id",
        F.array_sort(known).alias("known"),
        F.transform("long", lambda m: F.struct(m["at"].alias("at"), m["end"].alias("end"), deviation(m).alias("deviation"))).alias("long"),
    )
    path = run_folder(spark, "secrets")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    counts = scored.select(F.explode("long.deviation").alias("deviation")).where("deviation > 0").groupBy("deviation").count().collect()
    tested = scored.agg(F.sum(F.size("long"))).first()[0] or 0
    least = _least_deviation([tuple(r) for r in counts], tested)
    apart = lambda m: ~F.exists("known", lambda s: (s["at"] < m["end"]) & (m["at"] < s["end"]))
    random = F.filter("long", lambda m: (m["deviation"] >= least) & apart(m))
    return scored.select(F.col("id").alias(id_column), F.array_sort(F.concat("known", _spans(random, len(KNOWN), "random"))).alias("spans"))


def _least_deviation(counts: list[tuple[int, int]], tested: int) -> int:
    """The deviation, in tenths, from which on strings are reported: the least at
    which chance explains FALSE_SHARE of them at most (Benjamini and Hochberg).
    counts: deviations with their numbers of strings."""
    least, reported = 1 << 30, 0
    for deviation, n in sorted(counts, reverse=True):
        reported += n
        if math.erfc(deviation / 10 / math.sqrt(2)) / 2 * tested <= FALSE_SHARE * reported:
            least = deviation
    return least


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each known kind, all spans as
    kind:begin:end, and a checksum of the known ones."""
    found = find_secrets(read_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["at"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in KNOWN],
        F.sha2(joined(F.filter("spans", lambda s: s["rank"] < len(KNOWN))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
