"""Quality filtering by weak supervision.

Several simple rules look at each document and vote good, bad or abstain. No
labels are needed: expectation-maximisation over all documents' votes estimates
how far each vote of each rule can be trusted, and a document is kept if the
probability that it is good, given its votes, is at least one half. So one
trustworthy warning can reject a document while a careless rule can't."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.words import words
from jobtide.session import run_folder
from jobtide.sources.tables import read_table

#: Words per window for repeated passages.
WINDOW = 8
#: Documents of fewer words, or with more than this percentage of their words
#: in repeated passages, are refused whatever the votes.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: What is expected of a rule before any votes are seen, as if this many good and
#: poor documents had been judged: the shares of them that it warns of.
IMAGINED, UNFOUNDED, FOUNDED = 20, 0.01, 0.25
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stops", "n_exclaims", "n_letters"]


def with_counts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """docs as one struct column doc (of the columns keep, or all) and the
    long columns COUNTS, taken from the whole text; null counts as empty.

    All columns are built-in expressions over one row, so nothing is shuffled."""
    doc = F.struct(*[docs[c] for c in keep]) if keep else F.struct("*")
    step = docs.select(doc.alias("doc"), F.coalesce(docs[text], F.lit("")).alias("text"))
    step = step.select("doc", "text", words(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    last = F.size("words") - WINDOW
    # Arrays that are used more than once are columns of their own, so that each is computed once.
    step = step.select(
        "*",
        F.when(
            last > 0,
            F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.col("words")[i + k] for k in range(WINDOW)])),
        ).alias("windows"),
        F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("filled"),
    )
    step = step.select(
        "*",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("sorted"),
    )
    same = lambda x, i: F.get(F.col("sorted"), i)["h"] == x["h"]
    step = step.select(
        "*",
        F.array_sort(
            F.transform(
                F.filter("sorted", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False))),
                lambda x: x["i"],
            )
        ).alias("starts"),
    )
    covered = F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), i + 1), at + WINDOW) - at))
    return step.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("filled").cast("long").alias("n_lines"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[.!?]")).cast("long").alias("n_stops"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclaims"),
        F.regexp_count("text", F.lit(r"\p{L}")).cast("long").alias("n_letters"),
    )


def rules() -> dict[str, Column]:
    """Each rule's vote from the counts: 1 good, -1 bad, 0 abstains. Most defects
    show in two of them, such as symbols and few letters, or capitals and
    exclamation marks: agreement tells trustworthy rules from careless ones."""
    n, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars"))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    def least(share: Column, good: float, bad: float) -> Column:
        return vote(share <= good, share >= bad)

    length = F.col("word_chars") / n
    return {
        "length": vote(F.col("n_words") >= 50, F.col("n_words") < LEAST_WORDS),
        "word_length": vote(length.between(3, 10), ~length.between(2, 15)),
        "symbols": least(F.col("n_symbols") / n, 0.02, 0.15),
        "letters": least(1 - F.col("n_letters") / chars, 0.08, 0.12),
        "lines": least(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.05, 0.3),
        "repetition": least(F.col("n_repeat_words") / n, 0.05, 0.3),
        "capitals": least(F.col("n_capitals") / chars, 0.1, 0.3),
        "exclamations": least(F.col("n_exclaims") / n, 0.05, 0.2),
        "sentences": vote((F.col("n_stops") / n).between(0.01, 0.4), (F.col("n_stops") == 0) & (n >= 50)),
    }


def fit(votes: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Estimate trust in votes by expectation-maximisation.

    votes has each pattern of votes with its number of documents. Returns the
    log-odds that a document is good before any vote, and per rule what each
    vote adds to them. A good vote never counts against a document nor a bad
    one for it, and abstaining adds nothing.

    The search begins with documents of two warnings as poor and those of one
    as undecided. A rule whose warnings no other rule shares then comes to count
    for little, however many documents it warns of. What is expected of rules
    weighs as much as IMAGINED documents, so that votes soon outweigh it."""
    if not votes:
        return 0.0, []
    width, total = len(votes[0][0]), sum(n for _, n in votes)
    good = [1 - min(pattern.count(-1), 2) / 2 for pattern, _ in votes]
    for _ in range(rounds):
        kept = sum(g * n for g, (_, n) in zip(good, votes, strict=True))
        prior = math.log((kept + 1) / (total - kept + 1))
        adds = []
        for rule in range(width):
            cast = dict.fromkeys((0, 1), float(IMAGINED))
            warned = {1: UNFOUNDED * IMAGINED, 0: FOUNDED * IMAGINED}
            for g, (pattern, n) in zip(good, votes, strict=True):
                for of, share in ((1, g), (0, 1 - g)):
                    cast[of] += share * n * (pattern[rule] != 0)
                    warned[of] += share * n * (pattern[rule] == -1)
            bad = {of: warned[of] / cast[of] for of in (0, 1)}
            adds.append({-1: min(math.log(bad[1] / bad[0]), 0.0), 0: 0.0, 1: max(math.log((1 - bad[1]) / (1 - bad[0])), 0.0)})
        score = [prior + sum(a[v] for a, v in zip(adds, pattern, strict=True)) for pattern, _ in votes]
        good = [1 / (1 + math.exp(-max(-700.0, s))) for s in score]
    return prior, adds


def judge(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """docs as a struct column doc (the columns keep, or all), the counts
    COUNTS, base_failed, p_good (the probability of being good) and kept.

    A null or empty text has no words and is refused. Repeated rows are judged
    alike. An empty table gives an empty result. Counts are written to a run
    folder once, then voted on; the driver gets one row per pattern of votes,
    3 to the power of the number of rules at most."""
    spark = docs.sparkSession
    path = run_folder(spark, "quality")
    ballot = rules()
    with_counts(docs, text, keep).write.parquet(path)
    counted = spark.read.parquet(path)
    patterns = counted.select(*[v.alias(k) for k, v in ballot.items()]).groupBy(*ballot).count().collect()
    prior, adds = fit([(tuple(row[:-1]), row[-1]) for row in sorted(patterns)])
    score = F.lit(prior)
    for rule, odds in zip(ballot.values(), adds, strict=False):
        score = score + F.when(rule == 1, odds[1]).when(rule == -1, odds[-1]).otherwise(0.0)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = counted.select("*", failed.alias("base_failed"), (1 / (1 + F.exp(-score))).alias("p_good"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of docs that judge() keeps, with the columns of docs."""
    return judge(docs).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge(read_table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )
