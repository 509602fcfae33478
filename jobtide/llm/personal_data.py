"""Personal data in texts.

Mail addresses, IP addresses, card numbers and international phone numbers are
found by pattern and checked. Other strings that may be personal (numbers of many
shapes, bank accounts, street addresses, disguised mail addresses) are proposed
freely, and boosted trees judge each by its form and the words around it. The
trees learn from made-up lines; on lines that were held back, a threshold is set
for each kind of proposal at which nearly all that it lets through is personal."""

from __future__ import annotations

import random
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.spans import let, matches
from jobtide.sources.tables import read_table

# Quantifiers with a second + never give back what they took, which these
# patterns don't need; long runs of digits or letters then take no longer.
_NAME = "[A-Za-z0-9._%+-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
KNOWN = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be personal besides. The first that matches at a place takes it.
PROPOSED = {
    "contact": r"[A-Za-z0-9._-]{1,64}\x20?[\[(](?:at|@)[\])]\x20?[A-Za-z0-9-]{1,64}(?:\x20?[\[(]?(?:dot|\.)[\])]?\x20?[A-Za-z]{2,20}){1,4}",
    "account": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
    "address": r"\b[0-9]{1,5}\x20(?:[A-Z][a-z]{1,20}\x20){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Way|Court)\b",
    "number": r"\(?[0-9](?:[\x20()./-]{0,2}[0-9]){5,}+",
}
PERSONAL = r"(?i)\b(ssn|social|security|tax|passport|licen[cs]e|account|iban|bank|phone|tel|call|mobile|cell|fax|reach|born|birth|dob|card|visa|credit|patient|insurance|lives?|address|home|contact|mail|write|reach|my|her|his)\b"
OTHER = r"(?i)\b(order|invoice|isbn|issn|serial|part|version|pages?|lines?|figures?|table|case|model|build|tracking|price|sum|total|population|published|released|years?|commit|id|ref|item|museum|between|updated)\b"

#: Made-up lines that the trees learn from: # is a digit, ^ a capital letter.
PERSONAL_LINES = """
my social security number is ###-##-####|ssn ###-##-####|her ssn: ### ## ####|tax id ##-#######|call me at ###-###-####|phone (###) ###-####
tel. ### ### ####|reach her on ###.###.####|mobile 0### #######|fax ###-####-####|he was born on ##/##/19##|date of birth ##.##.19##|dob: 19##-##-##
passport #########|passport no. ########|bank account ##########|account number: ########|credit card #### #### #### ####|my visa ################
driver's license ########|insurance ###-###-###|patient ########|iban DE## #### #### #### #### ##|bank account GB## ^^^^ #### #### #### ##|iban FR##############
she lives at ## Green Hill Road|home address: ### Mill Street|address #### North Lake Avenue|write to me: jo.brown [at] example [dot] com|contact ann (at) mail.example.com
"""
OTHER_LINES = """
order ##########|order no. ###-#######-#######|invoice ########|isbn 978-#-###-#####-#|issn ####-####|part ###-####-##|serial ################|version ##.##.####|build ##########
published ##/##/20##|released ##.##.20##|updated 20##-##-##|tracking ################|a sum of ### ### ###|total ######.##|population ## ### ###|pages ####-####|lines ###-####
between ####-####|id ################|################|############|### ### ###|#######|#########|case ##/#####|model ^^## #### #### ####|item ^^## ^### #### ####|##########
the museum at ## Old Mill Street|figures #### #### ####|ref ########|commit ########|price ######|table #.#.#.#.#.#.#|year 20##/20##
"""
PROSE = "the a of and to we that it is on then some when river table green late found over many small word said new two more time".split()
#: Lines that the trees learn from and are tried on, and the share held back.
LINES, HELD_BACK = 4000, 0.3
#: The least share of personal data in what a threshold lets through.
PRECISION = 0.98


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a number's check digit is right."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    one = lambda c, i: let(c.cast("int"), lambda d: F.when(i % 2 == 1, doubled(d)).otherwise(d))
    return F.aggregate(F.transform(F.split(F.reverse(number), ""), one), F.lit(0), add) % 10 == 0


def is_known(kind: str, value: Column) -> Column:
    """Whether a match of a known kind's pattern is one."""
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}\z")
    if kind == "card":
        return F.when(F.char_length(value) < 13, F.lit(False)).otherwise(let(digits(value), lambda d: F.char_length(d).between(13, 19) & luhn(d)))
    return F.char_length(digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _features(m: Column) -> Column:
    value, number = m["value"], digits(m["value"])
    tests = [
        value.rlike(r"^[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}\z"),
        value.rlike(r"^\(?[0-9]{3,4}\)?[ .-][0-9]{3}[ .-][0-9]{4}\z"),
        value.rlike(r"^(19[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]{2}[-/.][0-9]{2}[-/.]19[0-9]{2})\z"),
        F.char_length(number).between(13, 19) & luhn(number),
        m["before"].rlike(PERSONAL),
        m["before"].rlike(OTHER),
        m["before"].rlike(r"[\p{L}\p{N}_=/#$€£-]\z"),
        m["after"].rlike(r"^([\p{L}_=/%-]|[.,]?[0-9])"),
    ]
    counts = [F.char_length(number), F.char_length(value), F.char_length(value) - F.char_length(F.regexp_replace(value, r"[^\p{L}0-9]", ""))]
    return F.array(*[F.coalesce(t.cast("double"), F.lit(0.0)) for t in [*tests, *counts]])


def _proposals(text: Column) -> Column:
    """What may be personal and is of no known kind: at, end, kind, features."""
    # Known kinds come first, so that no proposal is made of a part of one.
    every = "|".join([KNOWN["email"], KNOWN["phone"], KNOWN["ip"], *PROPOSED.values()])
    kind = lambda v: reduce(lambda rest, k: F.when(v.rlike(rf"^(?:{PROPOSED[k]})\z"), F.lit(k)).otherwise(rest), reversed(PROPOSED), F.lit(None).cast("string"))
    known = lambda v: reduce(lambda a, b: a | b, [v.rlike(rf"^(?:{KNOWN[k]})\z") & is_known(k, v) for k in KNOWN])
    new = F.filter(matches(text, every), lambda m: ~known(m["value"]))
    return F.filter(
        F.transform(new, lambda m: F.struct(m["at"].alias("at"), m["end"].alias("end"), kind(m["value"]).alias("kind"), _features(m).alias("features"))),
        lambda m: m["kind"].isNotNull(),
    )


def _tree(node, features: Column) -> Column:
    """A fitted tree as a column."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    left = features[split.featureIndex()] <= split.threshold()
    return F.when(left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def of_kind(kind: str):
    return lambda span: span["kind"] == kind


class Judge:
    """Boosted trees that tell personal data from what only looks like it. They
    are fitted to LINES made-up lines, the same ones each time."""

    def __init__(self, spark: SparkSession):
        draw = random.Random(11)
        rows = []
        for i in range(LINES):
            label = i % 2
            line = draw.choice([x for row in (OTHER_LINES, PERSONAL_LINES)[label].split("\n") for x in row.split("|") if x])
            line = "".join(draw.choice("0123456789") if c == "#" else draw.choice("ABCDEFGHKLMN") if c == "^" else c for c in line)
            around = [" ".join(draw.choices(PROSE, k=draw.randint(0, 6))) for _ in range(2)]
            rows.append((float(label), draw.random() < HELD_BACK, f"{around[0]} {line} {around[1]}."))
        lines = spark.createDataFrame(rows, "label double, held boolean, text string")
        found = lines.select("label", "held", F.explode(_proposals(F.col("text"))).alias("m")).select("label", "held", "m.kind", "m.features").coalesce(1).cache()
        train = found.where("not held").select("label", array_to_vector("features").alias("features"))
        self.model = GBTClassifier(maxIter=15, maxDepth=4, seed=1).fit(train)
        scored = found.where("held").select("kind", "label", self.score(F.col("features")).alias("score")).collect()
        found.unpersist()
        self.limits = {}
        for kind in PROPOSED:
            ranked = sorted(((r["score"], r["label"]) for r in scored if r["kind"] == kind), reverse=True)
            right = 0
            for n, (score, label) in enumerate(ranked, start=1):
                right += label
                if right >= PRECISION * n and (n == len(ranked) or ranked[n][0] < score):
                    self.limits[kind] = score

    def score(self, features: Column) -> Column:
        trees = [w * _tree(t._java_obj.rootNode(), features) for w, t in zip(self.model.treeWeights, self.model.trees, strict=True)]
        return reduce(add, trees)

    def personal(self, proposal: Column) -> Column:
        """Whether a proposal's score reaches the threshold of its kind."""
        limit = reduce(lambda rest, k: F.when(proposal["kind"] == k, F.lit(self.limits[k])).otherwise(rest), self.limits, F.lit(float("inf")))
        return self.score(proposal["features"]) >= limit


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id_column and spans, an array of (rank, at, kind, end) in
    order of rank, the kind's place among KNOWN and then PROPOSED, and of place;
    at and end count characters, end exclusive. Spans of different kinds may
    overlap.

    Texts are searched whole and stay where they are: nothing is shuffled. A null
    text has no spans; repeated rows repeat their result, an empty table gives an
    empty one, and other columns are ignored."""
    judge = Judge(docs.sparkSession)
    text = F.coalesce(docs[text_column], F.lit(""))
    checked = lambda kind: lambda m: is_known(kind, m["value"])
    span = lambda rank, kind: lambda m: F.struct(F.lit(rank).alias("rank"), m["at"].alias("at"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    known = [F.transform(F.filter(matches(text, p, context=0), checked(k)), span(i, k)) for i, (k, p) in enumerate(KNOWN.items())]
    proposed = F.filter(_proposals(text), judge.personal)
    by_kind = [F.transform(F.filter("proposed", of_kind(k)), span(i, k)) for i, k in enumerate(PROPOSED, start=len(KNOWN))]
    rows = docs.select(docs[id_column].alias("id"), F.concat(*known).alias("known"), proposed.alias("proposed"))
    return rows.select(F.col("id").alias(id_column), F.concat("known", *by_kind).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: how much of each known kind, all spans as
    kind:begin:end, and a checksum of the known ones."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["at"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", of_kind(k))).cast("long").alias(f"n_{k}") for k in KNOWN],
        F.sha2(joined(F.filter("spans", lambda s: s["rank"] < len(KNOWN))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
