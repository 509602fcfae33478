"""Benchmark questions in training documents, even with other names and numbers.

Words become templates: numbers, names and units turn into typed placeholders,
all else is lower-cased without punctuation. Windows of template words are
hashed and joined with those of the benchmark. Where enough of them match, the
words are compared one by one. A document holds an item if it repeats 13 words in a
row, or if as many fit the template and each name or unit of the item stands
for the same one as long as the words go on to fit. Where an item has hardly any plain
words, such as a list of names, only the words themselves count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.words import words
from jobtide.session import run_folder
from jobtide.sources.tables import read_table

#: Template words per window, and how many of them must be plain words; others are compared literally.
WINDOW, PLAIN = 8, 3
#: Windows in a row that an item must share with a document: 13 words.
IN_A_ROW = 6
#: Rows up to which a table is sent to every executor; beyond, both sides are shuffled.
SMALL = 100_000
UNITS = """
    % $ cent cents celsius cm day days degrees dollar dollars euro euros fahrenheit feet foot ft g gallon gallons gram
    grams hour hours inch inches kg kilogram kilograms kilometer kilometers km kmh l lb lbs liter liters m meter meters
    mile miles minute minutes ml mm month months mph ounce ounces percent pound pounds second seconds week weeks yard
    yards year years
""".split()


def _value(word: Column) -> Column:
    """A word as slots compare it: lower case, without punctuation around it."""
    return F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}$%]+|[^\p{L}\p{N}$%]+$", "")


def _template(word: Column) -> Column:
    """A word's place in the template: a placeholder, or the word itself."""
    return (
        F.when(word.rlike(r"\p{N}"), "<number>")
        .when(word.rlike(r"^[^\p{L}]*\p{Lu}"), "<name>")
        .otherwise(_value(word))
    )


def _units(template: Column) -> Column:
    return F.when(template.isin(UNITS), "<unit>").otherwise(template)


def _windows(texts: DataFrame, kinds: bool = False) -> DataFrame:
    """id, at and hash of each window of texts (id, text), and with kinds whether it is
    literal: with fewer than PLAIN plain words, the words themselves are hashed."""
    rows = texts.select("id", words(F.col("text")).alias("words"))
    rows = rows.select("id", "words", F.transform("words", _template).alias("plain"))
    rows = rows.select("id", "words", F.transform("plain", _units).alias("t"))
    rows = rows.select("*", F.transform("t", lambda w: w.startswith("<").cast("int")).alias("slots"))
    last = F.size("t") - WINDOW
    of = lambda field, i: [F.col(field)[i + k] for k in range(WINDOW)]

    def window(i: Column) -> Column:
        literal = sum(of("slots", i), F.lit(0)) > WINDOW - PLAIN
        # Few windows are literal, so their words are only prepared here.
        hashed = F.when(literal, F.xxhash64(*map(_value, of("words", i)))).otherwise(F.xxhash64(*of("t", i)))
        return F.struct(hashed.alias("hash"), *[literal.alias("literal")] * kinds)

    found = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window))
    return rows.select("id", F.posexplode(found).alias("at", "window")).select("id", "at", "window.*")


def _needed(items: DataFrame) -> DataFrame:
    """Per item, how many windows match at least wherever IN_A_ROW in a row do,
    or all of a shorter item. Literal ones may not, as names can be replaced."""
    item = Window.partitionBy("item_id")
    row = item.orderBy("place").rangeBetween(0, IN_A_ROW - 1)
    counted = items.select(
        "item_id", "place", F.max("place").over(item).alias("last"), F.sum((~F.col("literal")).cast("int")).over(row).alias("free"), F.count("*").over(row).alias("all")
    )
    whole = (F.col("place") == 0) | (F.col("place") + IN_A_ROW - 1 <= F.col("last"))
    least = F.least(F.when(F.col("free") > 0, F.col("free")).otherwise(F.col("all")), F.lit(IN_A_ROW))
    return counted.where(whole).groupBy("item_id").agg(F.min(least).alias("needed"))


def _sent(table: DataFrame) -> DataFrame:
    """table, marked to be sent to every executor if it is small."""
    return F.broadcast(table) if table.limit(SMALL + 1).count() <= SMALL else table


def _compared(pair: Column) -> Column:
    """A word of an item (a) and the one in its place (b): whether they are the
    same, whether they fit one template, and the values to compare elsewhere."""
    a, b, kind = _value(pair["a"]), _value(pair["b"]), _units(_template(pair["a"]))
    return F.struct(
        (a == b).alias("same"),
        ((a == b) | (kind == _units(_template(pair["b"])))).alias("fits"),
        kind.isin("<name>", "<unit>").alias("lasting"),
        (~kind.startswith("<")).alias("plain"),
        a.alias("asked"),
        F.concat_ws(" ", a, b).alias("both"),
    )


def _runs(pairs: Column, field: str, least: Column) -> Column:
    """The unbroken runs of at least so many pairs for which field is true."""
    places = F.filter(F.transform(pairs, lambda p, i: F.when(~p[field], i)), lambda i: i.isNotNull())
    breaks = F.array(F.concat(F.array(F.lit(-1)), places, F.array(F.size(pairs))))
    gaps = F.transform(breaks, lambda b: F.transform(b, lambda at, i: F.struct(at.alias("at"), (F.get(b, i + 1) - at - 1).alias("size"))))[0]
    return F.transform(F.filter(gaps, lambda g: g["size"] >= least), lambda g: F.slice(pairs, g["at"] + 2, g["size"]))


def _consistent(run: Column) -> Column:
    """Whether each name and unit of the item has one counterpart in a run that
    has plain words to tell it by. Numbers are free, as equal ones may be so by chance."""
    lasting = F.filter(run, lambda p: p["lasting"])
    distinct = lambda field: F.size(F.array_distinct(F.transform(lasting, lambda p: p[field])))
    return (distinct("asked") == distinct("both")) & (F.size(F.filter(run, lambda p: p["plain"])) >= PLAIN)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which documents hold which items of benchmark (item_id, text).

    One row per pair: id_column, item_id, n_windows (of the item, found at one
    distance) and n_changed (different slots whose value isn't the item's). Whole texts are
    searched. Null and empty texts hold nothing; items of fewer than
    WINDOW + IN_A_ROW - 1 words must be found whole, and those of fewer than
    WINDOW words are too short to be told from ordinary phrases and are never
    found. Documents with a null id can't be named and are left out. Repeated rows
    give one row per pair. Either table may be empty.

    A document's windows meet only the benchmark's; of what matches, counts are
    summed up before they are shuffled. Texts are read again only for
    documents that have candidates."""
    spark = docs.sparkSession
    texts = docs.where(docs[id_column].isNotNull()).select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    path = run_folder(spark, "contamination")
    asked = benchmark.where("item_id is not null").select(F.col("item_id").alias("id"), "text")
    _windows(asked, kinds=True).select(F.col("id").alias("item_id"), F.col("at").alias("place"), "hash", "literal").distinct().write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    needed = _needed(items)
    found = _windows(texts).join(_sent(items.drop("literal")), "hash")
    shifts = found.groupBy("id", "item_id", (F.col("at") - F.col("place")).alias("shift")).agg(F.count_distinct("place").alias("n_windows"))
    shifts.join(needed, "item_id").where("n_windows >= needed").drop("needed").write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")
    # What stands in the item and in the document, word by word.
    there = texts.join(_sent(candidates), "id").select("*", words(F.col("text")).alias("words")).drop("text")
    both = there.join(asked.select(F.col("id").alias("item_id"), words(F.col("text")).alias("asked")), "item_id")
    begin = F.greatest(F.lit(0), -F.col("shift"))
    length = F.least(F.size("asked"), F.size("words") - F.col("shift")) - begin
    zipped = F.arrays_zip(F.slice("asked", begin + 1, length).alias("a"), F.slice("words", begin + F.col("shift") + 1, length).alias("b"))
    compared = both.select("id", "item_id", "n_windows", F.least(F.size("asked"), F.lit(WINDOW + IN_A_ROW - 1)).alias("least"), F.transform(zipped, _compared).alias("pairs"))
    held = F.filter(
        _runs(F.col("pairs"), "fits", F.col("least")), lambda run: _consistent(run) | (F.size(_runs(run, "same", F.col("least"))) > 0)
    )
    changed = F.size(F.array_distinct(F.transform(F.filter(F.flatten("held"), lambda p: ~p["same"]), lambda p: p["both"])))
    return (
        compared.select("id", "item_id", "n_windows", held.alias("held"))
        .where(F.size("held") > 0)
        .groupBy(F.col("id").alias(id_column), "item_id")
        .agg(F.max("n_windows").alias("n_windows"), F.min(changed).alias("n_changed"))
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of docs that hold no item of benchmark, with all columns."""
    found = find_contamination(docs, benchmark, id_column, text_column).select(id_column).distinct()
    return docs.join(found, id_column, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
