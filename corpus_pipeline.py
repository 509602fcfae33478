"""From raw documents to token files for training.

Poor documents go first, then near copies, then documents that hold benchmark
questions; what is left is mixed to target weights and written as token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm.contamination import without_contamination
from jobtide.llm.mixing import mixed
from jobtide.llm.quality import keep_good
from jobtide.llm.simhash import first_of_each
from jobtide.llm.token_files import token_file_index
from jobtide.session import run_folder
from jobtide.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return first_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the benchmark table."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix; each document's place in them."""
    return token_file_index(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
