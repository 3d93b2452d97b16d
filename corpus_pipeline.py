"""Prepare a corpus for training: keep identified languages, drop near duplicates and
benchmark text, mask secrets, and pack what is left into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.config import work_folder
from statemint.llm import decontaminate, language, neardup, packing, secrets
from statemint.session import ship_package


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a clear language go."""
    return language.keep_identified(docs, language.train_language_codes(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return neardup.keep_one_per_class(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontaminate.remove_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their length in characters kept true."""
    masked = secrets.mask_secrets(docs)
    length = F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify), ("near_duplicates", deduplicate), ("benchmark_text", decontaminated), ("secrets", mask),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    ship_package(spark)
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
