"""From raw documents to packed training sequences, stage by stage.

Each stage is written as Parquet before the next one reads it, so a lost executor or a
stopped run costs one stage at most. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.llm.decontaminate import drop_contaminated
from marketlake.llm.language import UNKNOWN, identify, learn_from_documents
from marketlake.llm.near_dedup import drop_near_duplicates
from marketlake.llm.packing import pack
from marketlake.llm.substrings import remove_repeats
from marketlake.llm.tokens import tokenizer_path
from marketlake.sources.scratch import stored

#: Least share of a text's letters that its main language must have.
MAIN_LANGUAGE = 0.5
#: Python workers that served the stages before are still there while documents are packed, so
#: each may remember fewer words than when packing runs alone.
KNOWN_PIECES = 100_000


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; a missing ``lang`` is filled in."""
    found = docs.withColumn("found", identify(F.col("text"), learn_from_documents(docs)))
    known = (F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= MAIN_LANGUAGE)
    return (found.where(known).withColumn("lang", F.coalesce("lang", "found.lang"))
            .select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages stay in the first document that holds them; emptied documents go."""
    return (remove_repeats(docs).where("n_words > n_removed")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, tokenizer_path(), known_pieces=KNOWN_PIECES)


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
