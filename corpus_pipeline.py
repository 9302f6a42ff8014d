"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is stored before the
next stage reads it. All but the last return the columns of ``documents``. ``folder`` holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starward.llm.common import stored
from starward.llm.line_spread import drop_widespread_lines
from starward.llm.mixing import mix_sources
from starward.llm.near_dedup import drop_near_duplicates
from starward.llm.packing import pack_documents
from starward.llm.quality_rules import filter_quality
from starward.llm.queries import tokenizer_file
from starward.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return filter_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sources share, and count the characters anew."""
    cleaned = drop_widespread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens, with the tokens themselves."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
