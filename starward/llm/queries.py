"""Corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``.

They run the operators of this package over whole tables with production settings. ``folder`` holds
``documents``, ``pages``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Packing and token
counts read tokenizers from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starward.llm.archive import archive_round_trip
from starward.llm.hard_negatives import mine_hard_negatives
from starward.llm.inner_product import top_inner_products
from starward.llm.language_model import score_texts
from starward.llm.line_spread import drop_widespread_lines
from starward.llm.mixing import plan_mix
from starward.llm.near_dedup import simhash_components
from starward.llm.packing import pack_documents
from starward.llm.page_wrapper import extract_main_text
from starward.llm.quality_classifier import fit_quality, quality_score
from starward.llm.quality_rules import judge_quality
from starward.llm.token_counts import token_count
from starward.llm.whitening import whiten
from starward.sources.tables import read_table


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in ``folder``, by default the byte-level BPE one in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _id_remainder(divisor: int) -> Column:
    """Splits documents into folds by the CRC-32 of their id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from training."""
    return score_texts(read_table(spark, folder, "documents"), _id_remainder(7) == 2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a round trip through the content-addressed archive."""
    records = archive_round_trip(read_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    found = simhash_components(read_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return drop_widespread_lines(read_table(spark, folder, "documents"), counts=True)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with sources weighted 1, 2, 3 in turn."""
    plan = plan_mix(read_table(spark, folder, "documents"), weights=(1, 2, 3), most=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, folder, "documents"), keep=["doc_id"])
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    return judged.select("doc_id", *[f"quality.{name}" for name in first])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by a classifier that never saw a quarter of the labels."""
    held_out = _id_remainder(4) == 2
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three hard negatives for each of the five nearest positives of every fiftieth vector.

    Every seventh vector's label moves on by one, so that labels and neighbourhoods don't coincide.
    """
    vectors = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), "vec_id % 50 = 0", positives=5, negatives=3, window=(50, 95))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every vector, one row each."""
    done = whiten(read_table(spark, folder, "embeddings"), components=8)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    listed = done.select("vec_id", "n", "deviation", "identity_error", each)
    first = ["vec_id", (F.col("at") + 1).alias("component"), "n", "deviation"]
    return listed.select(*first, "c.whitened", "c.explained", "identity_error")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    count = token_count(F.col("text"), tokenizer_file(name="word_bpe_49k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = read_table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
