"""Prepare the documents table for training: filter, de-duplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, root), with ``root`` the folder of the stored tables, and
returns the documents it keeps.  ``run`` stores every stage's result before the next one
reads it, so a restart or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm import byte_pairs, decontamination, personal_data, quality_rules, simhash
from tabletalk.llm.common import materialise
from tabletalk.llm.queries import tokenizer_file
from tabletalk.sources import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a quality rule; null and empty texts break one."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; repeated rows and texts without words are such groups."""
    return simhash.drop_near_duplicates(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts contain none."""
    return decontamination.drop_contaminated(spark, docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; null texts stay null, and the length column follows the new text."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every row, repeated ones too, with a digest of the text they decode to; a null text is empty."""
    encoded = byte_pairs.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the encoded corpus."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
