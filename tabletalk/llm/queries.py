"""Corpus jobs over the stored tables below ``root``, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm import (
    byte_pairs,
    conversation_trie,
    decontamination,
    language,
    personal_data,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
    warc,
)
from tabletalk.llm.common import attach, count_kind, is_held_out, is_learnable, materialise
from tabletalk.sources import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_table(spark, root, "documents"))
    return judged.select("doc.doc_id", *[F.col("measures")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "broken")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds one context window."""
    counted = token_counts.with_token_counts(read_table(spark, root, "documents"),
                                             tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", "over_limit")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.grouped(spark, read_table(spark, root, "documents"))
    return groups.select("doc_id", simhash.as_hex(F.col("fp")).alias("fingerprint"), "component_id")


def _learnable_labels(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that a model may learn from, with their labels where they exist."""
    ids = read_table(spark, root, "documents").select("doc_id").filter(is_learnable(F.col("doc_id")))
    return ids.join(read_table(spark, root, "labels"), "doc_id", "left")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.filter(is_learnable(F.col("doc_id"))))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        language.predicted(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learned from good and unlabelled ones."""
    docs = read_table(spark, root, "documents")
    known = _learnable_labels(spark, root).filter("quality IS NULL OR quality = 1")
    model = quality_model.train(spark, docs, known.select("doc_id", F.col("quality").isNotNull().alias("good")))
    scored = docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        quality_model.scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(spark, docs, _learnable_labels(spark, root))
    scored = docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity.scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of the item that it covers."""
    found = decontamination.find_leaks(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.col("item_id").cast("long").alias("item_id"), "matched", "coverage")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages, then look every address up in the capture index and read it back."""
    manifest = warc.write_archives(spark, read_table(spark, root, "pages"))
    folder, index_files = warc.build_index(spark, manifest)
    captures = warc.find_captures(folder, index_files, manifest)
    return warc.read_records(folder, captures, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the tokens again and return digests of both."""
    encoded = byte_pairs.encode(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", personal_data.all_spans(F.col("text"), personal_data.train(docs)).alias("found"))
    counts = [count_kind(F.col("found.base"), k).alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS[:personal_data.BASE_KINDS])]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.as_text(F.col("found.base")), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("found.spans")).alias("spans"))


# Conversations come in families of this many consecutive ids, which open alike.
FAMILY = 20


def _with_family_opening(convs: DataFrame) -> DataFrame:
    """Each conversation with its first 0 to 3 turns replaced by those of its family's first one.

    The number of turns depends on the id alone.  A family's first conversation may have fewer
    turns or be missing, and what is left of a conversation may be empty.
    """
    first = convs.filter(F.col("conv_id") % FAMILY == 0).select(
        F.col("conv_id").alias("family"), F.slice("turns", 1, 3).alias("opening"))
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    joined = convs.join(first, F.col("conv_id") - F.col("conv_id") % FAMILY == F.col("family"), "left")
    opening = F.coalesce("opening", F.slice("turns", 1, 0))
    return joined.select("conv_id", F.concat(F.slice(opening, 1, shared), F.slice(
        "turns", shared + 1, F.size("turns"))).alias("turns"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations whose families share an opening."""
    convs = conversation_trie.conversations(read_table(spark, root, "conversations"))
    return conversation_trie.trie(spark, _with_family_opening(materialise(spark, convs, "conversations")))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as a code of eight bytes' worth of indexes, with the error it causes and its label's total."""
    coded, books = vector_codes.encode(spark, read_table(spark, root, "embeddings"), keep=("label",))
    coded = materialise(spark, coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    totals = materialise(spark, coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")),
                         "label-errors")
    return attach(coded, totals, "label", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    found = read_table(spark, root, "documents").select("doc_id", secrets.spans(F.col("text")).alias("found"))
    counts = [count_kind(F.col("found"), k).alias(f"n_{name}")
              for k, name in enumerate(secrets.KINDS[:3])]
    return found.select("doc_id", *counts,
                        F.sha2(secrets.as_text(F.filter("found", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
                        secrets.as_text(F.col("found")).alias("spans"))
