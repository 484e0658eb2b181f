"""The corpus jobs over stored tables, and the pipeline over small made-up ones."""

import hashlib

import pytest

import corpus_pipeline
from tabletalk.llm import queries

ONE_ROW_PER_DOCUMENT = {
    queries.document_near_duplicates: ["doc_id", "fingerprint", "component_id"],
    queries.document_languages: ["doc_id", "held_out", "lang_pred", "score"],
    queries.document_tokens: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    queries.document_quality_scores: ["doc_id", "held_out", "score", "predicted"],
    queries.document_quality_rules: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                     "base_failed", "kept"],
    queries.document_token_counts: ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    queries.document_toxicity: ["doc_id", "held_out", "score", "predicted"],
    queries.document_personal_data: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    queries.document_secrets: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
}


@pytest.mark.parametrize("job", ONE_ROW_PER_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_per_document(spark, data_dir, job):
    rows = job(spark, f"{data_dir}/sf0.001")
    assert rows.columns[:len(ONE_ROW_PER_DOCUMENT[job])] == ONE_ROW_PER_DOCUMENT[job]
    ids = sorted(r.doc_id for r in rows.collect())
    assert ids == sorted(r.doc_id for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id").collect())


@pytest.mark.parametrize("job, label, least", [(queries.document_languages, "lang", 0.95),
                                               (queries.document_quality_scores, "quality", 0.8),
                                               (queries.document_toxicity, "toxic", 0.9)])
def test_accuracy_on_held_out_documents(spark, data_dir, job, label, least):
    table = "documents" if label == "lang" else "labels"
    labels = spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet").select("doc_id", label).filter(f"{label} IS NOT NULL")
    guess = "lang_pred" if label == "lang" else "predicted"
    rows = job(spark, f"{data_dir}/sf0.01").filter("held_out").join(labels, "doc_id").collect()
    assert sum(r[guess] == r[label] for r in rows) >= least * len(rows) > 0


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    prose = ("The river runs past the old mill and the garden, where we sat in the evening with a letter. "
             "It was of the kind that people write when they have time to think about what they want to say.")
    exam = "Which planet of the solar system has the longest day, and why does it turn so slowly around its axis?"
    other = "A short walk from the harbour leads to the museum, which shows how the town was built by its people."
    docs = [(1, prose), (2, prose), (3, f"{other} {exam}"), (4, "buy"), (5, None), (6, f"{other} Write to ann@mail.example for more of it.")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.run(spark, scratch).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: digest(prose), 6: digest(f"{other} Write to [EMAIL] for more of it.")}
