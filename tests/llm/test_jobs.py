"""The registered training-data jobs and the document pipeline, on the odd tables and on clashing column names."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from balancebook.llm import jobs
from tests.conftest import tables_dir

COLUMNS = {
    "nearest_vectors": "query_id rank vec_id score",
    "quality_predictions": "doc_id held_out score predicted",
    "mixed_sources": "doc_id size source_size target taken",
    "archived_pages": "page_id payload_bytes payload_digest record_type refers_to",
    "packed_sequences": "doc_id piece start length ids_crc32 sequence_id offset",
    "corpus_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "predicted_languages": "doc_id held_out lang_pred score",
    "near_copy_groups": "doc_id fingerprint component_id",
    "rule_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "stored_tokens": "doc_id start n_tokens ids_crc32",
    "encoded_texts": "doc_id n_tokens ids_sha256 decoded_sha256",
    "matching_documents": "item_id rank doc_id score",
    "common_phrases": "lang rank phrase a l r n score",
}
PER_DOCUMENT = [n for n, c in COLUMNS.items() if c.startswith("doc_id") and n != "packed_sequences"]


@pytest.mark.parametrize("name", COLUMNS)
def test_job_covers_its_whole_table(spark, name):
    folder = tables_dir("odd")
    found = getattr(jobs, name)(spark, folder)
    assert set(COLUMNS[name].split()) <= set(found.columns)
    rows = found.collect()
    if name in PER_DOCUMENT:
        documents = jobs.documents(spark, folder).select("doc_id").collect()
        assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in documents)
    if name == "quality_predictions":
        assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows) and 0 < sum(r.held_out for r in rows) < len(rows)
    if name == "archived_pages":
        assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
        assert all((r.refers_to is None) == (r.record_type == "response") and (r.refers_to or r.page_id + 1) > r.page_id for r in rows)
    assert rows


def test_stages_keep_columns_of_any_name(spark):
    folder = tables_dir("odd")
    clashing = {c: F.concat(F.lit(f"{c} of "), F.col("doc_id")) for c in ("_hash", "score", "accepted", "text_hash", "component", "row", "_group", "distance")}
    docs = jobs.documents(spark, folder).withColumns(clashing)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        same = name != "source mixture"  # parts of documents are new texts
        assert left.columns == (docs.columns if same else ["doc_id", "text", "lang", "source", "n_chars"])
        rows = left.collect()
        assert rows and (not same or all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in clashing))
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark):
    rows = corpus_pipeline.run(spark, tables_dir("odd")).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert rows and max(ends.values()) <= 2048
