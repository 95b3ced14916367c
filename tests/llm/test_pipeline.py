"""Tests that each pipeline stage applies its transformation and leaves all other data unchanged."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slateworks.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from slateworks.llm.queries import read_corpus_table
from slateworks.workspace import materialize
from tests.llm.corpus import (
    reference_token_ids,
    generate_text,
    run_reference_sql,
    stored_rows,
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "key found score predicted verdict class_id n_hit contaminated secret_spans results ids offset a.b".split()
CONFLICTING_COLUMNS += ["_place"]


@pytest.fixture(scope="module")
def stages(spark, awkward_dir):
    documents_df = read_corpus_table(spark, awkward_dir, "documents").select(
        "*", *(F.lit(7).alias(name) for name in CONFLICTING_COLUMNS)
    )
    stage_outputs = {"input": documents_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = documents_df = materialize(
            stage(spark, documents_df, awkward_dir)
        )
    return stage_outputs


def removed(stages, before_stage, after_stage):
    before_counts, after_counts = (
        Counter(map(tuple, stages[name].collect()))
        for name in (before_stage, after_stage)
    )
    assert after_counts <= before_counts
    return Counter(row[0] for row in (before_counts - after_counts).elements())


def test_all_stages_except_packing_preserve_schema(stages):
    assert {tuple(df.dtypes) for name, df in stages.items() if name != "packing"} == {
        tuple(stages["input"].dtypes)
    }


def test_toxicity_stage_removes_toxic_document(stages):
    assert removed(stages, "input", "toxicity") == {8: 1}


def test_near_dedup_deduplicates_empty_texts_and_repeated_rows(stages):
    assert removed(stages, "toxicity", "near_dedup") == {1: 1, None: 1, 4: 2}


def test_decontamination_removes_document_with_benchmark_passage(stages):
    assert removed(stages, "near_dedup", "decontamination") == {7: 1}


def test_secret_scan_redacts_secret_at_end_of_long_text(stages):
    (redacted_row,) = (
        stages["secret_scan"].exceptAll(stages["decontamination"]).collect()
    )
    assert stages["secret_scan"].count() == stages["decontamination"].count()
    assert redacted_row.text == generate_text("long", 120_000) + " [REDACTED]"
    assert redacted_row.n_chars == len(redacted_row.text)


def test_packed_tokens_match_remaining_documents(stages):
    remaining_rows = stages["secret_scan"].collect()
    pieces = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in stages["packing"].collect()
    ]
    assert Counter(
        (doc_id, token) for doc_id, token_ids in pieces for token in token_ids
    ) == Counter(
        (row.doc_id, token)
        for row in remaining_rows
        for token in [*reference_token_ids(row.text or ""), 0]
    )


def test_run_handles_empty_corpus_and_restores_session_config(spark, empty_dir):
    session = spark.newSession()
    original_batch_bytes = session.conf.get(corpus_pipeline.BATCH_BYTES_CONFIG_KEY)
    assert corpus_pipeline.run(session, empty_dir).collect() == []
    assert (
        session.conf.get(corpus_pipeline.BATCH_BYTES_CONFIG_KEY) == original_batch_bytes
    )


def test_cli_writes_sequences_of_clean_sample_documents(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main([f"--data={sample_dir}", f"--out={tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 2048 for row in sequences)

    packed_doc_ids = {doc_id for row in sequences for doc_id in row.doc_ids}
    texts = {row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")}
    contaminated = run_reference_sql(
        f"SELECT doc_id FROM ({BENCHMARK_CONTAMINATION_SQL}) WHERE contaminated",
        sample_dir,
    )
    assert packed_doc_ids.isdisjoint(contaminated["doc_id"].to_pylist())
    assert (
        len({texts[doc_id] for doc_id in packed_doc_ids})
        == len(packed_doc_ids)
        > 0.75 * len(texts)
    )
