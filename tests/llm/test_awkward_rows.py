"""Edge-case tests for every operator: nulls, empty and long texts, duplicates, empty input and column collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from slateworks.llm import queries
from slateworks.llm.decontamination import find_contamination
from slateworks.llm.language import identify_languages, train_language_model
from slateworks.llm.licenses import scan_licenses
from slateworks.llm.near_duplicates import mark_near_duplicates
from slateworks.llm.quality import apply_quality_rules
from slateworks.llm.secret_scan import (
    build_labelled_samples,
    scan_secrets,
    train_randomness_model,
)
from slateworks.llm.token_counts import TokenCountCache
from slateworks.llm.tokenizer import Tokenizer
from slateworks.llm.toxicity import score_toxicity, train_toxicity_model
from slateworks.workspace import new_scratch_path
from tests.comparison import submit_for_selected_tests
from tests.llm.conftest import EDGE_CASE_DOCUMENTS

# Column names that the operators use internally, and names that need quoting.
PASSTHROUGH_COLUMNS = "key KEY_ found results verdict digest line words host size count group toxic width a.b `".split()

# Each operator as a function of the documents and a table reader, with its expected output for a null text.
OPERATORS = {
    "near_duplicate_classes": (
        lambda docs_df, read_table: mark_near_duplicates(docs_df),
        {"class_id": 0, "class_size": 3, "is_representative": True},
    ),
    "license_scan": (
        lambda docs_df, read_table: scan_licenses(docs_df),
        {"licenses": [], "license": None, "category": None},
    ),
    "language_id": (
        lambda docs_df, read_table: identify_languages(
            docs_df, train_language_model(docs_df)
        ),
        {"lang_pred": "und", "score": 0.0, "lang_spans": []},
    ),
    "quality_rules": (
        lambda docs_df, read_table: apply_quality_rules(docs_df),
        dict.fromkeys(
            "n_words word_chars n_symbols n_dup_lines n_repeat_words".split(), 0
        )
        | {"n_removed_lines": 0, "n_removed_words": 0, "clean_text": None}
        | {"base_failed": True, "depleted": False, "kept": False},
    ),
    "benchmark_contamination": (
        lambda docs_df, read_table: find_contamination(
            docs_df, read_table("benchmark")
        ),
        {
            "n_words": 0,
            "n_hit": 0,
            "hit_spans": [],
            "item_ids": [],
            "contaminated": False,
        },
    ),
    "token_counts": (
        lambda docs_df, read_table: create_token_cache(
            docs_df.sparkSession
        ).count_tokens(docs_df),
        {"n_bytes": 0, "n_tokens": 0},
    ),
    "secret_scan": (
        lambda docs_df, read_table: scan_secrets(
            docs_df, train_randomness_model(build_labelled_samples(docs_df))
        ),
        {"secret_spans": []},
    ),
    "toxicity_scores": (
        lambda docs_df, read_table: score_toxicity(
            docs_df, train_toxicity_model(docs_df, read_table("labels"))
        ),
        {"score": 0.0, "predicted": 0, "clauses": []},
    ),
}


def create_token_cache(spark):
    return TokenCountCache(spark, new_scratch_path(spark, "cache"), Tokenizer())


@pytest.fixture(scope="module")
def with_clashes(spark_as_if_large, awkward_dir, request):
    def read_table(name):
        return queries.read_corpus_table(spark_as_if_large, awkward_dir, name)

    def run_operator(name):
        operator, outputs = OPERATORS[name]
        extra_columns = [
            F.lit("mine").alias(column)
            for column in [*PASSTHROUGH_COLUMNS, *map(str.upper, outputs)]
        ]
        return operator(
            read_table("documents").select("*", *extra_columns), read_table
        ).toArrow()

    yield from submit_for_selected_tests(run_operator, request)


@pytest.fixture(scope="module")
def without_rows(spark, empty_dir, request):
    yield from submit_for_selected_tests(
        lambda name: getattr(queries, name)(spark, empty_dir).collect(), request
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_and_overwrites_columns_colliding_with_outputs(
    name, with_clashes
):
    result = with_clashes[name].result()
    input_columns = ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(result.column_names) == sorted(
        [*input_columns, *PASSTHROUGH_COLUMNS, *OPERATORS[name][1]]
    )
    rows = result.to_pylist()
    assert Counter(
        tuple(row[column] for column in input_columns) for row in rows
    ) == Counter(EDGE_CASE_DOCUMENTS)
    assert {row[column] for row in rows for column in PASSTHROUGH_COLUMNS} == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_null_text_gets_defaults_and_duplicate_rows_get_same_output(name, with_clashes):
    rows = with_clashes[name].result().to_pylist()
    expected = OPERATORS[name][1]
    assert [
        {column: row[column] for column in expected}
        for row in rows
        if row["doc_id"] == 0
    ] == [expected]
    first, second = (row for row in rows if (row["doc_id"], row["source"]) == (4, None))
    assert first == second


@pytest.mark.parametrize("name", [*OPERATORS, "sequence_packing"])
def test_empty_input_returns_no_rows(name, without_rows):
    assert without_rows[name].result() == []
