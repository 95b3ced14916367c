"""Tests for repetition metrics and per-host boilerplate removal."""

import re
from random import Random

import pytest

from slateworks.llm.definitions import QUALITY_RULES_SQL
from slateworks.llm.quality import QualityRules, apply_quality_rules, measure_texts
from slateworks.llm.queries import quality_rules
from slateworks.operators import relational
from tests.builders import values
from tests.comparison import assert_same_rows, plan_of, recorded_frames
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    run_reference_sql,
    table,
)

SCHEMA = "doc_id long, source string, text string"


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a a a",
        "# 𝒳\n\n \n# 𝒳\n# 𝒳 \n\n<>\xa0$",
        "A b c a b c",
    ]
    assert values(measure_texts(create_documents_df(spark, texts)).drop("text")) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 3, 0, 0, 0),
        (3, 7, 10, 6, 1, 6),
        (4, 6, 6, 0, 0, 0),
    ]


def test_removes_line_only_on_host_where_it_exceeds_threshold(spark):
    footers = [
        "Page 1 of 9",
        "PAGE  22 of 9 ",
        "page 3\tof 10",
        "Page 1 of 9",
        "Page 1 of 9",
    ]
    hosts = [None, None, None, "other", "other"]
    rows = [
        (doc_id, hosts[doc_id], f"{generate_text(doc_id)}\n{footer}\n")
        for doc_id, footer in enumerate(footers)
    ]
    result_df = apply_quality_rules(
        table(spark, rows, SCHEMA), QualityRules(max_line_documents=2)
    )
    assert collect_by_doc_id(result_df, "clean_text") == [
        f"{generate_text(doc_id)}\n" for doc_id in range(3)
    ] + [row[2] for row in rows[3:]]
    assert set(values(result_df, "kept")) == {True}


def test_line_frequency_counts_distinct_documents(spark):
    rows = [(1, "host", "menu\n" * 9), *[(2, "host", f"menu\n{generate_text(2)}")] * 9]
    result_df = apply_quality_rules(
        table(spark, rows, SCHEMA), QualityRules(max_line_documents=2)
    )
    assert values(result_df, "n_removed_lines") == [0] * 10


def test_relative_threshold_removes_small_host_boilerplate_and_can_reject_documents(
    spark,
):
    banner = generate_text("banner", 40)
    rows = [
        (doc_id, "small", f"{banner}\n{generate_text(doc_id, 38 + doc_id)}")
        for doc_id in range(5)
    ]
    rows += [
        (doc_id, "large", generate_text(doc_id) + f"\n{banner}" * (doc_id < 10))
        for doc_id in range(5, 105)
    ]
    affected_df = apply_quality_rules(table(spark, rows, SCHEMA)).where(
        "n_removed_lines > 0 OR NOT kept"
    )
    assert values(affected_df, "doc_id", "n_removed_words", "kept") == [
        (doc_id, 40, doc_id >= 2) for doc_id in range(5)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql_and_uses_no_python_udfs(
    spark_as_if_large, folder, request
):
    data_dir = request.getfixturevalue(folder)
    with recorded_frames() as recorded_dfs:
        assert_same_rows(
            quality_rules(spark_as_if_large, data_dir).toArrow(),
            run_reference_sql(QUALITY_RULES_SQL, data_dir),
        )
    assert len(recorded_dfs) > 1
    assert not re.search("Python|Pandas|Arrow", "".join(map(plan_of, recorded_dfs)))


@pytest.mark.parametrize("broadcast_bytes", [relational.BROADCAST_BYTES, 0])
def test_boilerplate_removal_matches_brute_force_on_random_pages(
    spark, monkeypatch, broadcast_bytes
):
    def normalize(line):
        return re.sub("[0-9]+", "0", line.lower()).split()

    def is_boilerplate(line, host):
        host_pages = [
            text.split("\n") for _, row_host, text in rows if row_host == host
        ]
        doc_freq = sum(normalize(line) in map(normalize, lines) for lines in host_pages)
        return bool(normalize(line)) and (
            doc_freq > 20 or (100 * doc_freq > 5 * len(host_pages) and doc_freq >= 5)
        )

    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)
    lines = [
        "",
        "Page 1",
        "page  22",
        *(generate_text(seed, seed % 5 + 1) for seed in range(60)),
    ]
    pages = ["\n".join(rng.choices(lines, k=rng.randrange(1, 7))) for _ in range(150)]
    rows = [
        (doc_id, rng.choice(["big", "big", "big", "small", None]), text)
        for doc_id, text in enumerate(pages)
    ]
    for row, (_, host, text) in zip(
        sorted(apply_quality_rules(table(spark, rows, SCHEMA)).collect()), rows
    ):
        clean_text = "\n".join(
            line for line in text.split("\n") if not is_boilerplate(line, host)
        )
        removed_word_count = len(text.split()) - len(clean_text.split())
        assert (row.clean_text, row.n_removed_words, row.depleted) == (
            clean_text,
            removed_word_count,
            removed_word_count > len(clean_text.split()),
        )
