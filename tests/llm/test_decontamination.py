"""Tests that winnowing finds exactly the same matches as a brute-force sliding-window search."""

import re
from random import Random

import numpy as np
import pytest

from slateworks.llm import decontamination
from slateworks.llm.decontamination import drop_contaminated, find_contamination, winnow
from slateworks.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from slateworks.llm.queries import benchmark_contamination, read_corpus_table
from slateworks.operators import relational
from tests.comparison import assert_same_rows, plan_of, recorded_frames
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    run_reference_sql,
    table,
    words,
)


def create_benchmark_df(spark, texts):
    return table(spark, enumerate(texts), "item_id long, text string")


def brute_force_contamination(doc_words, items):
    hit_mask = ["0"] * len(doc_words)
    matched_ids = set()
    for item_id, item in enumerate(items):
        width = min(len(item), 10)
        windows = [
            item[start : start + width] for start in range(len(item) - width + 1)
        ]
        for start in range(len(doc_words)):
            if width and doc_words[start : start + width] in windows:
                hit_mask[start : start + width] = "1" * width
                matched_ids.add(item_id)
    return (
        hit_mask.count("1"),
        [match.span() for match in re.finditer("1+", "".join(hit_mask))],
        sorted(matched_ids),
    )


def test_fingerprints_are_sparse_and_cover_every_window():
    hashes = np.random.default_rng(0).integers(0, 2**64, 3_000, np.uint64)
    fingerprints, first, last = winnow(
        hashes, np.repeat([0, 1, 2], [1_000, 9, 1_991]), window=10, gram=5
    )
    assert [start for bounds in zip(first, last + 1) for start in range(*bounds)] == [
        *range(991),
        *range(1_009, 2_991),
    ]
    assert len(fingerprints) == pytest.approx(3_000 * 2 / 7, rel=0.1)


@pytest.mark.parametrize(("gram", "sieve_bytes"), [(5, 1 << 20), (2, 8)])
def test_repetitive_texts_and_short_items_match_brute_force(
    spark_as_if_large, monkeypatch, gram, sieve_bytes
):
    rng = Random(gram)
    items = [rng.choices("ab", k=length) for length in (0, 7, 9, 10, 11, 25, 40)] + [
        ["a"] * 12,
        ["c"],
        list("dab"),
    ]
    texts = [
        rng.choices("abcd", [30, 30, 1, 1], k=rng.randrange(60)) for _ in range(200)
    ] + [["a"] * 500]
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BYTES", sieve_bytes)
    docs_df = create_documents_df(spark_as_if_large, map(" ".join, texts))
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark_as_if_large, map("-".join, items)), gram=gram
    )
    assert [
        (row.n_hit, row.hit_spans, row.item_ids) for row in sorted(result_df.collect())
    ] == [brute_force_contamination(text, items) for text in texts]


def test_detects_ten_word_overlap_at_any_position_but_not_nine(spark):
    item = words("item", 30)
    texts = [
        f"{generate_text(1, 200_000)} {', '.join(item[5:15]).upper()}!",
        " ".join(item[5:14]),
        "ÉTÉ",
        "un éTé_chaud",
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [" ".join(item), "été"]),
    )
    assert collect_by_doc_id(result_df, "n_hit") == [10, 0, 0, 1]


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_by_doc_id(
        find_contamination(
            create_documents_df(spark, [generate_text(1)]),
            create_benchmark_df(spark, []),
        ),
        "contaminated",
    ) == [False]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = run_reference_sql(BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, data_dir).toArrow(), expected)


def test_results_match_when_benchmark_is_too_large_to_broadcast(
    spark_as_if_large, awkward_dir, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    expected = run_reference_sql(BENCHMARK_CONTAMINATION_SQL, awkward_dir)
    assert_same_rows(
        benchmark_contamination(spark_as_if_large, awkward_dir).toArrow(), expected
    )
    tables = (
        read_corpus_table(spark_as_if_large, awkward_dir, name)
        for name in ("documents", "benchmark")
    )
    assert drop_contaminated(*tables).count() == expected[
        "contaminated"
    ].to_pylist().count(False)


def test_shared_instruction_does_not_cause_many_to_many_join(spark):
    texts, items = (
        [f"{generate_text('instruction', 12)} {prefix}{index}" for index in range(300)]
        for prefix in "di"
    )
    with recorded_frames() as frames:
        result_df = find_contamination(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        )
        clean_df = drop_contaminated(
            create_documents_df(spark, [*texts, "clean"]),
            create_benchmark_df(spark, items),
        )
    joins = [
        line
        for frame in frames
        for line in plan_of(frame).splitlines()
        if re.search(r"Join .*window#", line)
    ]
    (window_items_df,) = (
        frame for frame in frames if {"window", "owners"} <= set(frame.columns)
    )
    assert ["LeftSemi" in line for line in joins] == [False, True]
    assert (
        window_items_df.count() == window_items_df.select("window").distinct().count()
    )
    assert collect_by_doc_id(result_df, "item_ids") == [list(range(300))] * 300
    assert collect_by_doc_id(clean_df, "text") == ["clean"]
