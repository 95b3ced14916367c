"""Tests for the filter audit, checked against a brute-force run of every filter order."""

import math
from fractions import Fraction
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from slateworks.llm.definitions import FILTER_INTERACTIONS_SQL
from slateworks.llm.filter_audit import (
    audit_filters,
    default_filter_rules,
    count_removals_by_coalition,
    screen_documents,
)
from slateworks.llm.queries import filter_interactions
from tests.builders import values
from tests.comparison import assert_same_rows, plan_of
from tests.llm.corpus import generate_text, run_reference_sql, table

SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
FILTER_NAMES = ["a", "b.c", "d", "copy"]


def collect_failed_filters(spark, rows):
    """Return the set of failed filter names for each row, in input order."""
    indexed_df = table(
        spark, [(*row, f"{index:03}") for index, row in enumerate(rows)], SCHEMA
    )
    failure_flags = (
        screen_documents(indexed_df, default_filter_rules())
        .toArrow()
        .sort_by("part")["failed"]
        .to_pylist()
    )
    return [{name for name, failed in row.items() if failed} for row in failure_flags]


@pytest.fixture(scope="module")
def game(spark_as_if_large):
    """Generate texts that name the rules they fail; return their failed filters, labels and both audit inputs."""
    rng = Random(0)
    texts = [
        " ".join(sorted(rng.sample(FILTER_NAMES[:3], rng.randrange(4))))
        + f" {rng.randrange(20)}"
        for _ in range(200)
    ]
    failed_filters = [
        set(text.split()[:-1] + ["copy"] * (text in texts[:index]))
        for index, text in enumerate(texts)
    ]
    labels = [
        (doc_id, rng.randrange(2), rng.randrange(2)) for doc_id in range(len(texts))
    ]
    documents_df = table(
        spark_as_if_large,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    screened_df = screen_documents(
        documents_df, {name: F.col("text").contains(name) for name in FILTER_NAMES[:3]}
    )
    return (
        failed_filters,
        labels,
        (screened_df, table(spark_as_if_large, labels, LABELS_SCHEMA)),
    )


def test_each_rule_fails_just_past_its_threshold(spark):
    unique_words = [f"w{index:03}" for index in range(100)]
    expected_failures = {
        " ".join(unique_words[:50]): set(),
        "\t\n\x0b\x0c\r".join(unique_words[:49]) + "\xa0x\x1cy": {"short"},
        " ".join(unique_words[:64] + ["W000"] * 1 + unique_words[:35]): set(),
        " ".join(unique_words[:64] + unique_words[:36]): {"repetitive"},
        " ".join(unique_words[:76]) + " " + "A" * 20: set(),
        " ".join(unique_words[:75]) + " 𝒳𝒳É" + "A" * 20: {"capitals"},
        f"{generate_text(1)} a|b": {"symbols"},
    }
    assert collect_failed_filters(spark, enumerate(expected_failures)) == list(
        expected_failures.values()
    )


def test_duplicate_filter_requires_same_text_with_smaller_id(spark):
    rows = [
        (2, None),
        (1, ""),
        (5, "x"),
        (5, "x"),
        (6, "x"),
        (None, "x"),
        (None, "y"),
        (9, "y"),
        (7, "X"),
    ]
    assert ["copy" in names for names in collect_failed_filters(spark, rows)] == [
        1,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
    ]


def test_audit_steps_match_applying_filters_in_each_order(game):
    failed_filters, labels, input_dfs = game
    expected = {}
    for order in permutations(FILTER_NAMES):
        remaining_ids = set(range(len(failed_filters)))
        for step, name in enumerate(order, start=1):
            failing_ids = {
                doc_id for doc_id, names in enumerate(failed_filters) if name in names
            }
            removed_ids, remaining_ids = (
                failing_ids & remaining_ids,
                remaining_ids - failing_ids,
            )
            removed_label_counts = [
                sum(labels[doc_id][column] for doc_id in removed_ids)
                for column in (1, 2)
            ]
            expected[order, step] = [
                name,
                len(remaining_ids),
                len(removed_ids),
                len(failing_ids - removed_ids),
                failed_filters.count({name}),
                *removed_label_counts,
            ]
    shapley = {
        name: sum(row[2] for row in expected.values() if row[0] == name)
        for name in FILTER_NAMES
    }
    actual = {
        (tuple(row.filter_order), row.step): list(row[3:])
        for row in audit_filters(*input_dfs).collect()
    }
    assert actual == {key: [*row, shapley[row[0]]] for key, row in expected.items()}
    assert sum(shapley.values()) == math.factorial(len(FILTER_NAMES)) * sum(
        map(bool, failed_filters)
    )


def test_marginal_potentials_sum_to_coalition_value(game):
    (row,) = count_removals_by_coalition(*game[2]).collect()
    potential = [
        Fraction(scaled, math.factorial(mask.bit_count()))
        for mask, scaled in enumerate(row.potential)
    ]
    assert potential[0] == 0
    for coalition, removed_count in enumerate(row.removed):
        members = [1 << bit for bit in range(len(FILTER_NAMES)) if coalition >> bit & 1]
        assert (
            sum(
                potential[coalition] - potential[coalition - member]
                for member in members
            )
            == removed_count
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        filter_interactions(spark, data_dir).toArrow(),
        run_reference_sql(FILTER_INTERACTIONS_SQL, data_dir),
    )


def test_conflicting_columns_and_null_rule_results_do_not_affect_audit(spark):
    documents_df = table(spark, [(1, "a", None), (2, "a", "")], SCHEMA)
    conflicting_df = documents_df.withColumns(
        dict.fromkeys(
            ["part", "failed", "digest", "copy", "good", "a.b"], F.lit("mine")
        )
    )
    screened_df = screen_documents(
        conflicting_df, {"unsure": F.lit(None).cast("boolean")}
    )
    audit_df = audit_filters(
        screened_df, table(spark, [], LABELS_SCHEMA).withColumn("part", F.lit("mine"))
    )
    assert set(values(audit_df, "part", "filter", "removed", "shapley")) == {
        ("", "copy", 1, 2),
        ("", "unsure", 0, 0),
    }


def test_audit_uses_no_python_udfs_and_does_not_shuffle_text(game):
    plan = plan_of(audit_filters(*game[2]))
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "CartesianProduct", "NestedLoop", "text#")
    )


def test_rejects_reserved_rule_name_and_too_many_filters(spark):
    documents_df = table(spark, [], SCHEMA)
    labels_df = table(spark, [], LABELS_SCHEMA)
    with pytest.raises(ValueError, match="called"):
        screen_documents(documents_df, {"Copy": F.lit(True)})
    with pytest.raises(ValueError, match="at most 7"):
        audit_filters(
            screen_documents(documents_df, dict.fromkeys("abcdefg", F.lit(True))),
            labels_df,
        )
