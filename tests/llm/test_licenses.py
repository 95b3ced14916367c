"""Tests for patience alignment and license detection."""

from itertools import combinations, pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slateworks.llm.alignment import longest_increasing_subsequence, patience_alignment
from slateworks.llm.license_templates import TEMPLATES, LicenseTemplate
from slateworks.llm.licenses import scan_licenses
from slateworks.llm.queries import license_scan
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    stored_rows,
)

LETTER_LISTS = st.lists(st.sampled_from("abcdef"), max_size=14)
MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def collect_licenses(spark, *texts):
    return collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts)), "licenses"
    )


@given(st.permutations(range(8)))
def test_patience_sorting_finds_a_longest_increasing_subsequence(permutation):
    actual = [
        value
        for _, value in longest_increasing_subsequence(list(enumerate(permutation)))
    ]
    increasing = [
        subseq
        for size in range(9)
        for subseq in combinations(permutation, size)
        if list(subseq) == sorted(subseq)
    ]
    assert tuple(actual) in increasing
    assert len(actual) == len(increasing[-1])


@given(LETTER_LISTS, LETTER_LISTS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(patience_alignment(text, text)) == len(text)


def all_patience_alignments(left, right):
    """Yield every valid patience alignment of two (index, word) lists by enumerating all anchor subsets."""
    matches = [
        (left_index, right_index, left_word)
        for (left_index, left_word), (right_index, right_word) in product(left, right)
        if left_word == right_word
    ]
    anchors = [
        match[:2]
        for match in matches
        if [word for *_, word in matches].count(match[2]) == 1
    ]
    subsets = [
        subset
        for size in range(1, len(anchors) + 1)
        for subset in combinations(anchors, size)
    ]
    increasing = [
        subset
        for subset in subsets
        if all(prev[1] < curr[1] for prev, curr in pairwise(subset))
    ]
    end_matches = [
        [(left[end][0], right[end][0])]
        for end in (0, -1)
        if matches and left[end][1] == right[end][1]
    ]
    chains = [
        subset for subset in increasing if len(subset) == len(increasing[-1])
    ] or end_matches[:1]
    for chain in chains:
        gap_bounds = pairwise([(-1, -1), *chain, (99, 99)])
        gaps = [
            [
                [token for token in side if lower < token[0] < upper]
                for side, lower, upper in zip((left, right), *bounds)
            ]
            for bounds in gap_bounds
        ]
        for gap_alignments in product(*(all_patience_alignments(*gap) for gap in gaps)):
            yield sorted(sum(gap_alignments, list(chain)))
    if not chains:
        yield []


@given(LETTER_LISTS, LETTER_LISTS)
def test_alignment_matches_a_brute_force_alignment(text, template):
    assert patience_alignment(text, template) in all_patience_alignments(
        [*enumerate(text)], [*enumerate(template)]
    )


def test_repeated_words_are_aligned_between_anchors():
    pairs = patience_alignment(
        "x the y cat z the w dog".split(), "the cat the dog".split()
    )
    assert pairs == [(1, 0), (3, 1), (5, 2), (7, 3)]


def test_each_template_matches_only_its_own_license(spark):
    matches = collect_licenses(
        spark,
        *(
            f"{generate_text(1)}\n{template.text}\n{generate_text(2)}"
            for template in TEMPLATES
        ),
    )
    assert [
        [(match["license"], match["coverage"]) for match in doc_matches]
        for doc_matches in matches
    ] == [[(template.license, 1.0)] for template in TEMPLATES]


def test_reports_coverage_and_span_for_reworded_and_reflowed_grant(spark):
    edited_grant = (
        MIT_GRANT.upper()
        .replace("FREE OF CHARGE", "AT NO COST WHATSOEVER")
        .replace(", ", ",\n * ")
    )
    text = f"{generate_text(1)} {edited_grant} {generate_text(2)}"
    ((match,),) = collect_licenses(spark, text)
    word_count = len(MIT_GRANT.replace("/", " ").split())
    assert (match["license"], match["coverage"]) == (
        "MIT",
        pytest.approx((word_count - 3) / word_count),
    )
    assert text[match["start"] : match["end"]] == edited_grant.rstrip(".")


def test_detects_notices_in_web_page_and_source_file_formats(spark):
    notices = {
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0; see terms.": "CC-BY-SA-3.0",
        '<a rel="license" href="https://creativecommons.org/licenses/by-nc-nd/2.5/">': "CC-BY-NC-ND-2.5",
        "Photo: anonymous (CC BY 2.0)": "CC-BY-2.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    }
    assert [
        [match["license"] for match in doc_matches]
        for doc_matches in collect_licenses(spark, *notices)
    ] == [[license] for license in notices.values()]


def test_spelling_variants_never_match_a_less_restrictive_license(spark):
    notice = (
        "This work is licensed under a Creative Commons Attribution{} Unported License."
    )
    expected = {
        notice.format("-NoDerivs 3.0"): ("CC-BY-ND-3.0", "no-derivatives"),
        notice.format("-No Derivative Works 3.0"): ("CC-BY-ND-3.0", "no-derivatives"),
        notice.format("-ShareAlike-NonCommercial 3.0"): (None, None),
        "Creative Commons Attribution Non-Commercial 4.0": (
            "CC-BY-NC-4.0",
            "non-commercial",
        ),
        "Creative Commons Attribution-Share Alike 3.0": ("CC-BY-SA-3.0", "copyleft"),
        "GNU General Public License v3.0": ("GPL-3.0", "copyleft"),
        "GNU Library General Public License, version 2": (None, None),
        "(AGPLv3)": ("AGPL-3.0", "copyleft"),
        "under the Apache 2.0 licence": ("Apache-2.0", "permissive"),
        '"license": "MIT",': ("MIT", "permissive"),
        "SPDX-License-Identifier: MIT AND GPL-3.0-only": ("GPL-3.0", "copyleft"),
        "/* SPDX-License-Identifier: ((GPL-2.0+ WITH Linux-syscall-note) OR MIT) */": (
            "GPL-2.0",
            "copyleft",
        ),
        "SPDX-License-Identifier: MIT AND LicenseRef-Own": (
            "LicenseRef-Own",
            "unknown",
        ),
        "SPDX-License-Identifier: Zlib.\nAnd more": ("Zlib", "permissive"),
    }
    rows = scan_licenses(create_documents_df(spark, expected)).collect()
    assert {row.text: (row.license, row.category) for row in rows} == expected


def test_ties_are_broken_by_template_order(spark):
    tied_templates = [
        LicenseTemplate(name, "permissive", "freely", "Use this freely.")
        for name in ("B", "A")
    ]
    assert collect_by_doc_id(
        scan_licenses(create_documents_df(spark, ["use this freely"]), tied_templates),
        "license",
    ) == ["B"]


def test_ignores_mentions_fragments_and_reordered_words(spark):
    texts = [
        "She studied at MIT and has a driving license.",
        "All the seats to the right are reserved; know your rights.",
        "Licensed under the Apache License, Version 1.1.",
        MIT_GRANT[200:420],
        " ".join(sorted(MIT_GRANT.split())),
    ]
    assert collect_licenses(spark, *texts) == [[]] * len(texts)


def test_detects_all_notices_in_long_text_and_selects_most_restrictive(spark):
    notice = "Released under the MIT Licence."
    (row,) = scan_licenses(
        create_documents_df(
            spark, [f"{notice} {notice} {generate_text(1, 200_000)} (CC BY-NC 4.0)"]
        )
    ).collect()
    assert [match.license for match in row.licenses] == ["MIT", "MIT", "CC-BY-NC-4.0"]
    assert (row.license, row.category) == ("CC-BY-NC-4.0", "non-commercial")


def test_all_rights_reserved_applies_only_without_a_license_grant(spark):
    texts = ["(c) Nobody. All rights reserved.", f"All rights reserved. {MIT_GRANT}"]
    assert collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts)), "category"
    ) == ["reserved", "permissive"]


def test_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    expected_ids = {
        row["doc_id"]
        for row in stored_rows(sample_dir, "documents")
        if "licens" in row["text"].lower()
    }
    expected_ids |= {
        row["doc_id"]
        for row in stored_rows(sample_dir, "documents")
        if "reserved" in row["text"].lower()
    }
    assert (
        {row.doc_id for row in license_scan(spark, sample_dir).collect() if row.license}
        == expected_ids
        != set()
    )
