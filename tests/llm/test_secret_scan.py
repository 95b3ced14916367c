"""Tests for regex-based and randomness-based secret detection. All keys and passwords here are fake."""

import hashlib
import re
import string
import uuid
from random import Random

import numpy as np
import pytest

from slateworks.llm.queries import read_corpus_table, secret_scan
from slateworks.llm.secret_scan import (
    build_labelled_samples,
    redact_secrets,
    scan_secrets,
    train_randomness_model,
)
from tests.llm.corpus import collect_by_doc_id, create_documents_df, stored_rows, table

NON_SECRET_TEXT = """
AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS internationalization
convertUtf8ToBase64String /usr/local/share/applications quarterly-report-2024-03-final
Donaudampfschifffahrtsgesellschaft
XMLHttpRequestUpload test_refund_when_cart_is_empty 4111111111111111 ------------------------ aaaaAAAAaaaaAAAAaaaa
""".split()


def pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        build_labelled_samples(read_corpus_table(spark, sample_dir, "documents"))
    )


def collect_secret_spans(spark, model, texts):
    spans_per_doc = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, texts), model), "secret_spans"
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_doc]


def test_patterns_use_code_point_offsets_and_skip_short_matches(spark, model):
    texts = [
        "𝒳 Token: 'abcdef'",
        "token=abcde",
        "toKen=abcdef",
        "AKIA" + "A" * 15,
        f"api_key={'ab' * 12}",
    ]
    assert collect_secret_spans(spark, model, texts) == [
        [("assign", 2, 16)],
        [],
        [],
        [],
        [("assign", 0, 32), ("hex", 8, 32)],
    ]


def test_model_adds_spans_without_changing_pattern_spans(spark, model):
    rng = Random(0)
    fragments = [
        "secret",
        "PASSWD",
        "apikey",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "X7Q2" * 2,
        "09af" * 3,
        "é",
        "\n",
        "kQ9zT3vW",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    spans_per_doc = collect_secret_spans(spark, model, texts)
    assert [
        [span for span in spans if span[0] != "random"] for spans in spans_per_doc
    ] == list(map(pattern_spans, texts))
    assert {span[0] for spans in spans_per_doc for span in spans} == {
        "assign",
        "access",
        "hex",
        "random",
    }


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_strings_without_pattern_match(spark, model, alphabet):
    rng = Random(1)
    texts = [f"use {''.join(rng.choices(alphabet, k=32))}." for _ in range(200)]
    assert (
        np.mean(
            [
                spans == [("random", 4, 36)]
                for spans in collect_secret_spans(spark, model, texts)
            ]
        )
        > 0.95
    )


def test_does_not_flag_unseen_non_secret_names(spark, model):
    assert [
        name
        for name, spans in zip(
            NON_SECRET_TEXT, collect_secret_spans(spark, model, NON_SECRET_TEXT)
        )
        if spans
    ] == []


def test_randomness_model_learns_from_labels(spark):
    samples = [("xyxyxyxy", True), ("abababab", False)] * 50 + [
        (None, True),
        ("é", False),
        ("abab", None),
        ("", True),
    ]
    model = train_randomness_model(
        table(spark, samples, "value string, is_random boolean")
    )
    assert model.log_ratio("xyxy") == pytest.approx(-model.log_ratio("abab"))
    assert model.log_ratio("xyxy") > 10


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [
        f"𝒳 token={'ab' * 12} and AKIA{'A' * 16}.",
        "x7Kq9ZpR2mVw4TbN8sYc1LdF",
        "nothing here",
        None,
    ]
    redacted = collect_by_doc_id(
        redact_secrets(create_documents_df(spark, texts), model, "*"), "text"
    )
    assert redacted == ["𝒳 * and *.", "*", "nothing here", None]


def test_sample_corpus_scan_matches_pattern_spans_without_false_positives(
    spark, sample_dir
):
    expected = []
    for row in stored_rows(sample_dir, "documents"):
        spans = pattern_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(map(tuple, secret_scan(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_log_ratio_matches_reference_trigram_model(spark):
    def log_likelihood(token, samples):
        trigrams = [
            f"  {text}"[i : i + 3] for text in samples for i in range(len(text))
        ]
        total = 0.0
        for i in range(len(token)):
            trigram, estimate = f"  {token}"[i : i + 3], 1 / 67
            for start in (2, 1, 0):
                next_chars = [
                    observed[2]
                    for observed in trigrams
                    if observed[start:2] == trigram[start:2]
                ]
                estimate = (next_chars.count(trigram[2]) + 20 * estimate) / (
                    len(next_chars) + 20
                )
            total += np.log(0.95 * estimate + 0.05 / 67)
        return total

    rng = Random(0)
    random_strings = ["".join(rng.choices("abAB01_", k=30)) for _ in range(20)]
    labelled = [
        (text, text in random_strings) for text in [*random_strings, *NON_SECRET_TEXT]
    ]
    fitted = train_randomness_model(
        table(spark, labelled, "value string, is_random boolean")
    )
    for token in (random_strings[0], NON_SECRET_TEXT[0], "ab01Name_z", "+"):
        expected = log_likelihood(token, random_strings) - log_likelihood(
            token, NON_SECRET_TEXT
        )
        assert fitted.log_ratio(token) == pytest.approx(expected, abs=1e-4)


def test_flags_uuid_only_in_secret_assignment(spark, model):
    uuids = [str(uuid.UUID(int=Random(seed).getrandbits(128))) for seed in range(200)]
    texts = [
        " ".join(uuids),
        f"/api/orders/{uuids[0].upper()}/items",
        f"token={uuids[0]}",
    ]
    spans_per_doc = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, texts), model), "secret_spans"
    )
    assert [[span["kind"] for span in spans] for spans in spans_per_doc] == [
        [],
        [],
        ["assign"],
    ]
