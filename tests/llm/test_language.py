"""Tests for language identification. The small test cases use synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest

from slateworks.llm import language
from slateworks.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from slateworks.llm.queries import language_id
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    stored_rows,
    table,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung eit orn alt ück".split(),
    "cc": "да не мо ри ск ет".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 100, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(5)
    ]
    return train_language_model(
        table(
            spark,
            [*rows, (None, "unlabelled"), ("dd", "123")],
            "lang string, text string",
        )
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    bounds = np.array([0, 0, 4, 5, 11, 11, 14, 14])
    scores = rng.integers(-6, 1, (9, 3)).astype(np.float32)
    codes = rng.integers(0, 9, 14)
    labels = viterbi_decode(scores, codes, bounds, 2.0)
    for start, end in pairwise(bounds):
        paths = np.array(
            [labels[start:end], *product(range(3), repeat=end - start)], int
        )
        path_scores = scores[codes[start:end], paths].sum(axis=1) - 2.0 * (
            paths[:, 1:] != paths[:, :-1]
        ).sum(axis=1)
        assert path_scores[0] == path_scores.max()


def test_mixed_language_text_is_split_into_labelled_spans(spark, model):
    passage_specs = [("aa", 40), ("bb", 15), ("cc", 1), ("aa", 20)]
    passages = [
        (lang, generate_text("new", word_count, LANGUAGES[lang]))
        for lang, word_count in passage_specs
    ]
    text = "😀 " + ". ".join(passage for _, passage in passages)
    (row,) = identify_languages(create_documents_df(spark, [text]), model).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == passages
    assert (row.lang_pred, row.score) == (
        "aa",
        pytest.approx(360 / sum(map(str.isalpha, text))),
    )


def test_single_foreign_word_in_same_script_does_not_split_span(spark, model):
    (spans,) = collect_by_doc_id(
        identify_languages(
            create_documents_df(spark, [f"{generate_text(1)} alt {generate_text(2)}"]),
            model,
        ),
        "lang_spans",
    )
    assert len(spans) == 1


def test_falls_back_to_script_for_unseen_ngrams(spark, model):
    texts = [
        "щъю",
        "映画",
        "12 + 3",
        "́",
        f"{generate_text(1, 50)} {generate_text(2, 30_000, LANGUAGES['bb'])}",
    ]
    predictions = collect_by_doc_id(
        identify_languages(create_documents_df(spark, texts), model), "lang_pred"
    )
    assert model.languages == list(LANGUAGES)
    assert predictions[1] in LANGUAGES
    assert predictions[:1] + predictions[2:] == ["cc", "und", "und", "bb"]


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            table(spark, [(lang, "word") for lang in "abc"], "lang string, text string")
        )


def test_predicts_held_out_languages_accurately(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored_rows(sample_dir, "documents")
    }
    rows = language_id(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_word_scores_match_reference_ngram_scores(spark):
    def char_ngrams(text):
        words = [f" {word} " for word in text.lower().split()]
        return [
            word[start : start + size]
            for word in words
            for size in (1, 2, 3, 4)
            for start in range(len(word) - size + 1)
        ]

    def score_word(word, training_ngrams):
        return (
            sum(
                np.log(
                    0.99 * training_ngrams.count(ngram) / len(training_ngrams)
                    + 0.01 / 2**16
                )
                for ngram in char_ngrams(word)
            )
            / 4
        )

    texts = {"aa": "Bade bade fi", "bb": "de ück orn"}
    words = ["bade", "ORN", "de", "fück"]
    trained_model = train_language_model(
        table(spark, texts.items(), "lang string, text string")
    )
    expected = np.array(
        [
            [score_word(word, char_ngrams(text)) for text in texts.values()]
            for word in words
        ]
    )
    np.testing.assert_allclose(
        trained_model.word_scores(words),
        expected - expected.max(axis=1, keepdims=True),
        atol=1e-4,
    )


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, [("zz", "bade"), ("mm", "bade")], "lang string, text string")
    )
    (row,) = identify_languages(
        create_documents_df(spark, ["bade de"]), tied_model
    ).collect()
    assert (row.lang_pred, row.score) == ("mm", pytest.approx(0.5))
