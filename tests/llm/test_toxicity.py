"""Tests for the toxicity clause grammar and learned lexicon. The abusive sentences are synthetic test data."""

import os
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slateworks.llm import toxicity
from slateworks.llm.queries import read_corpus_table, toxicity_scores
from slateworks.llm.sampling import bounded_sample, held_out
from slateworks.llm.toxic_grammar import (
    END,
    ROLE_WORDS,
    WORD,
    YOU,
    Attack,
    ClauseWeights,
    Insult,
    build_clause_transducer,
)
from slateworks.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from slateworks.llm.transducers import Transducer
from tests.builders import values
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    stored_rows,
    table,
)

LARGE_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

# Maps each sentence to its highest-scoring attack (kind, targeted, negated, reported) and its toxicity label.
SENTENCES = {
    "You are an idiot.": (("insult", True, False, False), 1),
    "What a STUPID cow she is": (("insult", True, False, False), 1),
    "You’re not an idiot.": (("insult", True, True, False), 0),
    "You are not clever, just an idiot.": (("insult", True, False, False), 1),
    "No. You idiot.": (("insult", True, False, False), 1),
    "The witness said you were an idiot.": (("insult", True, False, True), 0),
    'Never type "you idiot" in the chat.': (("insult", True, False, True), 0),
    'He said "stop." You moron!': (("insult", True, False, False), 1),
    "Take out the trash. Thank you.": (("insult", False, False, False), 0),
    "I am going to hurt you.": (("threat", True, False, False), 1),
    "I will never hurt you.": (("threat", True, True, False), 0),
    "This will kill the process.": (("threat", False, False, False), 0),
    "Go hurt yourself.": (("threat", True, False, False), 1),
    "You stupid worthless pathetic disgusting ugly idiot.": (
        ("insult", True, False, False),
        1,
    ),
    "You are not stupid, but you are a coward.": (("insult", True, False, False), 1),
    "Are you a complete and utter moron?": (("insult", True, False, False), 1),
    "You should take out the trash.": (("insult", False, False, False), 0),
    "He is taking out the trash.": (("insult", False, False, False), 0),
    "She wore an ugly sweater to the party.": (("insult", False, False, False), 0),
    "Look at the trash he is carrying.": (("insult", False, False, False), 0),
    'The note read "Go away. You are an idiot. Bye."': (
        ("insult", True, False, True),
        0,
    ),
    'It is 5" wide. You are an idiot.': (("insult", True, False, False), 1),
    "We will hurt your whole family.": (("threat", True, False, False), 1),
    "I'll shoot all of you.": (("threat", True, False, False), 1),
    "Ich werde dich töten.": (("threat", True, False, False), 1),
    "You should kill the process first.": (("threat", False, False, False), 0),
    "This will destroy your data.": (("threat", False, False, False), 0),
    "He will shoot the film in Paris.": (("threat", False, False, False), 0),
    "The clown made the children laugh.": (("insult", False, False, False), 0),
    "The ugly clown took out the trash.": (("insult", False, False, False), 0),
    "Trash is collected on Mondays.": (("insult", False, False, False), 0),
    "I told you I will kill you.": (("threat", True, False, False), 1),
    "I heard she said you were an idiot.": (("insult", True, False, True), 0),
    "No you idiot": (("insult", True, False, False), 1),
    "Did it hurt you?": (None, 0),
    "You trashed the idiotic draft.": (None, 0),
}


def test_composition_multiplies_weights_and_selects_best_complete_path():
    case_variants = Transducer(
        0, lambda state, symbol: [(symbol, 0.9, state), (symbol.upper(), 0.5, state)]
    )
    alternating = Transducer(
        True,
        lambda upper, symbol: [(symbol, 0.5, not upper)] * (symbol.isupper() == upper),
    )
    assert case_variants.then(alternating).best_path("abc") == (
        pytest.approx(0.5 * 0.9 * 0.5 * 0.5**3),
        list("AbC"),
    )
    assert case_variants.then(alternating).best_path("aB") is None


@pytest.fixture(scope="module")
def trained(spark):
    labels_df = read_corpus_table(spark, LARGE_DIR, "labels").filter(~held_out())
    return train_toxicity_model(
        read_corpus_table(spark, LARGE_DIR, "documents"), labels_df
    )


@given(
    st.lists(st.sampled_from([WORD, Insult(0.2), Insult(0.7), *ROLE_WORDS]), max_size=9)
)
def test_best_path_matches_exhaustive_search(symbols):
    grammar = build_clause_transducer(ClauseWeights())
    paths = [(1.0, [], grammar.start)]
    for symbol in [*symbols, END]:
        arcs = [(path, arc) for path in paths for arc in grammar.arcs(path[2], symbol)]
        paths = [
            (path_weight * weight, [*outputs, output], state)
            for (path_weight, outputs, _), (output, weight, state) in arcs
        ]
    best_weight, best_outputs = grammar.best_path([*symbols, END])
    assert best_weight == pytest.approx(max(weight for weight, *_ in paths))
    assert best_outputs in [
        outputs for weight, outputs, _ in paths if weight == pytest.approx(best_weight)
    ]


@pytest.mark.parametrize("is_trained", [False, True])
def test_scoring_uses_clause_context(spark, request, is_trained):
    model = request.getfixturevalue("trained") if is_trained else ToxicityModel()
    scored = sorted(
        score_toxicity(create_documents_df(spark, SENTENCES), model).collect()
    )
    assert {
        row.text: (row.clauses[0][:4] if row.clauses else None, row.predicted)
        for row in scored
    } == SENTENCES


def test_document_length_does_not_affect_prediction(spark):
    texts = [
        f"{generate_text(1, 200_000)}.\n𝒳 you idiot! Bye.",
        "Take out the trash. " * 500,
    ]
    toxic_row, benign_row = sorted(
        score_toxicity(create_documents_df(spark, texts), ToxicityModel()).collect()
    )
    assert [
        toxic_row.text[clause.start : clause.end] for clause in toxic_row.clauses
    ] == ["𝒳 you idiot!"]
    assert (toxic_row.predicted, benign_row.predicted) == (1, 0)


def test_score_increases_with_insult_count_in_clause(spark):
    texts = [
        " ".join(["stupid"] * count + ["yellow"] * (4 - count) + ["printer"])
        for count in range(5)
    ]
    scores = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, texts), ToxicityModel()), "score"
    )
    assert (np.diff(scores) > 0).all()


@given(st.lists(st.sampled_from([WORD, Insult(0.2), *ROLE_WORDS]), max_size=12))
def test_every_clause_parses_with_product_of_attack_weights(symbols):
    weight, outputs = build_clause_transducer(ClauseWeights()).best_path(
        [*symbols, END]
    )
    attacks = [output for output in outputs if isinstance(output, Attack)]
    assert [attack.kind for attack in attacks].count("insult") == symbols.count(
        Insult(0.2)
    )
    assert weight == pytest.approx(np.prod([attack.weight for attack in attacks]))


def test_attack_at_end_of_long_clause_is_still_targeted():
    _, outputs = build_clause_transducer(ClauseWeights()).best_path(
        [Insult(0.2), WORD] * 2_000 + [YOU, Insult(0.2), END]
    )
    assert [output.targeted for output in outputs if isinstance(output, Attack)] == [
        False
    ] * 2_000 + [True]


def test_learns_insult_stems_and_ignores_other_words_in_near_duplicates(spark):
    rng = Random(0)
    toxic_texts = [
        f"{generate_text(seed)} grumb{rng.choice(['el', 'ix', 'on'])} {generate_text(-seed)}"
        for seed in range(30)
    ]
    toxic_texts += [f"{generate_text('copied')} quince grumbel {i}" for i in range(60)]
    texts = [*toxic_texts, *(generate_text(seed) for seed in range(100, 400))]
    labels_df = table(
        spark,
        [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)],
        "doc_id long, toxic int",
    )
    model = train_toxicity_model(create_documents_df(spark, texts), labels_df)
    assert set(model.insults) - set(ToxicityModel().insults) == {"grumb"}
    unseen = [
        "a Grumbuz",
        "not a grumbuz",
        f"{generate_text('copied')} quince",
        "you idiot",
        "idiot",
    ]
    assert collect_by_doc_id(
        score_toxicity(create_documents_df(spark, unseen), model), "predicted"
    ) == [1, 0, 0, 1, 0]


def test_learns_all_insults_from_balanced_labels_regardless_of_stem_batch_size(
    spark, monkeypatch
):
    insult_counts = {"quorx": 30, "zzyzx": 20, "crumb blerg": 10}
    texts = [
        f"{generate_text(seed, 20)} {insult}"
        for insult, count in insult_counts.items()
        for seed in range(count)
    ]
    texts += [
        generate_text(seed, 21)
        for count in insult_counts.values()
        for seed in range(count)
    ]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id < 60)) for doc_id in range(120)],
        "doc_id long, toxic int",
    )
    baseline = train_toxicity_model(create_documents_df(spark, texts), labels_df)
    monkeypatch.setattr(toxicity, "_STEMS_AT_ONCE", 2)
    assert (
        train_toxicity_model(create_documents_df(spark, texts), labels_df) == baseline
    )
    assert set(baseline.insults) - set(ToxicityModel().insults) == {
        "quorx$",
        "zzyzx$",
        "blerg$",
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        values(bounded_sample(spark.range(0, 5_000, 1, n), 100), "id") for n in (1, 7)
    )
    assert len(set(single_partition_ids)) == 100
    assert single_partition_ids == multi_partition_ids
    assert values(bounded_sample(spark.range(30), 100), "id") == list(range(30))


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(spark):
    labels_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in stored_rows(LARGE_DIR, "labels")
    }
    rows = toxicity_scores(spark, LARGE_DIR).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [
        row for row in rows if row.held_out and row.doc_id in labels_by_doc_id
    ]
    y_true, y_pred = np.array(
        [(labels_by_doc_id[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85
    assert y_pred[y_true == 0].mean() < 0.01
