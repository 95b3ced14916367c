"""Tests that formatted conversations round-trip through the parser. All chat turns are synthetic."""

import hashlib
import re
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from slateworks.llm.chat import (
    BRACKET_TEMPLATE,
    CHAT_ML_TEMPLATE,
    TURNS_PER_PART,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from slateworks.llm.definitions import CONVERSATION_DIGESTS_SQL
from slateworks.llm.queries import chat_formatting
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpus import table

SCHEMA = "conv_id long, turn long, role string, text string"
# These markers can also form across a text/marker boundary, which only the strictest escaping prevents.
HASH_DELIMITED_TEMPLATE = ChatTemplate("@@", "::", "###", ())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_only_conflicting_content_and_loss_mask_covers_assistant_turns(spark):
    turns = [(1, 1, "assistant", "a</s>𝒳"), (1, 0, "user", r"\frac{1}{2} < [x]")]
    (row,) = format_conversations(table(spark, turns, SCHEMA)).collect()
    assert (
        row.formatted
        == r"[INST]user[/INST]\frac{1}{2} < [x]</s>[INST]assistant[/INST]a<\/s>𝒳</s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        r"a<\/s>𝒳"
    ]
    assert (row.n_escaped, row.round_trip) == (1, True)


@pytest.mark.parametrize(
    "template", [BRACKET_TEMPLATE, CHAT_ML_TEMPLATE, HASH_DELIMITED_TEMPLATE]
)
def test_random_control_string_combinations_round_trip(spark, template):
    rng = Random(0)
    partial_controls = [
        part
        for control in template.controls
        for part in (control[:1], control[1:], control[:-1])
    ]
    fragments = [*template.controls, *partial_controls, "\\", "\n", "é𝒳", "$0"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(3)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    formatted_df = format_conversations(
        table(spark, rng.sample(rows, len(rows)), SCHEMA), template
    )
    control_pattern = re.compile("|".join(map(re.escape, template.controls)))
    assert {
        tuple(control_pattern.findall(text))
        for text in values(formatted_df, "formatted")
    } == {template.controls[:3] * 3}

    audit_rows = audit_conversations(formatted_df, template).collect()
    assert len(audit_rows) == len(conversations)
    for row in audit_rows:
        assistant_text = "".join(
            text for role, text in conversations[row.conv_id] if role == "assistant"
        )
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in conversations[row.conv_id])
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(assistant_text),
            sha256(assistant_text),
        )
        assert (row.n_turns, row.round_trip) == (3, True)


def test_parser_rejects_malformed_input(spark):
    texts = [
        "[INST]user[/INST]hi",
        "x[INST]user[/INST]hi</s>",
        "[INST]user[/INST]<s></s>",
        "[INST]user</s>",
    ]
    parsed_df = table(spark, [(text,) for text in texts], "text string").select(
        BRACKET_TEMPLATE.parse(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [None] * 4


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "[a] <b> " * 100_000
    turns = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, None, None),
        (None, 0, "user", "b"),
    ]
    turns_df = table(spark, [*turns, (2, 0, "assistant", long_text)], SCHEMA)
    colliding_df = turns_df.select(
        "*",
        *(F.lit(1).alias(name) for name in ("formatted", "part", "source", "offset")),
    )
    assert values(
        format_conversations(colliding_df), "conv_id", "formatted", "round_trip"
    ) == [
        (
            None,
            "[INST][/INST]</s>"
            + "[INST]user[/INST]b</s>" * 2
            + "[INST]user[/INST]last</s>",
            True,
        ),
        (2, f"[INST]assistant[/INST]{long_text}</s>", True),
    ]
    assert audit_conversations(format_conversations(turns_df.limit(0))).isEmpty()


def test_splits_long_conversation_into_parts(spark):
    turns_df = table(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(25)], SCHEMA
    )
    parts = values(
        format_conversations(turns_df, turns_per_part=10), "part", "formatted"
    )
    assert [part for part, _ in parts] == [0, 1, 2]
    assert ["".join(text for _, text in parts)] == values(
        format_conversations(turns_df), "formatted"
    )


@pytest.mark.parametrize("number", ["id * 5000", "7", "nullif(id, id)"])
def test_splits_skewed_conversation_evenly_regardless_of_turn_numbering(
    spark_as_if_large, number
):
    turns_df = spark_as_if_large.range(30_000).selectExpr(
        "if(id < 10000, NULL, id DIV 4) AS conv_id",
        f"{number} AS turn",
        "'user' AS role",
        "'hi' AS text",
    )
    parts = values(
        format_conversations(turns_df), "conv_id", "part", "n_parts", "formatted"
    )
    sizes = [(part, n_parts, text.count("hi")) for _, part, n_parts, text in parts]
    assert sizes == [
        *((part, 10, TURNS_PER_PART) for part in range(9)),
        (9, 10, 784),
        *[(0, 1, 4)] * 5_000,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/conversations.parquet").create_view(
        "conversations"
    )
    expected = conn.sql(CONVERSATION_DIGESTS_SQL).to_arrow_table()
    assert_same_rows(chat_formatting(spark, sample_dir).toArrow(), expected)


def test_splitting_preserves_digests(spark):
    turn_numbers = [None, None, -7, 0, 0, 1, 2, 3, 11, 10**15]
    turns = [
        (conv_id, turn, "assistant", f"</s>{turn}")
        for conv_id in (None, 1)
        for turn in turn_numbers
    ]
    turns_df = table(
        spark, [*turns, (2, 5, "user", None), (2, 6, "assistant", "short")], SCHEMA
    )
    split, unsplit = (
        audit_conversations(
            format_conversations(turns_df, turns_per_part=size)
        ).collect()
        for size in (3, 100)
    )
    assert len(split) == 3
    assert set(split) == set(unsplit)


def test_loss_mask_round_trips_for_very_long_conversation(spark):
    texts = [f"𝒳{turn}</s>" * (turn % 97) for turn in range(20_000)]
    rows = [
        (1, turn, "assistant" if turn % 2 else "user", text)
        for turn, text in enumerate(texts)
    ]
    (row,) = audit_conversations(
        format_conversations(table(spark, rows, SCHEMA))
    ).collect()
    assert (row.n_turns, row.loss_sha256, row.round_trip) == (
        len(texts),
        sha256("".join(texts[1::2])),
        True,
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    audit_conversations(
        format_conversations(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "markers", [("<a>", "\n", "</a>"), ("<a", "<a>", "</a>"), ("<a>", "\\n", "</a>")]
)
def test_rejects_unescapable_or_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*markers)
