"""Tests that token counts match the tokenizer library and that cached counts are not recomputed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slateworks.llm import token_counts as module
from slateworks.llm.queries import token_counts
from slateworks.llm.token_counts import TokenCountCache
from slateworks.llm.tokenizer import DEFAULT_FILE, Tokenizer
from tests.builders import values
from tests.comparison import plan_of
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    reference_token_ids,
    stored_rows,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 ́'sΣİ1.",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</s>",
    "word",
    "😀",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert tokenizer.ignores_spacing
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == [
        reference_token_ids(text) for text in texts
    ]


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    texts = [
        "two words",
        " two \n\n words ",
        "".join(EDGE_CASE_FRAGMENTS),
        "x\x1cy",
        "",
    ]
    for file, expected_misses in (
        (DEFAULT_FILE, 4),
        ("byte_bpe_50k.json", 5),
        ("piece_bpe_32k.model", 5),
    ):
        cache = TokenCountCache(
            spark, str(tmp_path / "cache"), Tokenizer(tokenizer_path(file))
        )
        assert (
            cache.add_misses(create_documents_df(spark, texts * 2)) == expected_misses
        )
        counts_df = cache.count_tokens(create_documents_df(spark, texts))
        assert collect_by_doc_id(counts_df, "n_tokens") == [
            len(reference_token_ids(text, file)) for text in texts
        ]


def test_reuses_cached_counts_and_appends_only_misses(spark, tmp_path):
    TokenCountCache(spark, f"{tmp_path}/first", Tokenizer()).add_misses(
        create_documents_df(spark, ["known"])
    )
    # Seed the cache with duplicate rows holding a sentinel count that no tokenizer would produce.
    sentinel_df = spark.read.parquet(f"{tmp_path}/first").withColumn(
        "n_tokens", F.lit(77).cast("long")
    )
    sentinel_df.union(sentinel_df).write.partitionBy("tokenizer_version").parquet(
        f"{tmp_path}/cache"
    )
    cache = TokenCountCache(spark, f"{tmp_path}/cache", Tokenizer())
    assert collect_by_doc_id(
        cache.count_tokens(create_documents_df(spark, ["known\n", "a b", "a b", None])),
        "n_tokens",
    ) == [77, 2, 2, 0]
    assert values(spark.read.parquet(cache.path), "n_tokens") == [0, 2, 77, 77]
    assert cache.add_misses(create_documents_df(spark, ["a b", ""])) == 0


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_document_token_counts_match_reference_tokenizer(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    texts = [
        (row["doc_id"], row["text"] or "") for row in stored_rows(data_dir, "documents")
    ]
    counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in texts
    ]
    expected = [(*row, row[2] > 2048) for row in counts]
    assert sorted(
        map(tuple, token_counts(spark, data_dir).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_rejects_unsupported_tokenizer_file_format():
    with pytest.raises(ValueError, match="not a .json or .model"):
        Tokenizer(tokenizer_path("byte_bpe_50k.tiktoken"))


def test_warm_cache_filters_out_most_hits_before_shuffle(
    spark_as_if_large, tmp_path, monkeypatch
):
    def prefilter_spy(*args):
        candidates_df = original_prefilter(*args)
        assert "SortMergeJoin" not in plan_of(candidates_df)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    cache = TokenCountCache(spark_as_if_large, f"{tmp_path}/cache", Tokenizer())
    texts = list(map(str, range(3_000)))
    candidate_counts = []
    original_prefilter = module._sieved
    monkeypatch.setattr(module, "_sieved", prefilter_spy)
    cache.add_misses(create_documents_df(spark_as_if_large, texts[100:]))
    assert cache.add_misses(create_documents_df(spark_as_if_large, texts)) == 100
    assert 100 <= candidate_counts[0] < 200


def test_count_join_spreads_skewed_text_across_partitions(spark, tmp_path):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 16,
        "adaptive.enabled": False,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(300_000).selectExpr(
        "id AS doc_id", "'one copied text' AS text", "7 AS _salt"
    )
    counts_df = TokenCountCache(session, f"{tmp_path}/cache", Tokenizer()).count_tokens(
        skewed_df
    )
    tasks = (
        counts_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "n_tokens", "_salt")
        .count()
        .collect()
    )
    assert {(task["n_tokens"], task["_salt"]) for task in tasks} == {
        (len(reference_token_ids("one copied text")), 7)
    }
    partition_sizes = [task["count"] for task in tasks]
    assert sum(partition_sizes) == 300_000 > 3 * max(partition_sizes)
