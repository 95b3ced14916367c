"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slateworks.llm import columns
from slateworks.llm.packing import assemble_sequences, pack_best_two_fit, pack_documents
from slateworks.llm.queries import read_corpus_table, sequence_packing
from slateworks.llm.tokenizer import Tokenizer
from tests.builders import values
from tests.llm.conftest import EDGE_CASE_DOCUMENTS
from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    generate_text,
    stored_rows,
    table,
)


def expected_pieces(rows, capacity):
    encoded_docs = [
        (doc_id, np.array([*reference_token_ids(text or ""), 0], "<u4"))
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            start // capacity,
            start,
            token_ids[start : start + capacity].tobytes(),
        )
        for doc_id, token_ids in encoded_docs
        for start in range(0, len(token_ids), capacity)
    ]


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_swapping_smallest_item_for_a_pair_saves_a_bin_over_greedy_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[item] for item in items] for items in pack_best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@given(st.lists(st.integers(1, 20), max_size=25))
def test_bin_load_matches_greedy_packing_with_best_swap(lengths):
    remaining = sorted(lengths, reverse=True)
    bins = list(pack_best_two_fit(lengths, 20))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    for items in bins:
        greedy_bin, skipped = [], []
        for length in remaining:
            (greedy_bin if sum(greedy_bin) + length <= 20 else skipped).append(length)
        pair_sums = [
            first + second
            for index, first in enumerate(skipped)
            for second in skipped[:index]
            if len(greedy_bin) > 1
        ]
        candidate_loads = [
            sum(greedy_bin[:-1]) + last for last in [greedy_bin[-1], *pair_sums]
        ]
        assert sum(lengths[item] for item in items) == max(
            load for load in candidate_loads if load <= 20
        )
        for item in items:
            remaining.remove(lengths[item])


def test_edge_case_documents_are_packed_without_token_loss(spark, awkward_dir):
    documents_df = read_corpus_table(spark, awkward_dir, "documents").withColumns(
        dict.fromkeys(["pool", "ids"], F.lit(1))
    )
    pieces = pack_documents(
        documents_df, Tokenizer(), capacity=300, pool_bytes=200_000
    ).collect()
    expected = expected_pieces([row[:2] for row in EDGE_CASE_DOCUMENTS], 300)
    assert Counter(
        (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces
    ) == Counter(expected)
    assert_gapless(pieces, 300)


def test_splits_only_documents_exceeding_capacity(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, ["a " * 7, "a " * 8]), Tokenizer(), capacity=8
    )
    assert values(pieces_df, "doc_id", "piece", "length") == [
        (0, 0, 8),
        (1, 0, 8),
        (1, 1, 1),
    ]


def test_sequences_match_document_tokens_and_are_independent_of_partitioning(spark):
    texts = [generate_text(seed % 20, seed % 20) for seed in range(60)]
    partitioned_dfs = (
        create_documents_df(spark, texts).repartition(partition_count)
        for partition_count in (1, 5)
    )
    single_partition_df, multi_partition_df = (
        assemble_sequences(pack_documents(df, Tokenizer(), 80, pool_bytes=6_000))
        for df in partitioned_dfs
    )
    sequences = values(single_partition_df)
    assert sequences == values(multi_partition_df)
    for _, token_bytes, length, doc_ids, _ in sequences:
        expected = [
            token
            for doc_id in doc_ids
            for token in [*reference_token_ids(texts[doc_id]), 0]
        ]
        assert (np.frombuffer(token_bytes, "<u4").tolist(), length) == (
            expected,
            len(expected),
        )


def test_pools_sharing_a_partition_are_packed_independently(spark, monkeypatch):
    documents_df = create_documents_df(
        spark, [generate_text(seed, seed % 20) for seed in range(60)]
    )
    expected = values(pack_documents(documents_df, Tokenizer(), 80, pool_bytes=3_000))
    monkeypatch.setattr(columns, "MAX_PARTITIONS", 2)
    pieces_df = pack_documents(documents_df, Tokenizer(), 80, pool_bytes=3_000)
    assert (values(pieces_df), pieces_df.rdd.getNumPartitions()) == (expected, 2)


def test_sample_sequence_count_is_near_optimal(spark, sample_dir):
    pieces = sequence_packing(spark, sample_dir).collect()
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")],
        2048,
    )
    assert sorted(row[:5] for row in pieces) == sorted(
        (*key, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *key, token_bytes in expected
    )
    assert (
        assert_gapless(pieces, 2048)
        <= math.ceil(sum(row.length for row in pieces) / 2048) + 2
    )


def test_assemble_sequences_preserves_null_ids_and_handles_empty_input(spark):
    pieces_df = pack_documents(
        table(spark, [(None, None), (1, "")], "doc_id long, text string"), Tokenizer()
    )
    (row,) = assemble_sequences(pieces_df).collect()
    assert (row.ids, row.length, row.doc_ids, row.offsets) == (
        bytes(8),
        2,
        [1, None],
        [0, 1],
    )
    assert assemble_sequences(pieces_df.limit(0)).isEmpty()
