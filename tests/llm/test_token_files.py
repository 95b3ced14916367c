"""Tests that token files round-trip the tokenizer library's exact IDs, read by document or by sequence."""

import shutil
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slateworks.llm import token_files as module
from slateworks.llm.queries import token_files
from slateworks.llm.token_files import (
    TokenSequenceDataset,
    read_tokenized_documents,
    write_token_files,
)
from slateworks.llm.tokenizer import BYTE_LEVEL_FILE, Tokenizer
from tests.builders import values
from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    generate_text,
    stored_rows,
    tokenizer_path,
)
from tests.llm.merkle import sha256

SEQUENCE_LENGTH = 16
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0  　'sS1.!é<",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
    "word",
    "映😀",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(tokenizer_path(BYTE_LEVEL_FILE))


@pytest.fixture(scope="module")
def dataset(spark_as_if_large, tmp_path_factory):
    """Write many small shards and batches, and return the dataset path and each document's expected token IDs.

    "!" has the same ID as the end-of-document token.
    """
    rng = Random(0)
    path = f"{tmp_path_factory.mktemp('tokens')}/the dataset"
    texts = [
        rng.choice([None, "!", "! ! !", generate_text(seed, rng.choice([1, 5, 300]))])
        for seed in range(300)
    ]
    documents_df = create_documents_df(spark_as_if_large, texts).withColumns(
        dict.fromkeys(["tie", "shard", "ids", "a.b"], F.lit(1))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "BATCH_SEQUENCES", 3)
        write_token_files(
            documents_df,
            path,
            Tokenizer(tokenizer_path(BYTE_LEVEL_FILE)),
            SEQUENCE_LENGTH,
            shard_text_bytes=4_000,
        )
    return path, [
        [*reference_token_ids(text or "", BYTE_LEVEL_FILE), 0] for text in texts
    ]


@settings(max_examples=500)
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert [ids.tolist() for ids in tokenizer.encode(texts)] == [
        reference_token_ids(text, BYTE_LEVEL_FILE) for text in texts
    ]


def test_documents_round_trip_in_order_across_batches_and_shards(spark, dataset):
    path, expected = dataset
    actual = values(read_tokenized_documents(spark, path))
    assert [np.frombuffer(ids, "<u4").tolist() for *_, ids in actual] == expected
    assert [row[:2] for row in actual] == list(
        enumerate(accumulate(map(len, expected[:-1]), initial=0))
    )


def test_sequences_have_fixed_length_with_padding_only_at_shard_end(dataset):
    path, expected = dataset
    sequences = list(TokenSequenceDataset(path))
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {
        (SEQUENCE_LENGTH, SEQUENCE_LENGTH)
    }
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == sum(expected, [])
    assert (
        8
        < sum(mask.false_count > 0 for _, mask in sequences)
        <= len(list(Path(path).glob("*.arrow")))
    )


def test_random_access_to_sequences_is_zero_copy(dataset):
    sequences = TokenSequenceDataset(dataset[0])
    in_order = list(sequences)
    indices = Random(0).sample(range(-len(sequences), len(sequences)), 200)
    allocated_before = pa.total_allocated_bytes()
    sampled = [sequences[index] for index in indices]
    assert pa.total_allocated_bytes() <= allocated_before
    assert sampled == [in_order[index] for index in indices]
    assert not sampled[0][0].to_numpy(zero_copy_only=True).flags.writeable


def test_shard_is_readable_as_arrow_file_and_as_stream_after_magic_bytes(dataset):
    shard_bytes = min(Path(dataset[0]).glob("*.arrow")).read_bytes()
    shard_table = pa.ipc.open_file(shard_bytes).read_all()
    assert shard_table.schema.types[:2] == [
        pa.list_(pa.uint16(), SEQUENCE_LENGTH),
        pa.list_(pa.bool_(), SEQUENCE_LENGTH),
    ]
    assert pa.ipc.open_stream(shard_bytes[8:]).read_all() == shard_table


def test_ignores_partial_shard_from_failed_attempt(spark, dataset, tmp_path):
    copy_dir = Path(shutil.copytree(dataset[0], tmp_path / "copy"))
    # Simulate a partially written shard.
    (copy_dir / "shard-00000-lost.arrow").write_bytes(
        min(copy_dir.glob("*.arrow")).read_bytes()[:200]
    )
    assert values(read_tokenized_documents(spark, str(copy_dir))) == values(
        read_tokenized_documents(spark, dataset[0])
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, ["more"]), str(copy_dir), Tokenizer()
        )


def test_token_ids_above_uint16_use_wider_type(spark, tmp_path):
    file = "piece_bpe_32k.model"
    write_token_files(
        create_documents_df(spark, ["a b"]),
        f"{tmp_path}/new",
        Tokenizer(tokenizer_path(file)),
        4,
        end_id=70_000,
    )
    ((ids, mask),) = TokenSequenceDataset(f"{tmp_path}/new")
    assert ids.filter(mask).to_pylist() == [*reference_token_ids("a b", file), 70_000]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sequential_encoding(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = []
    start = 0
    rows = [
        (row["doc_id"], row["text"] or "") for row in stored_rows(data_dir, "documents")
    ]
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, sha256(row[1]))
    ):
        ids = np.array([*reference_token_ids(text, BYTE_LEVEL_FILE), 0], "<u4")
        expected.append((start, doc_id, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        values(token_files(spark, data_dir), "start", "doc_id", "n_tokens", "ids_crc32")
        == expected
    )
