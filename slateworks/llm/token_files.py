"""Store token ids in Arrow files that give a trainer zero-copy random access to sequences, with no parsing.

A dataset is a directory of shards, each an Arrow stream with the footer that makes it a random-access file. Each row is
one sequence:

====================  ================================  ===========================================================
``input_ids``         fixed-size list of 16 or 32 bits  concatenated documents, each terminated by the end id
``attention_mask``    fixed-size list of booleans       false for the padding of a shard's last sequence
``starts``            list of ``doc_id``, ``offset``    documents starting here; texts may also contain the end id
====================  ================================  ===========================================================

Each task streams one range partition into a shard whose file name is unique to the task attempt. Readers only use
shards listed in the Parquet table ``index``, which Spark commits last, so files orphaned by a lost executor are ignored.
"""

import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.llm.columns import (
    MAX_PARTITIONS,
    repartition_by_group,
    digest,
    split_batches,
    text_or_empty,
)
from slateworks.llm.packing import SEQUENCE_LENGTH
from slateworks.llm.tokenizer import BATCH_TEXT_BYTES, TOKEN_DTYPE, Tokenizer
from slateworks.operators.ordering import (
    GLOBAL_GROUP_KEY,
    RunningTotal,
    as_global_group,
    totals_before,
)
from slateworks.sources import files
from slateworks.workspace import scratch_space, get_task_slots

SHARD_TEXT_BYTES = 48 << 20
BATCH_SEQUENCES = 256

_SHARD_SCHEMA = (
    "shard int, file string, n_documents long, n_sequences long, n_tokens long"
)
_INDEX_SCHEMA = f"{_SHARD_SCHEMA}, first_sequence long, first_token long"
_DOCUMENT_START_TYPE = pa.struct({"doc_id": pa.int64(), "offset": pa.int32()})
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_BYTES_PER_ROW = 100
_MAX_OPEN_SHARDS = 256


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize documents and write them to a new directory as packed sequences of ``length`` tokens.

    Documents are ordered by ascending ``doc_id``, and each is terminated by ``end_id``. A shard holds whole documents
    totalling about ``shard_text_bytes`` of text. Spark samples the range partition boundaries, so padding positions may
    differ between runs; the ids and their order do not. ``path`` must be on a file system that PyArrow can open from
    every executor.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed. Null ``doc_id``
    values sort last, ties are broken by ascending text digest, and duplicate rows are preserved. Other columns are
    ignored, and empty input produces a dataset with no shards.
    """
    spark = documents.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _BYTES_PER_ROW)).first()[
            0
        ]
        or 0
    )
    num_shards = min(
        max(math.ceil(total_bytes / shard_text_bytes), get_task_slots(spark)),
        MAX_PARTITIONS,
    )
    encode = tokenizer.for_tasks(spark)
    uri = _resolve_uri(spark, path)
    id_type = (
        np.uint16
        if max(tokenizer.largest_id(), end_id) <= np.iinfo(np.uint16).max
        else np.uint32
    )

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        end_token = np.array([end_id], TOKEN_DTYPE)
        for batch in split_batches(batches, BATCH_TEXT_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())
            ):
                yield doc_id, np.concatenate([ids, end_token])

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _iter_sequence_batches(
            encode_documents(batches), length, id_type, end_id
        )
        if (first := next(sequences, None)) is not None:
            yield _write_shard(
                uri,
                TaskContext.get().partitionId(),
                first.schema,
                chain([first], sequences),
            )

    order = F.asc_nulls_last("doc_id"), "tie"
    partitioned = texts.withColumn("tie", digest(F.col("text"))).repartitionByRange(
        num_shards, *order
    )
    with scratch_space(spark):
        shards = as_global_group(
            partitioned.sortWithinPartitions(*order).mapInArrow(
                write_shard, _SHARD_SCHEMA
            ),
            "shards",
        )
        totals = {
            "first_sequence": RunningTotal(F.col("n_sequences")),
            "first_token": RunningTotal(F.col("n_tokens")),
        }
        totals_before(shards, [GLOBAL_GROUP_KEY], ["shard"], totals).drop(
            GLOBAL_GROUP_KEY
        ).write.parquet(f"{path}/index")


def read_tokenized_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset, excluding padding) and ``ids``.

    The ids are 32-bit little-endian integers and include the end id. Each task reads a shard one batch at a time.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    uri = _resolve_uri(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with _open_file(uri, shard["file"], mapped=False) as file:
                yield from _read_shard_documents(
                    pa.ipc.open_file(file), shard["first_token"]
                )

    partitioned_index = repartition_by_group(index, "shard", max(index.count(), 1))
    return partitioned_index.mapInArrow(
        read_shards, "doc_id long, start long, ids binary"
    )


class TokenSequenceDataset(Sequence):
    """Random access to a dataset's sequences for training, without Spark. ``uri`` is a URI or an absolute path.

    Each item is an (``input_ids``, ``attention_mask``) pair of Arrow arrays. Local shards are memory-mapped, so both
    are zero-copy views. On other file systems, only the batch containing the sequence is fetched.
    """

    def __init__(self, uri: str) -> None:
        fs, directory = _get_filesystem(uri)
        self._shards = (
            pq.read_table(f"{directory}/index", filesystem=fs)
            .sort_by("shard")
            .to_pylist()
        )
        self._reader = lru_cache(_MAX_OPEN_SHARDS)(
            lambda file: pa.ipc.open_file(_open_file(uri, file, mapped=True))
        )

    def __len__(self) -> int:
        return sum(
            shard["first_sequence"] + shard["n_sequences"]
            for shard in self._shards[-1:]
        )

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        number = range(len(self))[number]
        shard = self._shards[
            bisect_right(
                self._shards, number, key=lambda entry: entry["first_sequence"]
            )
            - 1
        ]
        reader = self._reader(shard["file"])
        batch_index, row = divmod(
            number - shard["first_sequence"],
            int(reader.schema.metadata[b"batch_sequences"]),
        )
        batch = reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


def _iter_sequence_batches(
    documents: Iterable[tuple], length: int, id_type: type, pad_id: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into batches of ``BATCH_SEQUENCES`` sequences. Only the last batch may be smaller."""
    capacity = BATCH_SEQUENCES * length
    buffer = np.full(capacity, pad_id, id_type)
    num_tokens = 0
    starts = []
    for doc_id, ids in documents:
        starts.append((doc_id, num_tokens))
        for chunk in np.split(ids, range(capacity - num_tokens, len(ids), capacity)):
            buffer[num_tokens : num_tokens + len(chunk)] = chunk
            num_tokens += len(chunk)
            if num_tokens == capacity:
                yield _to_record_batch(buffer, num_tokens, starts, length)
                buffer = np.full(capacity, pad_id, id_type)
                num_tokens = 0
                starts = []
    if num_tokens:
        yield _to_record_batch(
            buffer[: math.ceil(num_tokens / length) * length],
            num_tokens,
            starts,
            length,
        )


def _to_record_batch(
    ids: np.ndarray, num_tokens: int, starts: list[tuple], length: int
) -> pa.RecordBatch:
    starts_by_sequence = [[] for _ in range(len(ids) // length)]
    for doc_id, offset in starts:
        starts_by_sequence[offset // length].append((doc_id, offset % length))
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            np.arange(len(ids)) < num_tokens, length
        ),
        "starts": pa.array(starts_by_sequence, pa.list_(_DOCUMENT_START_TYPE)),
    }
    return pa.record_batch(columns, metadata={"batch_sequences": str(BATCH_SEQUENCES)})


def _write_shard(
    uri: str, shard_id: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write ``batches`` to a uniquely named shard file and return its index entry."""
    fs, directory = _get_filesystem(uri)
    fs.create_dir(directory)
    file_name = f"shard-{shard_id:05d}-{uuid.uuid4().hex}.arrow"
    counts = np.zeros((3, 1), np.int64)
    with fs.open_output_stream(f"{directory}/{file_name}") as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            counts[:, 0] += (
                len(batch["starts"].values),
                len(batch),
                batch["attention_mask"].values.true_count,
            )
    column_names = ["shard", "file", "n_documents", "n_sequences", "n_tokens"]
    return pa.record_batch(
        [pa.array([shard_id], pa.int32()), pa.array([file_name]), *counts], column_names
    )


def _read_shard_documents(
    reader: pa.RecordBatchFileReader, first_token: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble a shard's documents. Each ends at the next document or the end of the shard, and may span batches."""
    pending, token_offset = [], first_token
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids = (
            batch["input_ids"]
            .values.filter(batch["attention_mask"].values)
            .to_numpy()
            .astype(TOKEN_DTYPE)
        )
        doc_ids, offsets = batch["starts"].values.flatten()
        rows = batch["starts"].value_parent_indices().to_numpy()
        boundaries = rows * batch["input_ids"].type.list_size + offsets.to_numpy()
        continuation, *first_chunks = np.split(ids, boundaries)
        for _, _, chunks in pending:
            chunks.append(continuation)
        pending += zip(
            doc_ids.to_pylist(),
            (token_offset + boundaries).tolist(),
            ([chunk] for chunk in first_chunks),
        )
        token_offset += len(ids)
        completed, pending = (
            (pending, [])
            if i == reader.num_record_batches - 1
            else (pending[:-1], pending[-1:])
        )
        if completed:
            documents = [
                (doc_id, start, b"".join(chunks)) for doc_id, start, chunks in completed
            ]
            yield pa.record_batch(list(zip(*documents)), schema=_DOCUMENT_SCHEMA)


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI using Spark's file system configuration."""
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _open_file(uri: str, file: str, mapped: bool) -> pa.NativeFile:
    fs, directory = _get_filesystem(uri)
    is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
    return (
        pa.memory_map(f"{directory}/{file}")
        if mapped and is_local
        else fs.open_input_file(f"{directory}/{file}")
    )
