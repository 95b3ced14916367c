"""Pack documents into fixed-length training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slateworks.llm.columns import repartition_by_group, split_batches, text_or_empty
from slateworks.llm.tokenizer import BATCH_TEXT_BYTES, TOKEN_DTYPE, Tokenizer

SEQUENCE_LENGTH = 2048
POOL_BYTES = 24 << 20

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, repeat long"
)
_BYTES_PER_ROW = 200


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and pack into sequences of at most ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split, into full-length pieces and a remainder. Returns one row per
    piece: ``doc_id``, the zero-based ``piece`` index, ``start`` within the document, ``length``, ``ids`` (32-bit
    little-endian token ids), ``sequence_id`` and ``offset`` within that sequence.

    Pieces are hash-partitioned into pools of about ``pool_bytes`` of input text, and each pool is packed by one
    task. This gives every pool a representative length distribution regardless of sources and duplicates, at a cost
    of about half a sequence of unused capacity per pool.

    A null or empty text yields only ``eos_token_id``. Null document ids are preserved and duplicate rows are each
    packed. Ties in length are broken by id. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _BYTES_PER_ROW)).first()[
            0
        ]
        or 1
    )
    n_pools = math.ceil(total_bytes / pool_bytes)
    encode = tokenizer.for_tasks(documents.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        eos = np.array([eos_token_id], TOKEN_DTYPE)
        occurrences = Counter()
        for batch in split_batches(batches, BATCH_TEXT_BYTES):
            pieces = []
            for doc_id, encoded_text in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())
            ):
                token_ids = np.concatenate([encoded_text, eos])
                occurrences[key := (doc_id, xxhash.xxh3_64_intdigest(token_ids))] += 1
                for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
                    chunk = token_ids[start : start + capacity]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(chunk),
                            chunk.tobytes(),
                            occurrences[key],
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=arrow_schema)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("doc_id", "ascending"), ("piece", "ascending"), ("ids", "ascending")]
        )
        lengths = pool["length"].to_pylist()
        sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
        for sequence_index, row_indices in enumerate(
            pack_best_two_fit(lengths, capacity)
        ):
            offset = 0
            for row_index in row_indices:
                sequence_indices[row_index], offsets[row_index] = sequence_index, offset
                offset += lengths[row_index]
        sequence_ids = pa.array(sequence_indices * n_pools + pool["pool"].to_numpy())
        return pool.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece", "ids", "repeat"), F.lit(n_pools)
    ).cast("int")
    partitioned = repartition_by_group(
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA).withColumn("pool", pool_id),
        "pool",
        n_pools,
    )
    packed = partitioned.groupBy("pool").applyInArrow(
        pack_pool, f"{_PIECE_SCHEMA}, pool int, sequence_id long, offset long"
    )
    return packed.drop("pool", "repeat")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its ``ids``, ``length`` and each piece's document id and offset.

    Null document ids are preserved in ``doc_ids``. Other columns are ignored, and empty input returns no rows.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("length")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
        ).alias("ids"),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield each bin as indices into ``lengths``. No length may exceed ``capacity``.

    Each bin is filled greedily with the longest item that fits. If it then holds more than one item, the smallest is
    swapped for the best-fitting pair of unpacked items, provided the swap leaves less free space.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked.sizes:
        bin_items, free_space = [], capacity
        while size := unpacked.longest_within(free_space):
            bin_items.append(unpacked.take(size))
            free_space -= size
        min_size = lengths[bin_items[-1]]
        if (
            free_space
            and len(bin_items) > 1
            and sum(pair := unpacked.best_pair(free_space + min_size)) > min_size
        ):
            unpacked.put_back(bin_items.pop(), min_size)
            bin_items.extend(map(unpacked.take, pair))
        yield bin_items


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by size. The bin capacity bounds the number of distinct sizes."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.waiting = defaultdict(list)
        for index in reversed(range(len(lengths))):
            self.waiting[lengths[index]].append(index)
        self.sizes = sorted(self.waiting)

    def longest_within(self, free_space: int) -> int:
        n_fitting = bisect_right(self.sizes, free_space)
        return self.sizes[n_fitting - 1] if n_fitting else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two sizes that best fill ``free_space``, or ``()`` if no pair fits. Ties favour similar sizes."""
        best = ()
        low = 0
        high = bisect_right(self.sizes, free_space) - 1
        while low < high or (low == high and len(self.waiting[self.sizes[low]]) > 1):
            pair = self.sizes[high], self.sizes[low]
            if sum(pair) > free_space:
                high -= 1
            else:
                best, low = max(pair, best, key=sum), low + 1
        return best

    def take(self, size: int) -> int:
        if len(self.waiting[size]) == 1:
            del self.sizes[bisect_left(self.sizes, size)]
        return self.waiting[size].pop()

    def put_back(self, index: int, size: int) -> None:
        if not self.waiting[size]:
            insort(self.sizes, size)
        self.waiting[size].append(index)
