"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

One row per shingle and document would be many times larger than the corpus. Instead, distinct texts are
hash-partitioned into blocks and shingle hashes are range-partitioned into shards. Each block sends its counts to each
shard as one packed row, and the shard responds with the corpus totals in the same order. A shingle that occurs in
every text costs one entry per block, and both blocks and shards are bounded in size.

The row count would be quadratic in the number of blocks if each wrote to every shard, so a sender is limited to
``MAX_FAN_OUT`` receivers. Above that, intermediate nodes partially aggregate the counts and route the totals back.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from slateworks.llm.columns import repartition_by_group, split_batches
from slateworks.llm.words import (
    LETTERS_AND_DIGITS,
    WordTokenizer,
    hash_ngrams,
    hash_words,
)
from slateworks.workspace import get_task_slots

BLOCK_BYTES = 8 << 20
MAX_FAN_OUT = 4_096
VECTOR_SCHEMA = "text_id long, digest binary, features binary, weights binary, weight double, shared double"

_BYTES_PER_TEXT = 200
_COUNT_REQUEST_SCHEMA = "sender int, receiver int, shingles binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "sender int, receiver int, totals binary"
_ARROW_VECTOR_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "digest": pa.binary(),
        "features": pa.binary(),
        "weights": pa.binary(),
        "weight": pa.float64(),
        "shared": pa.float64(),
    }
)


def damped_idf(doc_freq: np.ndarray | int, n_texts: int) -> np.ndarray:
    """Compute log-damped IDF. With plain IDF, near duplicates would look less similar as their number grows."""
    return 1 + np.log1p(np.log(n_texts / doc_freq))


def build_shingle_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, width: int, min_shared_ratio: float
) -> DataFrame:
    """Build TF-IDF vectors for texts that share at least ``min_shared_ratio`` of their weight with other texts.

    The remaining texts cannot reach that weighted Jaccard similarity with any other text. ``texts`` has ``digest`` and
    ``text`` columns and may contain duplicates; ``n_texts`` and ``n_bytes`` describe the deduplicated texts. Document
    frequencies count each distinct text once.

    Each vector has ``features`` (64-bit hashes), their ``weights`` (32-bit floats), the total ``weight`` and its
    ``shared`` portion. Shingles unique to a text are merged into one feature, which does not affect similarity.
    Features follow a global order: by ascending document frequency, then by hash.
    """
    n_blocks = max(
        get_task_slots(texts.sparkSession),
        math.ceil((n_bytes + n_texts * _BYTES_PER_TEXT) / BLOCK_BYTES),
    )
    tokenizer = WordTokenizer(LETTERS_AND_DIGITS)
    first_hop = _Hop.first(n_blocks)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(_deduplicate_within_partition(batches)):
            words = tokenizer(batch["text"].to_pylist())
            word_hashes = hash_words(map(str.casefold, words.vocabulary)).astype(
                np.uint32
            )[words.codes]
            hashed_texts = (
                word_hashes[start:end].tobytes()
                for start, end in pairwise(words.bounds.tolist())
            )
            # Pad short texts to one shingle. Texts without words use their digest, so they match no other text.
            padded = [
                (hashes or digest).ljust(4 * width, b"\0")
                for hashes, digest in zip(hashed_texts, batch["digest"].to_pylist())
            ]
            yield pa.record_batch(
                {"digest": batch["digest"], "words": pa.array(padded, pa.binary())}
            )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate([hashes for hashes, _ in _count_shingles(block, width)]),
            return_counts=True,
        )
        return first_hop.ask(block["block"][0].as_py(), shingles, counts)

    def build_block_vectors(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        counts_per_text = _count_shingles(block, width)
        inverse = np.unique(
            np.concatenate([hashes for hashes, _ in counts_per_text]),
            return_inverse=True,
        )[1]
        doc_freqs = unpack(responses.sort_by("receiver")["totals"], np.float32)[0][
            inverse
        ]
        idf = damped_idf(doc_freqs.astype(float), n_texts)
        is_shared = doc_freqs > 1
        vectors = []
        end = 0
        block_id = block["block"][0].as_py()
        for index, (digest, (shingles, term_freqs)) in enumerate(
            zip(block["digest"].to_pylist(), counts_per_text)
        ):
            start, end = end, end + len(shingles)
            weights = (term_freqs * idf[start:end]).astype(np.float32)
            shared_mask = is_shared[start:end]
            total_weight = weights.sum(dtype=float)
            shared_weight = weights[shared_mask].sum(dtype=float)
            if shared_weight >= min_shared_ratio * total_weight:
                shared_order = np.argsort(doc_freqs[start:end], kind="stable")[
                    (~shared_mask).sum() :
                ]
                features = np.append(
                    np.uint64(xxhash.xxh3_64_intdigest(digest)), shingles[shared_order]
                )
                weights = np.append(
                    weights[~shared_mask].sum(dtype=float), weights[shared_order]
                ).astype(np.float32)
                packed = features[weights > 0].tobytes(), weights[weights > 0].tobytes()
                vectors.append(
                    (
                        index * n_blocks + block_id,
                        digest,
                        *packed,
                        total_weight,
                        shared_weight,
                    )
                )
        return pa.Table.from_struct_array(
            pa.array(vectors, pa.struct(_ARROW_VECTOR_SCHEMA))
        )

    hashed = texts.mapInArrow(hash_texts, "digest binary, words binary")
    with_block_id = hashed.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).cast("int")
    )
    blocks = (
        repartition_by_group(with_block_id, "block", n_blocks)
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    responses = first_hop.answer(
        blocks.applyInArrow(count_block_shingles, _COUNT_REQUEST_SCHEMA)
    )
    return blocks.cogroup(responses).applyInArrow(build_block_vectors, VECTOR_SCHEMA)


@dataclass(frozen=True)
class _Hop:
    """One hop of the multi-stage shuffle from blocks to shards. Both have ids below ``nodes``, a power of ``fan_out``.

    The receiver id is the sender id in base ``fan_out``, with the digit at place value ``stride`` taken from the
    shingle's shard id. The most significant digit is replaced first, so every receiver gets a contiguous hash range
    and about as many hashes as a block holds.
    """

    nodes: int
    fan_out: int
    stride: int

    @classmethod
    def first(cls, n_blocks: int) -> "_Hop":
        n_hops = next(
            candidate for candidate in count(1) if MAX_FAN_OUT**candidate >= n_blocks
        )
        fan_out = next(width for width in count(1) if width**n_hops >= n_blocks)
        return cls(fan_out**n_hops, fan_out, fan_out ** (n_hops - 1))

    def ask(self, sender: int, shingles: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack a sender's sorted, distinct shingles and their counts into one request row per receiver."""
        shards = (
            (shingles >> np.uint64(32)) * np.uint64(self.nodes) >> np.uint64(32)
        ).astype(np.int32)
        receivers, starts = np.unique(
            shards - shards % self.stride + sender % self.stride, return_index=True
        )
        offsets = np.append(starts, len(shingles))
        routing = {"sender": np.full_like(receivers, sender), "receiver": receivers}
        return pa.table(
            routing
            | {
                "shingles": pack(shingles, offsets),
                "counts": pack(counts.astype(np.float32), offsets),
            }
        )

    def answer(self, requests_df: DataFrame) -> GroupedData:
        """Return the corpus ``totals`` for each request from :meth:`ask`, in shingle order and grouped by sender."""
        next_hop = _Hop(self.nodes, self.fan_out, self.stride // self.fan_out)

        def compute_totals(requests: pa.Table) -> pa.Table:
            _, inverse, offsets, sums = _aggregate_shingle_counts(requests)
            return requests.select(["sender", "receiver"]).append_column(
                "totals", pack(sums[inverse], offsets)
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            shingles, _, _, sums = _aggregate_shingle_counts(requests)
            return next_hop.ask(requests["receiver"][0].as_py(), shingles, sums)

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            (_, inverse, offsets, _), totals = (
                _aggregate_shingle_counts(requests),
                unpack(responses.sort_by("receiver")["totals"], np.float32)[0],
            )
            return requests.select(["sender", "receiver"]).append_column(
                "totals", pack(totals[inverse], offsets)
            )

        by_receiver = repartition_by_group(requests_df, "receiver", self.nodes).groupBy(
            "receiver"
        )
        if self.stride == 1:
            responses_df = by_receiver.applyInArrow(
                compute_totals, _COUNT_RESPONSE_SCHEMA
            )
        else:
            next_responses = next_hop.answer(
                by_receiver.applyInArrow(forward_requests, _COUNT_REQUEST_SCHEMA)
            )
            responses_df = by_receiver.cogroup(next_responses).applyInArrow(
                route_responses, _COUNT_RESPONSE_SCHEMA
            )
        return repartition_by_group(responses_df, "sender", self.nodes).groupBy(
            "sender"
        )


def _aggregate_shingle_counts(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the requests' distinct shingles, each entry's index into them, the row offsets and the summed counts."""
    shingles, offsets = unpack(requests["shingles"], np.uint64)
    distinct, inverse = np.unique(shingles, return_inverse=True)
    return (
        distinct,
        inverse,
        offsets,
        np.bincount(inverse, unpack(requests["counts"], np.float32)[0]).astype(
            np.float32
        ),
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one Arrow binary value."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack`, returning the concatenated values and their slice offsets."""
    buffers = column.to_pylist()
    return (
        np.frombuffer(b"".join(buffers), dtype),
        np.cumsum([0, *map(len, buffers)]) // np.dtype(dtype).itemsize,
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by digest before the shuffle, so even a heavily duplicated text sends its block one row per task."""
    seen = set()
    for batch in batches:
        index_by_digest = {
            digest: index
            for index, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(index_by_digest)
        yield batch.take(pa.array(index_by_digest.values(), pa.int64()))


def _count_shingles(block: pa.Table, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's sorted, distinct shingle hashes and their term frequencies."""
    words, offsets = unpack(block["words"], np.uint32)
    hashes = hash_ngrams(words, width)
    return [
        np.unique(hashes[start : end - width + 1], return_counts=True)
        for start, end in pairwise(offsets.tolist())
    ]
