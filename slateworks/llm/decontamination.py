"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A word window's fingerprint is the minimum hash of its k-grams. Adjacent windows usually share a fingerprint, which
keeps the fingerprint count low. Identical windows always share one, so there are no false negatives.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.columns import (
    analyse_texts,
    digest,
    join_lookup_results,
    row_key,
    split_batches,
    text_or_empty,
)
from slateworks.llm.words import (
    WordTokenizer,
    hash_ngrams,
    hash_words,
    ngram_start_positions,
)
from slateworks.operators.relational import join_salted, join_broadcast_or_salted
from slateworks.workspace import materialize

WINDOW = 10
NGRAM_SIZE = 5
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
MAX_SIEVE_BYTES = 16 << 20

_WINDOW_KEY = ["fingerprint", "window"]
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Flag the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than ``window`` must match in full. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``gram`` only affects performance.
    Adds ``n_words``, ``n_hit``, ``hit_spans`` (``start`` and ``end`` word offsets), sorted ``item_ids`` and
    ``contaminated``.

    Null and empty texts in either input have no words and never match. Long texts are not truncated. Duplicate
    documents are preserved and duplicate items count once. Items with a null id match but are omitted from
    ``item_ids``. Either input may be empty. Result columns overwrite input columns with the same name.
    """
    overlaps = _find_overlaps(documents, benchmark, window, gram)

    def build_columns(overlap: Column) -> dict[str, Column]:
        array_cols = {
            name: F.coalesce(overlap[name], F.array())
            for name in ("hit_spans", "item_ids")
        }
        return {
            "n_hit": F.zeroifnull(overlap["n_hit"]),
            **array_cols,
            "contaminated": overlap.isNotNull(),
        }

    return join_lookup_results(
        _with_word_count(documents), row_key(), overlaps, build_columns
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the columns unchanged."""
    candidates, item_windows = _candidate_windows(documents, benchmark, window, gram)
    matches = _semi_join_benchmark(candidates, item_windows, _WINDOW_KEY)
    contaminated_keys = materialize(matches.select("key").distinct(), "tainted")
    return documents.join(
        contaminated_keys, row_key() == contaminated_keys["key"], "left_anti"
    )


def winnow(
    word_hashes: np.ndarray, text_ids: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the fingerprints of a batch of texts, with the first and last window offset of each fingerprint's run."""
    gram = min(gram, window)
    ngram_hashes = hash_ngrams(word_hashes, gram)
    starts = ngram_start_positions(text_ids, window)
    min_hashes = ngram_hashes[starts]
    for offset in range(1, window - gram + 1):
        np.minimum(min_hashes, ngram_hashes[starts + offset], out=min_hashes)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
        np.diff(text_ids[starts]) != 0
    )
    # Cap the run length, since repetitive text can keep the same fingerprint indefinitely.
    is_boundary[:: 8 * window] = True
    return (
        min_hashes[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]],
    )


def _candidate_windows(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, ...]:
    """Return the document windows that match a benchmark fingerprint, and all benchmark windows."""
    items = _with_word_count(
        benchmark.select(F.col("item_id").alias("key"), text_or_empty().alias("text"))
    )
    items = materialize(
        items.withColumn("width", F.least("n_words", F.lit(window))).filter(
            "width > 0"
        ),
        "items",
    )
    widths = [row.width for row in items.select("width").distinct().collect()]
    item_fingerprints = materialize(
        _compute_fingerprints(items, widths, gram), "item-fingerprints"
    )

    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    doc_fingerprints = _compute_fingerprints(
        texts, widths, gram, _build_bitmap_filter(item_fingerprints)
    )
    return _expand_to_windows(
        _semi_join_benchmark(doc_fingerprints, item_fingerprints, ["fingerprint"])
    ), _expand_to_windows(item_fingerprints)


def _semi_join_benchmark(
    candidates: DataFrame, benchmark: DataFrame, keys: list[str]
) -> DataFrame:
    """Semi join to the benchmark on ``keys``. Handles skew, since a passage can occur in any number of documents."""
    return join_broadcast_or_salted(
        candidates,
        materialize(benchmark.select(*keys).distinct(), "item-keys"),
        keys,
        "left_semi",
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Compute ``n_hit``, ``hit_spans`` and ``item_ids`` for each contaminated document ``key``.

    Windows are joined only to ``owners``, a hash of the set of items containing the window. Each document then looks
    up each distinct set once. This avoids a many-to-many join when many documents and items share an instruction.
    """
    candidates, item_windows = _candidate_windows(documents, benchmark, window, gram)
    window_index = item_windows.groupBy(*_WINDOW_KEY).agg(
        F.sort_array(F.collect_set("key")).alias("item_ids")
    )
    window_index = materialize(
        window_index.withColumn("owners", digest(F.to_json("item_ids"))), "item-windows"
    )
    matches = join_broadcast_or_salted(
        candidates, window_index.drop("item_ids"), _WINDOW_KEY, "inner"
    )
    matches_by_doc = matches.groupBy("key").agg(
        F.collect_set(F.struct("start", "width")).alias("windows"),
        F.collect_set("owners").alias("owners"),
    )
    positions = F.transform(
        "windows", lambda hit: F.sequence(hit["start"], hit["start"] + hit["width"] - 1)
    )
    coverage = matches_by_doc.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(positions)))
    )
    next_positions = F.transform("hit", lambda position: position + 1)
    spans = F.arrays_zip(
        F.array_except("hit", next_positions).alias("start"),
        F.array_except(next_positions, "hit").alias("end"),
    )
    n_hit = F.size("hit").cast("long")
    doc_spans = materialize(
        coverage.select(
            "key", n_hit.alias("n_hit"), spans.alias("hit_spans"), "owners"
        ),
        "spans",
    )

    set_hashes = doc_spans.select("key", F.explode("owners").alias("owners"))
    item_sets = window_index.select("owners", "item_ids")
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("item_ids")))
    ).alias("item_ids")
    doc_items = (
        join_salted(set_hashes, item_sets.distinct(), "owners", ["key"], "inner")
        .groupBy("key")
        .agg(item_ids)
    )
    return materialize(doc_spans.drop("owners").join(doc_items, "key"), "overlaps")


def _compute_fingerprints(
    texts: DataFrame, widths: Sequence[int], gram: int, bitmap: np.ndarray | None = None
) -> DataFrame:
    """Fingerprint each text at every window width, or only at its own ``width`` if that column exists.

    Emits a row for each fingerprint that passes the optional ``bitmap`` filter. ``stretch`` holds the words covered
    by its windows, beginning at word offset ``start``.
    """
    tokenizer = WordTokenizer(WORD_CHARACTER)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenizer(batch["text"].to_pylist())
            lower_vocab = [
                word.lower() if word.isascii() else word.translate(_LOWER_ASCII)
                for word in words.vocabulary
            ]
            hashes = hash_words(lower_vocab)[words.codes]
            for width in widths:
                fingerprints, first, last = winnow(hashes, words.owners, width, gram)
                mask = (
                    np.ones(len(fingerprints), bool)
                    if bitmap is None
                    else _might_contain(bitmap, fingerprints)
                )
                if "width" in batch.column_names:
                    mask &= batch["width"].to_numpy()[words.owners[first]] == width
                first, last, text_ids = (
                    first[mask],
                    last[mask],
                    words.owners[first[mask]],
                )
                spans = (
                    words.codes[start:end].tolist()
                    for start, end in zip(first, last + width)
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_ids),
                        "fingerprint": fingerprints[mask].view(np.int64),
                        "width": np.full(len(first), width, np.int32),
                        "start": first - words.bounds[text_ids],
                        "stretch": pa.array(
                            [
                                " ".join(map(lower_vocab.__getitem__, span))
                                for span in spans
                            ],
                            "string",
                        ),
                    }
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        fingerprint_batches,
        f"key {key_type}, fingerprint long, width int, start long, stretch string",
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window it covers.

    Joining on the full window text verifies exact matches, so texts sharing only a short common phrase are not joined.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    exploded = fingerprints.withColumn("words", F.split("stretch", " ")).withColumn(
        "shift", offsets
    )
    window = F.array_join(F.slice("words", F.col("shift") + 1, F.col("width")), " ")
    start = F.col("start") + F.col("shift")
    return exploded.select(
        "key", "fingerprint", window.alias("window"), start.alias("start"), "width"
    )


def _build_bitmap_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap of benchmark fingerprints to filter out most non-matches before the join.

    Allocates at least 1,024 bits per fingerprint, capped at ``MAX_SIEVE_BYTES``. Beyond the cap, a larger benchmark
    only raises the false positive rate.
    """
    num_blocks = min(
        1 << (16 * item_fingerprints.count()).bit_length(), MAX_SIEVE_BYTES // 8
    )
    block_index = (
        F.shiftright("fingerprint", 6).bitwiseAND(num_blocks - 1).alias("cell")
    )
    bits = F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits")
    nonzero_blocks = item_fingerprints.groupBy(block_index).agg(bits).toArrow()
    bitmap = np.zeros(num_blocks, np.int64)
    bitmap[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap


def _might_contain(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    signed = fingerprints.view(np.int64)
    return (bitmap[(signed >> 6) & (len(bitmap) - 1)] >> (signed & 63)) & 1 == 1


def _with_word_count(texts: DataFrame) -> DataFrame:
    tokenizer = WordTokenizer(WORD_CHARACTER)
    return analyse_texts(
        texts,
        lambda batch: [(count,) for count in tokenizer.count(batch)],
        "n_words long",
    )
