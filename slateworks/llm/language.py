"""Word-level language identification that splits mixed-language text into labelled spans."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.llm.columns import (
    SLICE_BYTES,
    analyse_texts,
    text_slices,
    text_or_empty,
)
from slateworks.llm.words import (
    LETTERS,
    WordTokenizer,
    code_points,
    hash_ngrams,
    ngram_start_positions,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 20.0
# Unicode ranges of the major scripts. All other letters share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}

_NGRAM_LENGTHS = (1, 2, 3, 4)
_NGRAM_BUCKETS = 1 << 16
_NUM_FEATURES = _NGRAM_BUCKETS + len(SCRIPT_RANGES) + 1
_SMOOTHING_WEIGHT = 0.01
_MIN_SCRIPT_SHARE = 0.02
_SCRIPT_MISMATCH_PENALTY = 1e4
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang string, start long, end long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character n-grams, and the scripts each language uses."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, vocabulary: list[str]) -> np.ndarray:
        """Return log-likelihoods by word and language, relative to each word's highest-scoring language.

        Candidates are limited to languages that use the word's script. If none does, all languages are candidates.
        """
        buckets, word_ids = _hash_ngrams(vocabulary)
        scores = np.stack(
            [
                np.bincount(word_ids, log_probs[buckets], len(vocabulary))
                for log_probs in self.gram_scores
            ],
            axis=1,
        )
        # Each character appears in n-grams of every length, so normalise to avoid overcounting it.
        scores = (
            scores / len(_NGRAM_LENGTHS)
            - _SCRIPT_MISMATCH_PENALTY
            * ~self.uses_script.T[_detect_scripts(vocabulary)]
        )
        return (scores - scores.max(axis=1, keepdims=True)).astype(np.float32)


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of every ``text`` with a non-null ``lang``.

    Counts are pre-aggregated per partition so a dominant language does not become a hot key. The model takes 256 KB
    per language. Languages whose texts contain no words are omitted. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled = examples.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages.")
    tokenizer = WordTokenizer(LETTERS)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_FEATURES))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in text_slices(texts):
                    words = tokenizer(texts[chunk].to_pylist())
                    word_counts, (buckets, word_ids) = np.bincount(
                        words.codes
                    ), _hash_ngrams(words.vocabulary)
                    totals[lang] += np.bincount(
                        buckets, word_counts[word_ids], _NUM_FEATURES
                    )
                    totals[lang] += np.bincount(
                        _NGRAM_BUCKETS + _detect_scripts(words.vocabulary),
                        word_counts,
                        _NUM_FEATURES,
                    )
        for lang, lang_counts in totals.items():
            feature_ids = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * _NUM_FEATURES + feature_ids,
                    "uses": lang_counts[feature_ids],
                }
            )

    counts_df = (
        labelled.mapInArrow(count_features, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
    sparse_counts = counts_df.toArrow()
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
    has_features = counts.any(axis=1)
    ngram_probs, script_probs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[has_features], [_NGRAM_BUCKETS])
    )
    return LanguageModel(
        [lang for lang, is_trained in zip(languages, has_features) if is_trained],
        np.log(
            (1 - _SMOOTHING_WEIGHT) * ngram_probs + _SMOOTHING_WEIGHT / _NGRAM_BUCKETS
        ).astype(np.float32),
        script_probs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Label each word's language using Viterbi decoding, where a language switch costs ``switch_penalty`` nats.

    Adds ``lang_spans`` (``lang`` with ``start`` and ``end`` code point offsets), ``lang_pred`` (the language with the
    most letters) and ``score`` (its fraction of the letters times its posterior probability over those words).

    Texts that are null or contain no letters get ``und``, score 0 and no spans, as do all texts if the model has no
    languages. Long texts are not truncated. Ties are broken by language sort order. Duplicate rows get identical
    results, empty input returns no rows, and result columns overwrite input columns with the same name.
    """
    tokenizer = WordTokenizer(LETTERS)
    letter_pattern = regex.compile(r"\p{L}")

    def predict_batch(texts: list[str]) -> list[tuple]:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if not model.languages:
            return results
        words = tokenizer(texts)
        scores = model.word_scores(words.vocabulary)
        labels = viterbi_decode(scores, words.codes, words.bounds, switch_penalty)
        for index, (first, last) in enumerate(pairwise(words.bounds.tolist())):
            if letter_pattern.search(texts[index]):
                path, starts, ends = (
                    labels[first:last],
                    words.starts[first:last],
                    words.ends[first:last],
                )
                letter_counts = np.bincount(path, ends - starts)
                top_lang = letter_counts.argmax()
                log_likelihoods = scores[words.codes[first:last][path == top_lang]].sum(
                    axis=0, dtype=float
                )
                posterior = np.exp(
                    log_likelihoods[top_lang] - np.logaddexp.reduce(log_likelihoods)
                )
                span_bounds = [0, *(np.flatnonzero(np.diff(path)) + 1), len(path)]
                spans = [
                    (model.languages[path[left]], starts[left], ends[right - 1])
                    for left, right in pairwise(span_bounds)
                ]
                results[index] = (
                    model.languages[top_lang],
                    letter_counts[top_lang] / letter_counts.sum() * posterior,
                    spans,
                )
        return results

    return analyse_texts(
        documents,
        predict_batch,
        _RESULT_SCHEMA,
        SLICE_BYTES * 32 // max(len(model.languages), 32),
    )


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's language on the Viterbi path.

    ``scores[codes[i]]`` holds the scores for word ``i``, and ``bounds`` holds the word offsets that delimit the texts.
    Decoding is vectorised across texts, sorted longest first, so it takes one NumPy step per position, not per word.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    text_starts = bounds[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()

    best_states = np.empty(len(codes), np.int16)
    should_switch = np.empty((len(codes), scores.shape[1]), bool)
    path_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for position, count in enumerate(active_counts):
        idx = text_starts[:count] + position
        path_scores = (
            np.maximum(path_scores[:count], -switch_penalty) + scores[codes[idx]]
        )
        path_scores -= path_scores.max(axis=1, keepdims=True)
        best_states[idx], should_switch[idx] = (
            path_scores.argmax(axis=1),
            path_scores < -switch_penalty,
        )

    labels = np.empty(len(codes), np.int16)
    states = best_states[bounds[order + 1][lengths[order] > 0] - 1]
    for position, count in reversed(list(enumerate(active_counts))):
        idx = text_starts[:count] + position
        labels[idx] = states[:count] = np.where(
            should_switch[idx, states[:count]], best_states[idx], states[:count]
        )
    return labels


def _hash_ngrams(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of every character n-gram in the lowercased, space-padded words."""
    padded = [f" {word.lower()} " for word in vocabulary]
    char_codes = code_points("".join(padded))
    word_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), np.fromiter(map(len, padded), np.int64)
    )
    starts = {
        length: ngram_start_positions(word_ids, length) for length in _NGRAM_LENGTHS
    }
    hashes = np.concatenate(
        [hash_ngrams(char_codes, length)[starts[length]] for length in _NGRAM_LENGTHS]
    )
    return (
        hashes.view(np.int64) & (_NGRAM_BUCKETS - 1),
        word_ids[np.concatenate(list(starts.values()))],
    )


def _detect_scripts(vocabulary: list[str]) -> np.ndarray:
    """Return the script of each word's first letter as an index into ``SCRIPT_RANGES``, or its length if unlisted."""
    first_chars = code_points("".join(word[0] for word in vocabulary))
    script_ids = np.full(len(first_chars), len(SCRIPT_RANGES))
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for low, high in ranges:
            script_ids[(low <= first_chars) & (first_chars <= high)] = script_id
    return script_ids
