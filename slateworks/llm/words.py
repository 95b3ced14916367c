"""Batch word tokenization, so that downstream work runs once per distinct word or is vectorized in NumPy."""

import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Word ``i`` is ``vocabulary[codes[i]]`` and spans code points ``starts[i]:ends[i]`` of text ``owners[i]``.
    Text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    vocabulary: list[str]
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray


class WordTokenizer:
    """Tokenizes texts into maximal runs of a regex character class. The class must not match the line feed."""

    def __init__(self, character_class: str) -> None:
        self.character_class = character_class

    @cached_property
    def _in_word(self) -> np.ndarray:
        lookup = np.zeros(sys.maxunicode + 1, bool)
        all_chars = (
            np.arange(len(lookup), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for match in regex.finditer(self.character_class + "+", all_chars):
            lookup[match.start() : match.end()] = True
        return lookup

    def _scan(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated code points, the text start offsets, and alternating word start and end offsets."""
        chars = code_points("\n".join(["", *texts, ""]))
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_char = self._in_word[chars]
        return (
            chars,
            text_offsets,
            np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1,
        )

    def count(self, texts: list[str]) -> list[int]:
        """Count the words in each text."""
        _, text_offsets, word_offsets = self._scan(texts)
        return np.diff(np.searchsorted(word_offsets[::2], text_offsets)).tolist()

    def __call__(self, texts: list[str]) -> TokenizedTexts:
        chars, text_offsets, word_offsets = self._scan(texts)
        starts = word_offsets[::2]
        ends = word_offsets[1::2]
        bounds = np.searchsorted(starts, text_offsets)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(bounds))

        buffers = [
            None,
            pa.py_buffer(np.append(word_offsets, len(chars)) * 4),
            pa.py_buffer(chars),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(word_offsets), 2)
        ).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        decoded = (
            "\n".encode("utf-32-le").join([*distinct_words, b""]).decode("utf-32-le")
        )
        vocabulary = decoded.split("\n")[:-1]
        offsets = text_offsets[text_ids]
        return TokenizedTexts(
            vocabulary,
            encoded.indices.to_numpy(),
            starts - offsets,
            ends - offsets,
            text_ids,
            bounds,
        )


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one value to each sequence."""
    mixed = (hashes ^ values) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete n-gram ``values[i : i + length]``."""
    num_ngrams = max(len(values) - length + 1, 0)
    hashes = np.full(num_ngrams, length, np.uint64) * _ODD_MULTIPLIER
    for offset in range(length):
        hashes = extend_hashes(hashes, values[offset : offset + num_ngrams])
    return hashes


def ngram_start_positions(text_ids: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of the n-grams of size ``length`` that lie within a single text."""
    end_text_ids = text_ids[length - 1 :]
    return np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
