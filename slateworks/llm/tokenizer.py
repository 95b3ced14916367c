"""A tokenizer that is serialized with Spark tasks, so executors need no local copy of the tokenizer file."""

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import SparkSession

DEFAULT_FILE = "word_bpe_49k.json"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20
BATCH_TEXT_BYTES = 6 << 20
MAX_CACHE_BYTES = 64 << 20

_WORDS_PER_CALL = 32
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ſΑ-Ρα-ωА-я]+[.,;:!?]*$"
_BYTE_LEVEL_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-Ρα-ωА-я]+$"
# A byte-level tokenizer splits at punctuation following a letter, and at the last whitespace before a word. A byte
# starts a word if it cannot be the first byte of a Unicode whitespace character or a special token.
_IS_SPACE, _IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (" \t\n\r", ascii_letters, ".,;:!?#$%&*")
)
_IS_WORD_START_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]
)
# A byte-level vocabulary maps non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
# Tokenizer pipeline steps, as serialized by the library, that never use context across whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPACE_DROPPING_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """A tokenizer loaded from a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    Texts are encoded without truncation, padding or added special tokens. ``path`` defaults to ``DEFAULT_FILE`` in the
    ``TOKENIZER_DIR`` directory. ``version`` is a hash of the file contents and the library version.
    Each worker caches about ``remembered_bytes`` of encoded words, which speeds up encoding without affecting results.
    """

    def __init__(
        self, path: str | None = None, remembered_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        file = Path(path or get_tokenizer_path(DEFAULT_FILE))
        if (
            file.suffix not in (".json", ".model")
            or file.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{file} is not a .json or .model file of at most {MAX_FILE_BYTES} bytes."
            )
        self._content = file.read_bytes()
        self._is_json = file.suffix == ".json"
        library = tokenizers if self._is_json else sentencepiece
        self.version = hashlib.sha256(
            library.__version__.encode() + self._content
        ).hexdigest()[:32]
        config = json.loads(self._content) if self._is_json else None
        self.ignores_spacing = self._is_json and _supports_wordwise_encoding(config)
        self._is_byte_level = self._is_json and _is_byte_level(config)
        self._known = _WordEncodingCache()
        self._remembered_bytes = remembered_bytes

    def for_tasks(self, spark: SparkSession) -> Callable[[list[str]], list[np.ndarray]]:
        """Wrap :meth:`encode` for one job. Workers retain broadcasts, so the word cache is reused across tasks."""
        worker_state = spark.sparkContext.broadcast({})
        return lambda texts: worker_state.value.setdefault("tokenizer", self).encode(
            texts
        )

    def largest_id(self) -> int:
        """Return the maximum token id in the vocabulary."""
        if self._is_json:
            return max(
                tokenizers.Tokenizer.from_buffer(self._content).get_vocab().values()
            )
        return (
            sentencepiece.SentencePieceProcessor(model_proto=self._content).vocab_size()
            - 1
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text. If tokens cannot span words, each distinct word is encoded only once."""
        if self.ignores_spacing or self._is_byte_level:
            return self._encode_by_word(texts)
        if self._is_json:
            return [
                np.array(
                    self._engine.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
                )
                for text in texts
            ]
        return [np.array(self._engine.encode(text), TOKEN_DTYPE) for text in texts]

    @cached_property
    def _engine(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        # Spark already runs one task per core, so the library must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        engine = tokenizers.Tokenizer.from_buffer(self._content)
        engine.no_truncation()
        engine.no_padding()
        return engine

    def _encode_by_word(self, texts: list[str]) -> list[np.ndarray]:
        pa.default_memory_pool().release_unused()
        pre_tokenize = (
            _pre_tokenize_byte_level
            if self._is_byte_level
            else pc.ascii_split_whitespace
        )
        words = pre_tokenize(pa.array(texts, pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        hits, cached_ids = self._known.find(words, hashes)
        misses = np.delete(np.arange(len(words)), hits)
        pattern = (
            _BYTE_LEVEL_WORD_PATTERN if self._is_byte_level else _PLAIN_WORD_PATTERN
        )
        is_plain = np.asarray(pc.match_substring_regex(words.take(misses), pattern))
        plain, other = misses[is_plain], misses[~is_plain]
        encode_bulk = (
            self._encode_bytes if self._is_byte_level else self._encode_plain_words
        )
        ids = pa.concat_arrays(
            [
                cached_ids,
                encode_bulk(words.take(plain)),
                self._encode_words(words.take(other)),
            ]
        )
        indices = np.concatenate([hits, plain, other])
        to_cache = slice(len(hits), None)
        if self._known.nbytes > self._remembered_bytes:
            self._known, to_cache = _WordEncodingCache(), slice(None)
        self._known.add(
            words.take(indices[to_cache]), hashes[indices[to_cache]], ids[to_cache]
        )
        return ids.take(np.argsort(indices))

    def _encode_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode without offset tracking, which is twice as fast, and infer word boundaries from end-of-word tokens.

        A run of letters yields at least one end-of-word token, and trailing punctuation yields another. If the total
        equals this minimum, every word has exactly its expected count. Otherwise, fall back to :meth:`_encode_words`.
        """
        ids = _encode_lines(self._engine, words.to_numpy(zero_copy_only=False))
        end_offsets = np.append(0, np.flatnonzero(self._is_closing[ids]) + 1)
        expected_end_counts = np.append(
            0, np.cumsum(2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False))
        )
        if expected_end_counts[-1] != len(end_offsets) - 1:
            return self._encode_words(words)
        return pa.LargeListArray.from_arrays(end_offsets[expected_end_counts], ids)

    def _encode_bytes(self, words: pa.Array) -> pa.Array:
        """Encode plain words without further splitting. Byte-level tokens are lossless, so lengths give word offsets."""
        mapped = (
            "|".join(words.to_numpy(zero_copy_only=False))
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_CODE_POINT)
        )
        ids = _encode_lines(self._bare_model, mapped.split("|"))
        word_ends = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(self._token_bytes[ids].cumsum(), word_ends, "right"), ids
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, counts = [], [[0]]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self._engine.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        offsets = np.concatenate(counts).cumsum()
        return pa.LargeListArray.from_arrays(offsets, np.array(ids, TOKEN_DTYPE))

    @cached_property
    def _is_closing(self) -> np.ndarray:
        vocab = self._engine.get_vocab()
        suffix = self._engine.model.end_of_word_suffix
        return (
            np.bincount(
                list(vocab.values()), [token.endswith(suffix) for token in vocab]
            )
            > 0
        )

    @cached_property
    def _bare_model(self) -> tokenizers.Tokenizer:
        engine = tokenizers.Tokenizer(self._engine.model)
        engine.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
        return engine

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self._engine.get_vocab()
        return np.bincount(list(vocab.values()), list(map(len, vocab))).astype(np.int64)


class _WordEncodingCache:
    """A cache of token ids by word. Lookups binary-search sorted hashes, so they stay fast as the cache grows."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes for array in (self._words, self._ids, self._hashes, self._rows)
        )

    def find(self, words: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the cache hits in ``words`` and their token ids."""
        indices = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[indices])
        indices = indices[slots < len(self._rows)]
        rows = self._rows[slots[slots < len(self._rows)]]
        row_order = np.argsort(rows)
        matches = row_order[
            np.asarray(
                pc.equal(
                    self._words.take(rows[row_order]), words.take(indices[row_order])
                )
            )
        ]
        return indices[matches], self._ids.take(rows[matches])

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, slots, hashes[order])
        self._rows = np.insert(self._rows, slots, len(self._words) + order)
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids])


def _encode_lines(engine: tokenizers.Tokenizer, words: Iterable[str]) -> np.ndarray:
    lines = map(" ".join, batched(words, _WORDS_PER_CALL))
    encodings = (
        engine.encode_batch_fast([line], add_special_tokens=False)[0] for line in lines
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
    )


def _pre_tokenize_byte_level(texts: pa.StringArray) -> pa.ListArray:
    """Split each text losslessly into words, each with its leading space, and the separators between them."""
    text_offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    text_bytes = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[text_bytes[:-1]] & _IS_WORD_START_BYTE[text_bytes[1:]]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:] |= is_boundary[:-1] & (text_bytes != ord(" "))
    is_boundary[1:-1] |= _IS_LETTER[text_bytes[:-1]] & _IS_MARK[text_bytes[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), texts.buffers()[2]]
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), words)


def _is_byte_level(config: dict) -> bool:
    """Return whether the config guarantees lossless byte-level tokens with a token boundary before each word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_standalone_token(token: dict) -> bool:
        return bool(re.fullmatch(r"<[A-Za-z0-9_|/]+>", token["content"])) and not (
            token["lstrip"] or token["rstrip"]
        )

    return (
        not config.get("normalizer")
        and [
            pre_tokenizer.get(name)
            for name in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(map(is_standalone_token, config.get("added_tokens", [])))
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the config guarantees that a text's token ids are the concatenation of its words' ids."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in _SPACE_DROPPING_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and [step["type"] for step in pre_tokenizers[1:]] == ["ByteLevel"]
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )
