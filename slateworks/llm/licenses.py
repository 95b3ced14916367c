"""Detect license notices, including reworded ones, by aligning texts with templates."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.llm.alignment import Pair, patience_alignment
from slateworks.llm.columns import analyse_texts
from slateworks.llm.license_templates import (
    CATEGORIES,
    SPDX_CATEGORIES,
    SPELLING_ALIASES,
    TEMPLATES,
    LicenseTemplate,
)
from slateworks.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, WordTokenizer

MIN_COVERAGE = 0.8

_RESULT_SCHEMA = "licenses array<struct<license string, category string, coverage double, start long, end long>>"
_SPDX_KEYWORD = "spdx"
_NAME = r"[\w.+-]*[\w+]"
_OPERATOR = r"[ \t)]+(AND|OR|WITH)[ \t(]+"
_SPDX_TAG_PATTERN = re.compile(rf"(?i)SPDX-License-Identifier:[ \t(]*(?P<name>{_NAME})")
_SPDX_CONTINUATION_PATTERN = re.compile(rf"(?i){_OPERATOR}(?P<name>{_NAME})")
_SPDX_LICENSE_LOOKUP = {
    license_id.lower(): (license_id, category)
    for license_id, category in SPDX_CATEGORIES.items()
}
_VERSION_PATTERN = re.compile(r"([al]?gpl)?v(\d+)")
_SPDX_MATCH_SCORE = 1_000


class _CompiledTemplate(NamedTuple):
    template: LicenseTemplate
    words: list[str]
    key_words: list[str]
    vetoes: set[str]


class _Match(NamedTuple):
    license: str
    category: str
    coverage: float
    start: int
    end: int
    fit: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add the ``licenses`` found in each text, in text order, and the ``license`` and ``category`` of the strictest.

    Each template is aligned with the text around every occurrence of its first keyword, ignoring case and punctuation.
    It matches if all its keywords and at least ``min_coverage`` of its words align, with at most one extra word per
    four aligned words and none that identifies a related license. Each match reports its ``coverage`` and its
    ``start`` and ``end`` offsets in code points. Overlaps are resolved in favor of the highest score (aligned words
    minus skipped words); ties are broken by higher coverage, then by template order.

    An SPDX tag yields every license in its expression, including each ``OR`` alternative. Unrecognized identifiers get
    the strictest category, ``unknown``, so a text is never classified as permissive based on only some of its terms.

    Null and empty texts have no licenses and a null ``license`` and ``category``. Long texts are scanned in full.
    Duplicate rows get identical results, and empty input returns no rows. Output columns overwrite input columns
    with the same names.
    """
    tokenizer = WordTokenizer(LETTERS_AND_DIGITS)
    templates_by_seed = defaultdict(list)
    for template in templates:
        words, key_words, family_words = map(
            _extract_terms, (template.text, template.key_words, template.family_words)
        )
        templates_by_seed[key_words[0]].append(
            _CompiledTemplate(
                template, words, key_words, set(family_words) - set(words)
            )
        )
    templates_by_seed.setdefault(_SPDX_KEYWORD, [])

    def scan_batch(texts: list[str]) -> list[tuple]:
        tokens = tokenizer(texts)
        normalized_vocab = list(map(_normalize_word, tokens.vocabulary))
        seed_positions = np.flatnonzero(
            np.array(
                [terms[0] in templates_by_seed for terms in normalized_vocab], bool
            )[tokens.codes]
        )
        results = [([],)] * len(texts)
        for text_idx, positions in groupby(
            seed_positions.tolist(), tokens.owners.__getitem__
        ):
            matches = []
            for pos in positions:
                seed = normalized_vocab[tokens.codes[pos]][0]
                candidates = (
                    _match_template(tokens, normalized_vocab, pos, compiled)
                    for compiled in templates_by_seed[seed]
                )
                matches += [
                    match
                    for match in candidates
                    if match and match.coverage >= min_coverage
                ]
                matches += (
                    _parse_spdx_expression(texts[text_idx], tokens.starts[pos])
                    if seed == _SPDX_KEYWORD
                    else []
                )
            results[text_idx] = (
                [
                    match[:-1]
                    for match in _resolve_overlaps(matches, len(texts[text_idx]))
                ],
            )
        return results

    ranked = F.transform(
        "licenses",
        lambda match: F.struct(
            F.array_position(F.lit(list(CATEGORIES)), match["category"]).alias(
                "strictness"
            ),
            match["license"].alias("license"),
            match["category"].alias("category"),
        ),
    )
    strictest = F.array_max(ranked)
    scanned = analyse_texts(documents, scan_batch, _RESULT_SCHEMA)
    return scanned.withColumns(
        {"license": strictest["license"], "category": strictest["category"]}
    )


def _normalize_word(word: str) -> list[str]:
    """Normalize a word to one or more template terms, e.g. ``GPLv3`` becomes ``gpl version 3``."""
    word = word.casefold().replace("licenc", "licens")
    if word[-1].isdigit() and (version_match := _VERSION_PATTERN.fullmatch(word)):
        return version_match.expand(r"\1 version \2").split()
    return SPELLING_ALIASES[word].split() if word in SPELLING_ALIASES else [word]


def _extract_terms(text: str) -> list[str]:
    return [
        term
        for word in regex.findall(LETTERS_AND_DIGITS + "+", text)
        for term in _normalize_word(word)
    ]


def _parse_spdx_expression(text: str, start: int) -> Iterator[_Match]:
    """Yield the licenses in the SPDX expression at ``start``, skipping exception identifiers that follow ``WITH``."""
    match = _SPDX_TAG_PATTERN.match(text, start)
    while match:
        if match[1].upper() != "WITH":
            name = re.sub(r"(-only|-or-later|\+)$", "", match["name"].lower())
            span = (
                start if match.re is _SPDX_TAG_PATTERN else match.start("name")
            ), match.end()
            yield _Match(
                *_SPDX_LICENSE_LOOKUP.get(name, (match["name"], CATEGORIES[-1])),
                1.0,
                *span,
                _SPDX_MATCH_SCORE,
            )
        match = _SPDX_CONTINUATION_PATTERN.match(text, match.end())


def _match_template(
    tokens: TokenizedTexts,
    normalized_vocab: list[list[str]],
    seed_pos: int,
    compiled: _CompiledTemplate,
) -> _Match | None:
    """Align a template with the token window around a seed, padded on each side by a quarter of the template length."""
    seed_offset = compiled.words.index(compiled.key_words[0])
    length = len(compiled.words)
    text_idx = tokens.owners[seed_pos]
    window_start = max(seed_pos - seed_offset - length // 4, tokens.bounds[text_idx])
    window_end = min(
        seed_pos - seed_offset + length + length // 4, tokens.bounds[text_idx + 1]
    )
    terms_per_token = [
        normalized_vocab[code]
        for code in tokens.codes[window_start:window_end].tolist()
    ]
    passage = [term for terms in terms_per_token for term in terms]
    if not set(compiled.key_words) <= set(passage):
        return None
    pairs = _trim_alignment(patience_alignment(passage, compiled.words))
    if not set(compiled.key_words) <= {passage[pos] for pos, _ in pairs}:
        return None
    match_slice = slice(pairs[0][0], pairs[-1][0] + 1)
    n_skipped = len(passage[match_slice]) - len(pairs)
    if 4 * n_skipped > len(pairs) or compiled.vetoes.intersection(passage[match_slice]):
        return None
    positions = np.repeat(
        np.arange(window_start, window_end), list(map(len, terms_per_token))
    )[match_slice]
    span = tokens.starts[positions[0]], tokens.ends[positions[-1]]
    return _Match(
        compiled.template.license,
        compiled.template.category,
        len(pairs) / length,
        *span,
        len(pairs) - n_skipped,
    )


def _trim_alignment(pairs: list[Pair]) -> list[Pair]:
    """Trim spurious matches at both ends, keeping the best-scoring run (+2 per aligned word, -1 per skipped word)."""
    scores = np.array([3 * rank - pos for rank, (pos, _) in enumerate(pairs)] or [0])
    end = (scores - np.minimum.accumulate(scores)).argmax()
    return pairs[scores[: end + 1].argmin() : end + 1]


def _resolve_overlaps(matches: list[_Match], text_length: int) -> list[_Match]:
    is_covered = np.zeros(text_length, bool)
    selected = []
    for match in sorted(matches, key=lambda match: (-match.fit, -match.coverage)):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
