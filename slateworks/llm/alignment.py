"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def patience_alignment(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest common subsequence is kept.
    Gaps between anchors are aligned the same way, since a word that repeats overall may be unique within a gap.
    Gaps with no anchors fall back to matching their common prefix and suffix.
    """
    alignment = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        text_positions, template_positions = _unique_word_positions(
            text, text_range
        ), _unique_word_positions(template, template_range)
        anchors = longest_increasing_subsequence(
            [
                (index, template_positions[word])
                for word, index in text_positions.items()
                if word in template_positions
            ]
        )
        if matches := anchors or _match_endpoints(
            text, template, text_range, template_range
        ):
            alignment += matches
            boundaries = [
                (text_range.start - 1, template_range.start - 1),
                *matches,
                (text_range.stop, template_range.stop),
            ]
            new_gaps = (
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in pairwise(boundaries)
            )
            gaps += filter(all, new_gaps)
    return sorted(alignment)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile_index - 1] if pile_index else None
        pile_tops[pile_index : pile_index + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], indices: range) -> dict[str, int]:
    counts = Counter(words[indices.start : indices.stop])
    return {words[index]: index for index in indices if counts[words[index]] == 1}


def _match_endpoints(
    text: Sequence[str],
    template: Sequence[str],
    text_range: range,
    template_range: range,
) -> list[Pair]:
    endpoints = [
        (text_range[index], template_range[index])
        for index in (0, -1)
        if text_range and template_range
    ]
    return [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
