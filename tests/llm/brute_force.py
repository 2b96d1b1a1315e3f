"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(set(positions))), lambda pair: pair[1] - pair[0]
        )
    )
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(sliding_windows(words, 5))
    repeated = {
        i + offset
        for i, window in enumerate(sliding_windows(words, 5))
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def repeated_spans(
    texts: Sequence[str | None], size: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + size])
        for data in encoded
        for i in range(len(data) - size + 1)
    )
    starts_by_text = (
        (i for i in range(len(data) - size + 1) if counts[hash(data[i : i + size])] > 1)
        for data in encoded
    )
    return [
        runs(i for start, end in runs(starts) for i in range(start, end + size - 1))
        for starts in starts_by_text
    ]


def repeated_word_spans(
    texts: Sequence[str | None], size: int
) -> list[list[tuple[int, int]]]:
    windows_by_text = [
        sliding_windows(split_on_whitespace(text), size) for text in texts
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    starts_by_text = (
        (i for i, window in enumerate(windows) if counts[window] > 1)
        for windows in windows_by_text
    )
    return [
        runs(i for start, end in runs(starts) for i in range(start, end + size - 1))
        for starts in starts_by_text
    ]


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = split_on_whitespace((text or "").translate(_LOWER))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def similar_pairs(
    sets: Sequence[frozenset], threshold: Fraction = Fraction(4, 5)
) -> set[tuple[int, int]]:
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if not left.isdisjoint(right)
        and len(left & right) >= threshold * len(left | right)
    }


def connected_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    roots = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def benchmark_hits(
    text: str | None,
    items: Sequence[tuple],
    window_size: int = 10,
    ngram_size: int = 3,
    containment: float = 1.0,
) -> tuple[list[tuple[int, int]], list[int]]:
    """Return the matched word spans and the ids of the matching benchmark items."""
    words = normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalized_words(item_text)
        for window in (
            sliding_windows(item_words, min(window_size, len(item_words)))
            if item_words
            else ()
        ):
            item_ngrams = sliding_windows(window, min(ngram_size, len(window)))
            for start, candidate in enumerate(sliding_windows(words, len(window))):
                n_matches = sum(
                    map(
                        tuple.__eq__,
                        sliding_windows(candidate, len(item_ngrams[0])),
                        item_ngrams,
                    )
                )
                if n_matches >= containment * len(item_ngrams):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return runs(hit_positions), sorted(matched_ids - {None})


def best_segmentation(word: str, vocabulary: Mapping[str, float]) -> tuple[float, int]:
    """Return the score and token count of the word's highest-scoring segmentation."""
    unknown_score = (
        min(vocabulary.values()) - 10
        if any(char not in vocabulary for char in word)
        else None
    )

    @cache
    def segment(suffix: str) -> tuple[float, int]:
        if not suffix:
            return 0.0, 0
        prefixes = [
            (end, vocabulary[suffix[:end]], 1)
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in vocabulary
        ]
        if suffix[0] not in vocabulary:
            prefixes.append((1, unknown_score, len(suffix[0].encode())))
        return max(
            (segment(suffix[end:])[0] + score, segment(suffix[end:])[1] + n_tokens)
            for end, score, n_tokens in prefixes
        )

    return segment(word)
