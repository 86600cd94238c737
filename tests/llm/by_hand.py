"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Callable, Sequence

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_words: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_words + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(tokens[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest id in the connected component of each position."""
    unvisited, min_ids = set(range(len(ids))), {}
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += (
                neighbours := [other for other in unvisited if has_edge(node, other)]
            )
            unvisited.difference_update(neighbours)
        min_ids |= dict.fromkeys(
            component,
            min((ids[i] for i in component if ids[i] is not None), default=None),
        )
    return [min_ids[i] for i in range(len(ids))]


def base_metrics(text: str | None) -> dict:
    tokens = words(text)
    non_blank_lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    }


def remove_duplicate_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", duplicate_mask)], remaining)
        )
    return results
