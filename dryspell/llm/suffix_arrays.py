"""Per-shard suffix arrays using DC3, the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

_WINDOWS_PER_BATCH = 4096


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer sequence, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1

    # Sort the triples at positions 1 and 2 modulo 3. Where needed, an empty sentinel triple terminates the first half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _sort_keys(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    is_new = np.diff(triples[order], prepend=-1) != 0
    if not is_new.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new)
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    return _merge_remaining(text, sample[sample < size])


def find_repeated_windows(
    text: bytes, start_mask: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in `start_mask` whose `length`-byte window also occurs at another such position.

    Matching positions are adjacent in the suffix array, so only adjacent prefixes are compared.
    """
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    suffix_array = suffix_array[start_mask[suffix_array]]
    windows = np.ndarray(len(text) - length + 1, f"V{length}", text, strides=(1,))
    is_repeated = np.zeros(len(text), bool)
    for offset in range(0, len(suffix_array), _WINDOWS_PER_BATCH):
        positions = suffix_array[offset : offset + _WINDOWS_PER_BATCH + 1]
        prefixes = windows[positions].view(np.uint8).reshape(-1, length)
        is_match = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[positions[1:][is_match]] = is_repeated[positions[:-1][is_match]] = (
            True
        )
    return is_repeated


def _merge_remaining(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Merge the suffixes at multiples of 3 into the sorted `sample`.

    After one or two symbols, a non-sample suffix and a sample suffix both continue with sample suffixes, whose
    known ranks break the tie.
    """
    size = len(text) - 3
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    pair_keys = _sort_keys(text[:size], rank[1 : size + 1])
    triple_keys = _sort_keys(text[:size], text[1 : size + 1], rank[2 : size + 2])

    remaining = 3 * np.argsort(pair_keys[::3])
    is_mod1 = sample % 3 == 1
    merge_indices = np.arange(len(remaining))
    merge_indices += np.searchsorted(pair_keys[sample[is_mod1]], pair_keys[remaining])
    merge_indices += np.searchsorted(
        triple_keys[sample[~is_mod1]], triple_keys[remaining]
    )
    merged = np.full(size, -1)
    merged[merge_indices] = remaining
    merged[merged < 0] = sample
    return merged


def _sort_keys(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Encode the columns as one integer sort key per row, preserving lexicographic order."""
    keys = first_column
    for column in other_columns:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys
