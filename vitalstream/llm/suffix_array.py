"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006), in NumPy."""

import numpy as np

from vitalstream.llm.batches import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of positive integers, in lexicographic order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base * base * max(base, n) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at positions 1 and 2 modulo 3. If needed, a sentinel triple separates the two halves.
    mod1_positions = np.arange(1, n + (n % 3 == 1), 3)
    sample = np.concatenate([mod1_positions, np.arange(2, n, 3)])
    triples = (pairs[:-1] * base + text[2:])[sample]
    order = _argsort(triples)

    # Rank the triples. If there are ties, recurse on the reduced string of ranks.
    triple_ranks = np.cumsum(run_start_mask(triples[order]))
    if triple_ranks[-1] < len(sample):
        reduced = np.empty_like(triple_ranks)
        reduced[order] = triple_ranks
        order = suffix_array(reduced)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    order = order[1:] if n % 3 == 1 else order
    sample = sample[order]
    is_mod1 = order < len(mod1_positions)

    # Sort and merge the non-sample suffixes. Any two suffixes are both in the sample after one or two symbols.
    one_symbol_keys = text[:n] * (n + 1) + rank[1 : n + 1]
    two_symbol_keys = pairs[:n] * (n + 1) + rank[2 : n + 2]
    non_sample = 3 * _argsort(one_symbol_keys[::3])
    merge_positions = np.arange(len(non_sample))
    merge_positions += np.searchsorted(
        one_symbol_keys[sample.compress(is_mod1)], one_symbol_keys[non_sample]
    )
    merge_positions += np.searchsorted(
        two_symbol_keys[sample.compress(~is_mod1)], two_symbol_keys[non_sample]
    )
    merged = np.empty(n, np.int64)
    is_sampled = np.ones(n, bool)
    merged[merge_positions], is_sampled[merge_positions] = non_sample, False
    merged[np.flatnonzero(is_sampled)] = sample
    return merged


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, using a several times faster plain sort when keys and indices can be packed into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1)
