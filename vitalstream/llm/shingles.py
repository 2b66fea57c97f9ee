"""Convert texts to sets of hashed word shingles and compute their pairwise intersection sizes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalstream.llm.batches import (
    hash_strings,
    offsets_to_parent_indices,
    window_hashes,
    split_words,
)

SHINGLE_BITS = 56

_MATRIX_CELLS = 2**21


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles, after lowercasing A-Z.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    words = words.dictionary_encode()
    word_hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
    windows = window_hashes(word_hashes, width)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        n_words = stop - start
        text_windows = (
            windows[start : stop - width + 1]
            if n_words >= width
            else window_hashes(word_hashes[start:stop], n_words)
        )
        shingles = np.sort(text_windows >> np.uint64(64 - SHINGLE_BITS)).view(np.int64)
        yield shingles[np.diff(shingles, prepend=-1) != 0]


class PivotDifferences(NamedTuple):
    """Sets delta-encoded against a pivot set. Each difference is a set index, an element, and +1 or -1."""

    rows: np.ndarray
    elements: np.ndarray
    signs: np.ndarray
    with_pivot: np.ndarray

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense matrix of signs, with one row per set and one column per element of the sorted ``columns``."""
        indices = np.minimum(np.searchsorted(columns, self.elements), len(columns) - 1)
        in_columns = columns[indices] == self.elements
        matrix = np.zeros((len(self.with_pivot), len(columns)), np.float32)
        matrix[self.rows[in_columns], indices[in_columns]] = self.signs[in_columns]
        return matrix


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every left set with every right set. Sets must be sorted and non-empty.

    Only one set, the pivot, is intersected with the others directly. Results for the other left sets are derived from
    their differences from the pivot, which are only a few elements for near-duplicates.
    """
    pivot = left[int(np.argmin(left.value_lengths()))].values.to_numpy()
    left_diff = _diff_against_pivot(left, pivot)
    right_diff = left_diff if right is left else _diff_against_pivot(right, pivot)
    # Subtract one per pivot element missing from the left set, then add one per difference shared by both sets.
    sizes = right_diff.with_pivot - (len(pivot) - left_diff.with_pivot)[:, None]
    shared_elements = np.intersect1d(left_diff.elements, right_diff.elements)
    chunk_size = max(_MATRIX_CELLS // max(len(left), len(right)), 1)
    for start in range(0, len(shared_elements), chunk_size):
        columns = shared_elements[start : start + chunk_size]
        sizes += (left_diff.matrix(columns) @ right_diff.matrix(columns).T).astype(
            np.int64
        )
    return sizes


def _diff_against_pivot(sets: pa.ListArray, pivot: np.ndarray) -> PivotDifferences:
    elements = sets.flatten().to_numpy()
    rows = offsets_to_parent_indices(sets.offsets.to_numpy())
    pivot_indices = np.minimum(np.searchsorted(pivot, elements), len(pivot) - 1)
    is_added = pivot[pivot_indices] != elements
    is_missing = np.ones((len(sets), len(pivot)), bool)
    is_missing[rows[~is_added], pivot_indices[~is_added]] = False
    missing_rows, missing_indices = np.nonzero(is_missing)
    signs = np.repeat(np.float32([1, -1]), [is_added.sum(), len(missing_indices)])
    pivot_overlap = len(pivot) - is_missing.sum(axis=1)
    diff_elements = np.append(elements[is_added], pivot[missing_indices])
    return PivotDifferences(
        np.append(rows[is_added], missing_rows), diff_elements, signs, pivot_overlap
    )
