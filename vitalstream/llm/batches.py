"""Executor-side helpers for the corpus operators: NumPy views of Arrow strings, tokenization and hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**22

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of ``column`` each, to bound a task's memory usage."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), size
        ):
            yield batch[start:stop]


def chunk_ranges(lengths, size: int) -> Iterator[tuple[int, int]]:
    """Group segments into ``(start, stop)`` ranges whose total length exceeds ``size`` by at most the last segment."""
    boundaries = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // size)
        ).tolist(),
        len(lengths),
    ]
    return zip(boundaries, boundaries[1:])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and each text's offset into it."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each marked byte. Return the dictionary-encoded parts and each text's offset into them."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    boundaries = np.flatnonzero(split_mask)
    parts = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return parts.dictionary_encode(), np.searchsorted(boundaries, offsets)


def build_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat array of words and each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(left: np.ndarray, right) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair. Calls can be chained to hash longer sequences."""
    combined = left * _ODD_MULTIPLIER
    combined += right
    combined ^= combined >> np.uint64(29)
    combined *= _ODD_MULTIPLIER
    return combined


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows]
    for shift in range(1, width):
        windows = combine_hashes(windows, hashes[shift : shift + n_windows])
    return windows


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` elements that fits within a single segment."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.arange(counts.sum()) + np.repeat(
        offsets[:-1] - lengths_to_offsets(counts)[:-1], counts
    )
