"""Exact substring deduplication: remove every long byte string that occurs more than once, using suffix arrays.

A *window* is the ``min_bytes``-byte substring that starts at a given position in a text. A single suffix array over
the corpus would need several global sorts of all positions. Equal windows only need to be co-located, however, so
suffixes are partitioned by content and each shard builds its own part of the array:

1. A window's *anchor* (minimizer) is the smallest hash among its substrings of a fixed shorter length, so equal
   windows have equal anchors. Adjacent windows usually share an anchor and are grouped into a *segment*.
2. Anchors are counted first, without shuffling any text. An anchor that occurs once needs no sorting.
3. The remaining segments are deduplicated and shuffled by anchor. Segments of a skewed anchor that is too large for
   one shard are repartitioned by longer anchors, and ultimately by the window itself.
4. Each shard sorts its suffixes with the difference cover algorithm and compares adjacent windows byte by byte.

Hashes are only used for partitioning, so the result is exact. Steps 2 and 4 both emit the unique windows. Each of
those has exactly one position, which avoids joining back to the many occurrences of a frequent passage.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from vitalstream.functions.planning import prevent_inlining
from vitalstream.functions.sql import named_columns, record
from vitalstream.llm.batches import (
    get_byte_buffer,
    combine_hashes,
    run_start_mask,
    slice_batches,
    window_starts,
)
from vitalstream.llm.corpus import DOC_TYPE, doc_id_from_key, select_keyed_texts, settle
from vitalstream.llm.suffix_array import suffix_array

MIN_BYTES = 200

# A shard of SHARD_BYTES can be sorted in the CPU cache. MAX_ANCHOR_BYTES caps what one anchor contributes to a shard.
SHARD_BYTES = 40_000
MAX_ANCHOR_BYTES = 2**19

_SCAN_WINDOWS = 2**15
_MAX_SEGMENT_WINDOWS = 2**10
_DOC_FIELDS = ("unnamed", "id", "text_hash")
_RANGE_SCHEMA = f"doc {DOC_TYPE}, start int, stop int"
_SEGMENT_SCHEMA = (
    f"{_RANGE_SCHEMA}, copies bigint, anchor bigint, anchor_recurs boolean"
)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each document.

    A byte of the UTF-8 text is removed if it falls within a ``min_bytes``-byte substring that also occurs elsewhere,
    in the same document or another. All occurrences are removed. Matches may overlap but never cross document
    boundaries. ``spans`` holds the maximal removed ranges as ``start`` and ``stop`` offsets. A span may split a
    multi-byte character, so ``kept`` is binary.

    Texts shorter than ``min_bytes`` are unchanged. Unlike in other operators, a duplicate row counts as a second
    occurrence of its text. See :mod:`vitalstream.llm` for the handling of nulls and other edge cases.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_keyed_texts(docs).selectExpr("doc", "CAST(text AS binary) AS bytes")
    anchor_sizes = _anchor_sizes(min_bytes)

    unique_anchor_ranges = settle(
        _merge_ranges(_find_unique_anchor_windows(texts, min_bytes, anchor_sizes[0]))
    )
    candidates = _add_duplicate_ranges(
        texts, unique_anchor_ranges, min_bytes
    ).selectExpr("doc", f"inline({_extract_gap_bytes(min_bytes)})")
    shards = _shard_segments(
        candidates.selectExpr("*", "1L AS copies"), min_bytes, anchor_sizes
    )
    unique_ranges = shards.groupBy("shard").applyInArrow(
        lambda shard: _find_unique_windows(shard, min_bytes), _RANGE_SCHEMA
    )
    unique_ranges = unique_ranges.union(
        unique_anchor_ranges.selectExpr("doc", "inline(arrays_zip(starts, stops))")
    )
    return _remove_duplicate_spans(
        _add_duplicate_ranges(texts, settle(_merge_ranges(unique_ranges)), min_bytes),
        min_bytes,
    )


def _anchor_sizes(min_bytes: int) -> list[int]:
    """Return anchor sizes from a third of a window to a full window, each splitting segments about four ways."""
    sizes = [max(min_bytes // 3 // 8 * 8, 8)]
    while sizes[-1] < min_bytes:
        slack = (min_bytes - sizes[-1]) // 4
        sizes.append(min_bytes - slack if slack >= 4 else min_bytes)
    return sizes


def _find_unique_anchor_windows(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    full_texts = texts.selectExpr("*", "0 AS start", "1L AS copies")
    segments = full_texts.mapInArrow(
        partial(_split_into_segments, min_bytes, anchor_bytes, False), _SEGMENT_SCHEMA
    )
    anchor_counts = _deduplicate_segments(
        segments,
        ["anchor"],
        ["start", "stop"],
        copies="sum(copies + int(anchor_recurs))",
    )
    return anchor_counts.where("copies = 1")


def _deduplicate_segments(
    segments: DataFrame, keys: list[str], position_cols: list[str], copies: str
) -> DataFrame:
    """Return one row per key with an arbitrary segment's position, which only matters if the key is unique.

    The document key is flattened because Spark uses hash aggregation for numbers but sort aggregation for structs.
    """
    doc_aggs = {name: f"first(doc.{name})" for name in _DOC_FIELDS}
    position_aggs = {name: f"first({name})" for name in position_cols}
    return segments.groupBy(*keys).agg(
        *named_columns(doc=record(**doc_aggs), **position_aggs, copies=copies)
    )


def _shard_segments(
    stretches: DataFrame, min_bytes: int, anchor_sizes: list[int]
) -> DataFrame:
    """Return distinct segments with their ``copies`` count, partitioned so that equal windows share a ``shard``."""
    sharded_dfs, shard_offset = [], 0
    for anchor_bytes in anchor_sizes:
        split_by_anchor = partial(_split_into_segments, min_bytes, anchor_bytes, True)
        raw_segments = stretches.mapInArrow(
            split_by_anchor, f"{_SEGMENT_SCHEMA}, bytes binary"
        )
        segments = settle(
            _deduplicate_segments(
                raw_segments, ["anchor", "bytes"], ["start"], copies="sum(copies)"
            )
        )
        bytes_per_anchor = settle(
            segments.groupBy("anchor").agg(
                *named_columns(load="sum(octet_length(bytes))")
            )
        )
        is_skewed = f"load > {MAX_ANCHOR_BYTES} AND {anchor_bytes < min_bytes}"
        total_bytes, n_skewed = bytes_per_anchor.selectExpr(
            "coalesce(sum(load), 0)", f"count_if({is_skewed})"
        ).first()
        skewed_anchors = bytes_per_anchor.where(is_skewed).select("anchor")
        n_shards = total_bytes // SHARD_BYTES + 1
        unskewed_segments = (
            segments.join(skewed_anchors, "anchor", "left_anti")
            if n_skewed
            else segments
        )
        sharded_dfs.append(
            unskewed_segments.selectExpr(
                "*", f"{shard_offset} + pmod(xxhash64(anchor), {n_shards}) AS shard"
            )
        )
        if not n_skewed:
            break
        stretches = segments.join(skewed_anchors, "anchor", "left_semi")
        shard_offset = shard_offset + n_shards
    return reduce(DataFrame.unionByName, sharded_dfs).drop("anchor")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into sorted ``starts`` and ``stops``, merging adjacent ranges."""
    collected = ranges.groupBy("doc").agg(
        *named_columns(starts="collect_list(start)", stops="collect_list(stop)")
    )
    return collected.selectExpr(
        "doc",
        "sort_array(array_except(starts, stops)) AS starts",
        "sort_array(array_except(stops, starts)) AS stops",
    )


def _complement_ranges(starts: str, stops: str, end: str) -> str:
    """Build a SQL expression for the complement of the sorted ranges within ``[0, end)``."""
    gap = record(start="a", stop="b")
    pairs = f"zip_with(concat(array(0), {stops}), concat({starts}, array({end})), (a, b) -> {gap})"
    return f"filter({pairs}, gap -> gap.start < gap.stop)"


def _add_duplicate_ranges(
    texts: DataFrame, unique_ranges: DataFrame, min_bytes: int
) -> DataFrame:
    """Add a ``gaps`` column to ``texts`` with the window ranges not covered by ``unique_ranges``."""
    gaps = _complement_ranges(
        "coalesce(starts, array())",
        "coalesce(stops, array())",
        f"octet_length(bytes) - {min_bytes - 1}",
    )
    joined = texts.join(unique_ranges, "doc", "left").selectExpr(
        "*", f"{doc_id_from_key()} AS doc_id"
    )
    return joined.selectExpr(
        "doc", "doc_id", "bytes", f"{prevent_inlining(gaps)} AS gaps"
    )


def _extract_gap_bytes(min_bytes: int) -> str:
    gap_bytes = (
        f"substring(bytes, gap.start + 1, gap.stop - gap.start + {min_bytes - 1})"
    )
    return f"transform(gaps, gap -> {record(start='gap.start', bytes=gap_bytes)})"


def _remove_duplicate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Remove the bytes covered by the windows in ``gaps``. Ranges less than a window apart merge into one span."""
    opening_gaps = f"filter(gaps, (gap, at) -> coalesce(gap.start - get(gaps, at - 1).stop >= {min_bytes}, true))"
    closing_gaps = f"filter(gaps, (gap, at) -> coalesce(get(gaps, at + 1).start - gap.stop >= {min_bytes}, true))"
    spans = f"zip_with({opening_gaps}, {closing_gaps}, (a, b) -> {record(start='a.start', stop=f'b.stop + {min_bytes - 1}')})"
    kept_ranges = _complement_ranges("spans.start", "spans.stop", "octet_length(bytes)")
    kept_substrings = f"transform({kept_ranges}, part -> CAST(substring(bytes, part.start + 1, part.stop - part.start) AS string))"
    return texts.selectExpr("*", f"{prevent_inlining(spans)} AS spans").selectExpr(
        "doc_id",
        "bigint(octet_length(bytes)) AS n_bytes",
        "spans",
        f"CAST(array_join({kept_substrings}, '') AS binary) AS kept",
    )


def _split_into_segments(
    min_bytes: int,
    anchor_bytes: int,
    with_bytes: bool,
    stretches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split text chunks into segments: runs of windows, from ``start`` to ``stop``, that share an anchor.

    Boundaries depend only on the chunk and not on its position in the batch, so task retries are deterministic.
    """
    for batch in slice_batches(stretches, "bytes"):
        data, offsets = get_byte_buffer(batch["bytes"])
        if len(data) < min_bytes:
            continue
        starts, stops, anchors, anchor_recurs = _find_anchor_runs(
            data, offsets, min_bytes, anchor_bytes
        )
        rows, columns = _to_document_positions(batch, offsets, starts, stops)
        columns |= {
            "copies": batch["copies"].take(rows),
            "anchor": anchors.view(np.int64),
            "anchor_recurs": anchor_recurs,
        }
        segments = pa.record_batch(columns)
        yield (
            _add_segment_bytes(segments, data.tobytes(), starts, stops + min_bytes - 1)
            if with_bytes
            else segments
        )


def _add_segment_bytes(
    segments: pa.RecordBatch, content: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Add a ``bytes`` column and deduplicate within the batch, which collapses most segments of a frequent passage."""
    encoded = pa.array(
        [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    ).dictionary_encode()
    _, first_indices = np.unique(encoded.indices.to_numpy(), return_index=True)
    copies = np.zeros(len(first_indices), np.int64)
    np.add.at(copies, encoded.indices.to_numpy(), segments["copies"].to_numpy())
    distinct = segments.take(first_indices).set_column(
        segments.schema.get_field_index("copies"), "copies", pa.array(copies)
    )
    return distinct.append_column("bytes", encoded.dictionary)


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple:
    """Return each segment's start, stop and anchor, and whether the anchor occurs more than once within it."""
    n_windows = len(data) - min_bytes + 1
    scan_results = [
        _find_anchor_changes(data, first, min_bytes, anchor_bytes)
        for first in range(0, n_windows, _SCAN_WINDOWS)
    ]
    change_points, anchors = map(np.concatenate, zip(*scan_results))

    # Also split at the end of each text, and at the first window that would cross it.
    text_boundaries = np.concatenate([offsets, offsets - min_bytes + 1])
    splits = np.sort(
        np.concatenate(
            [
                change_points,
                text_boundaries[(text_boundaries >= 0) & (text_boundaries < n_windows)],
            ]
        )
    )
    splits = splits[run_start_mask(splits)]
    anchors = anchors[np.searchsorted(change_points, splits, "right") - 1]
    rows = np.searchsorted(offsets, splits, "right") - 1
    in_bounds = splits + min_bytes <= offsets[rows + 1]

    # Periodic text selects the same anchor at successive positions, so merge those runs.
    run_keys = (
        anchors,
        rows,
        in_bounds,
        (splits - offsets[rows]) // _MAX_SEGMENT_WINDOWS,
    )
    run_starts = np.flatnonzero(
        np.any([run_start_mask(values) for values in run_keys], axis=0)
    )
    runs = (
        splits[run_starts],
        np.append(splits[run_starts[1:]], n_windows),
        anchors[run_starts],
        np.diff(run_starts, append=len(splits)) > 1,
    )
    return tuple(values[in_bounds[run_starts]] for values in runs)


def _find_anchor_changes(
    data: np.ndarray, first: int, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan a block of windows from ``first`` and return those where the anchor position changes, with their anchors."""
    start = max(first - 1, 0)
    hashes = _substring_hashes(
        data[start : first + _SCAN_WINDOWS + min_bytes - 1], anchor_bytes
    )
    anchor_positions = _leftmost_minima(hashes, min_bytes - anchor_bytes + 1)
    change_points = np.flatnonzero(run_start_mask(anchor_positions))[first - start :]
    return change_points + start, hashes[anchor_positions[change_points]]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed length."""
    hashes = combine_hashes(
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)), np.uint64(length)
    )
    covered = 8
    while covered < length:
        shift = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-shift], hashes[shift:])
        covered = covered + shift
    return hashes


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return (minima & index_mask).view(np.int64)


def _find_unique_windows(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the ranges of a shard's single-copy windows that differ from both neighbours in its suffix array."""
    segments = shard.combine_chunks().to_batches()[0]
    data, offsets = get_byte_buffer(segments["bytes"])
    is_window = np.zeros(len(data), bool)
    is_window[window_starts(offsets, min_bytes)] = True

    suffixes = suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes.compress(is_window[suffixes])
    windows = sliding_window_view(data, min_bytes)[suffixes]
    equals_next = (windows[1:] == windows[:-1]).all(axis=1)

    is_unique = is_window & np.repeat(
        segments["copies"].to_numpy() == 1, np.diff(offsets)
    )
    is_unique[suffixes[1:][equals_next]] = is_unique[suffixes[:-1][equals_next]] = False
    boundaries = np.flatnonzero(np.diff(is_unique, prepend=False))
    return pa.table(
        _to_document_positions(segments, offsets, boundaries[::2], boundaries[1::2])[1]
    )


def _to_document_positions(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple:
    """Map ranges in a batch's concatenated bytes to their row indices and document offsets."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    shift = batch["start"].to_numpy()[rows] - offsets[rows]
    start = (starts + shift).astype(np.int32)
    stop = (stops + shift).astype(np.int32)
    return rows, {"doc": batch["doc"].take(rows), "start": start, "stop": stop}
