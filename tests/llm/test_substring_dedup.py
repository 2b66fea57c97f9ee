"""Test suffix array construction and substring deduplication against brute-force implementations."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    in_order,
    generate_text,
    read_table_rows,
)
from vitalstream.llm import substring_dedup
from vitalstream.llm.jobs import deduplicated_substrings
from vitalstream.llm.substring_dedup import remove_repeated_substrings
from vitalstream.llm.suffix_array import suffix_array


def brute_force_dedup(rows, min_length: int):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + min_length]
        for _, text in texts
        for start in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, min_length: int):
    result = remove_repeated_substrings(documents(spark, rows), min_length).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert in_order(actual) == in_order(brute_force_dedup(rows, min_length))


def test_suffix_array_matches_naive_sort():
    rng = random.Random(0)
    short_sequences = [
        list(sequence)
        for size in range(10)
        for sequence in itertools.product((1, 2), repeat=size)
    ]
    alphabets = ([1], [1, 2], [1, 2**20, 2**30])
    long_sequences = [
        rng.choices(alphabet, k=size)
        for alphabet in alphabets
        for size in (300, 301, 302)
    ]
    for sequence in short_sequences + long_sequences:
        assert suffix_array(np.array(sequence, np.int64)).tolist() == sorted(
            range(len(sequence)), key=lambda start: sequence[start:]
        )


def test_sample_documents_match_brute_force(spark, tiny_tables):
    reference_rows = brute_force_dedup(
        read_table_rows(tiny_tables, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in reference_rows
    ]
    assert in_order(deduplicated_substrings(spark, tiny_tables)) == in_order(expected)


def test_edge_cases_and_minimum_match_length_boundary(spark):
    passage = generate_text("passage", 200).replace("é", "e")
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
        f"ä{passage[600:799]}ä",
        f"Ĥ{passage[600:799]}ö",
        passage[:100],
        passage[100:200],
        "a" * 200,
        "b" * 201,
        "xyz" * 30_000,
    ]
    assert_matches_brute_force(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 10)], 200)


@pytest.mark.parametrize("size", [9, 60])
def test_skewed_anchors_are_repartitioned_without_losing_matches(
    spark, monkeypatch, size
):
    monkeypatch.setattr(substring_dedup, "MAX_ANCHOR_BYTES", 400)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2000)
    shared_text = generate_text("common", 30)
    rows = [
        (
            n,
            f"{generate_text(n, 15)} {replace_random_words(shared_text, n, n % 3)[n % 7 :]} {generate_text(-n, 15)}",
        )
        for n in range(1, 150)
    ]
    assert_matches_brute_force(spark, rows, size)


def test_segmentation_is_independent_of_row_order():
    texts = [generate_text(n, 3000).encode() + b"ab" * 900 * n for n in range(8)]

    def count_segments(row_order: list[int]) -> Counter:
        rows = [
            {"doc": n, "bytes": texts[n], "start": 0, "copies": 1} for n in row_order
        ]
        (segment_batch,) = substring_dedup._split_into_segments(
            200, 64, True, [pa.RecordBatch.from_pylist(rows)]
        )
        return Counter(
            {
                (row["anchor"], row["bytes"]): row["copies"]
                for row in segment_batch.to_pylist()
            }
        )

    assert count_segments([0, 1, 2, 3, 4, 5, 6, 7]) == count_segments(
        [5, 2, 7, 0, 3, 6, 1, 4]
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 200)
