"""Corpus word counts, and a size-limited set of the most frequent words (the head) that can be sent to every task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitalstream.functions.sql import named_columns
from vitalstream.llm.corpus import settle

MAX_HEAD_WORDS = 2**19
MAX_HEAD_WORD_BYTES = 48

_MAX_PENDING_COUNTS = 1_000_000


def preaggregate_counts(counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Partially aggregate tables of a key and its count ``n`` within a task, using a bounded buffer."""
    pending = []
    for table in counts:
        pending.append(table)
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            pending = [_sum_by_key(pending)]
            if len(pending[0]) > _MAX_PENDING_COUNTS * 3 // 4:
                yield from pending.pop().to_batches()
    if pending:
        yield from _sum_by_key(pending).to_batches()


def _sum_by_key(counts: list[pa.Table]) -> pa.Table:
    column_names = counts[0].column_names
    grouped = pa.concat_tables(counts).group_by(column_names[0], use_threads=False)
    return grouped.aggregate([("n", "sum")]).rename_columns(column_names)


def merge_partial_counts(counts: DataFrame, key: str) -> DataFrame:
    """Sum the per-task counts ``n`` by ``key`` and materialise the result."""
    return settle(counts.groupBy(key).agg(*named_columns(n="sum(n)")))


def get_head_words(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Return the rows of the most frequent short words, up to ``max_words``.

    These words make up most of any text and are the hot keys in a join on word. Operators look them up within tasks
    and join only the remaining words.
    """
    return get_most_frequent(
        vocabulary.where(f"octet_length(word) <= {MAX_HEAD_WORD_BYTES}"), max_words
    )


def get_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``n``, using a log-scale histogram to avoid a global sort."""
    histogram = counts.groupBy(*named_columns(level="floor(8 * log2(n))")).agg(
        *named_columns(rows="count(*)", highest="max(n)")
    )
    for _, n_rows, max_count in sorted(histogram.collect(), reverse=True):
        if (max_rows := max_rows - n_rows) < 0:
            return counts.where(f"n > {max_count}")
    return counts


def lookup_head_indices(words: pa.Array, head: pa.Table) -> np.ndarray:
    """Return each distinct word's row index in ``head``, or -1. The hash table is built on the smaller ``words``."""
    word_indices = pc.index_in(head["word"], words).fill_null(len(words)).to_numpy()
    head_indices = np.full(len(words) + 1, -1)
    head_indices[word_indices] = np.arange(len(word_indices))
    return head_indices[:-1]
