"""Score documents by log probability under a context-mixing language model trained on the corpus itself.

The model (:mod:`vitalstream.llm.context_mixing`) operates on normalized text: A-Z lowercased, words separated by single
spaces, and a line feed as the EOS marker. A prediction depends only on a byte and its context (a byte n-gram), so
training only needs n-gram counts, which aggregate across tasks, and scoring evaluates each distinct n-gram once.

Counts are exact for every context, regardless of corpus size. They are stored in a DataFrame that is hash-partitioned
into *shards* by context suffix, so each shard holds all the counts for its higher-order contexts.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from vitalstream.functions.sql import named_columns
from vitalstream.llm.batches import (
    get_byte_buffer,
    build_list_array,
    lengths_to_offsets,
    run_start_mask,
    slice_batches,
    segment_sums,
    split_words,
)
from vitalstream.llm.context_mixing import (
    CONTEXT_BYTES,
    NGRAM_BITS,
    N_PARAMETERS,
    N_PREDICTORS,
    ContextMixingModel,
    initial_parameters,
    build_count_tables,
)
from vitalstream.llm.corpus import DOC_ID, TEXT, settle
from vitalstream.llm.vocabulary import (
    MAX_HEAD_WORDS,
    preaggregate_counts,
    get_head_words,
    get_most_frequent,
    lookup_head_indices,
    merge_partial_counts,
)

# Broadcast the costs of up to 2 ** HEAD_BITS frequent n-grams. The rest are joined, so this does not affect scores.
HEAD_BITS = 22
HELD_OUT_EVERY = 10
BASE_PRIOR_COUNT = 0.1

_END = "\n"
_SLICE_BYTES = 6 * 2**20
_TEXT_BITS = 63 - NGRAM_BITS
_GRAMS_PER_SHARE = 2**18

# A context of at least this many bytes maps to a single shard. The shorter ones (at most 65,793) are broadcast.
_SHARE_BYTES = 3
_CONTEXT_END = f"shiftright(gram, {8 * (CONTEXT_BYTES - _SHARE_BYTES)}) & {2 ** (8 * _SHARE_BYTES) - 1}"

# Fixed-point unit for log word counts. Summing integers makes the result independent of aggregation order.
_LOG_UNIT = 2.0**-30
# Fixed-point unit for n-gram costs, in bits, for the same reason.
_COST_UNIT = 2.0**-26


class CorpusModel(NamedTuple):
    """A trained model: n-gram counts (``grams``), low-order context counts (``short``) and learned ``parameters``."""

    grams: DataFrame
    short: Broadcast
    parameters: np.ndarray
    max_head_grams: int

    def cost_table(self, extra_ngrams: DataFrame) -> DataFrame:
        """Return each training or extra ``gram`` with its combined count ``n`` and its ``cost`` in bits."""
        ngrams = self.grams.selectExpr("gram", "n", "0L AS other").union(
            extra_ngrams.selectExpr("gram", "0L", "n")
        )
        low_order_counts = self.short
        parameters = self.parameters
        schema = "gram bigint, n bigint, cost float"
        return _group_by_shard(ngrams).applyInArrow(
            lambda share: _compute_ngram_costs(low_order_counts, parameters, share),
            schema,
        )

    def head(self, cost_table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the most frequent n-grams, sorted and ending in a sentinel above any n-gram, and their costs."""
        head = (
            get_most_frequent(cost_table, self.max_head_grams)
            .select("gram", "cost")
            .toArrow()
            .sort_by("gram")
        )
        return np.append(head["gram"].to_numpy(), 2**NGRAM_BITS), np.pad(
            head["cost"].to_numpy(), (0, 1)
        )

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the coding cost in bits for a small array of n-grams, collecting only the counts they need."""
        suffixes = self.grams.sparkSession.createDataFrame(
            pa.table({"gram": ngrams})
        ).select(*named_columns(ending=_CONTEXT_END))
        shard = (
            self.grams.select("*", *named_columns(ending=_CONTEXT_END))
            .join(suffixes, "ending", "left_semi")
            .toArrow()
        )
        return _build_shard_model(self.short, self.parameters, shard).costs(ngrams)


def score_documents(
    docs: DataFrame, head_bits: int = HEAD_BITS, max_head_words: int = MAX_HEAD_WORDS
) -> DataFrame:
    """Train on 90% of the documents and score all of them.

    Returns ``doc_id``, ``held_out``, the model's log10 probability of the text as ``score``, and ``bits_per_byte``.
    As a baseline, ``base_score`` is the log10 probability of the ``n_tokens`` tokens (the words plus EOS) under a
    smoothed unigram model; ``n_known`` of them occur among the ``train_tokens`` training tokens.

    A document is held out if the CRC-32 of its id is a multiple of ten, or its id is null. The model is frozen before
    scoring, so scores do not depend on row order. An empty text consists of EOS only. Duplicate rows are not
    deduplicated for training, and with an empty training set every byte costs 8 bits.
    See :mod:`vitalstream.llm` for other edge cases.
    """
    held_out_expr = f"coalesce(crc32(CAST(string({DOC_ID}) AS binary)) % {HELD_OUT_EVERY} = 0, true)"
    texts = docs.selectExpr(
        f"{DOC_ID} AS doc_id", f"{held_out_expr} AS held_out", f"{TEXT} AS text"
    )
    train_texts = texts.where("NOT held_out").select("text")
    broadcast = docs.sparkSession.sparkContext.broadcast

    model = fit_model(train_texts, head_bits)
    costs = settle(
        model.cost_table(
            _aggregate_ngram_counts(texts.where("held_out").select("text"))
        )
    )
    head_costs = broadcast(model.head(costs))
    vocabulary = merge_partial_counts(
        train_texts.mapInArrow(_count_tokens, "word string, n bigint"), "word"
    )
    train_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    head = broadcast(
        get_head_words(vocabulary, max_head_words).toArrow().combine_chunks()
    )

    ngram_schema = "n_bytes bigint, units bigint, rare_grams array<bigint>"
    sums_schema = f"{ngram_schema}, n_tokens bigint, known bigint, gain bigint, rare array<string>"
    scored = texts.mapInArrow(
        partial(_score, head_costs, head),
        f"doc_id bigint, held_out boolean, {sums_schema}",
    )
    scored = settle(scored.selectExpr("*", "monotonically_increasing_id() AS row"))
    rare_words = scored.selectExpr("row", "explode(rare) AS word").join(
        vocabulary, "word"
    )
    gain_expr = f"bigint(rint(log10(1 + n / {BASE_PRIOR_COUNT}D) / {_LOG_UNIT}))"
    rare_sums = rare_words.groupBy("row").agg(
        *named_columns(rare_known="count(*)", rare_gain=f"sum({gain_expr})")
    )
    rare_ngrams = scored.selectExpr("row", "explode(rare_grams) AS gram").join(
        costs, "gram"
    )
    rare_costs = rare_ngrams.groupBy("row").agg(
        *named_columns(rare_units=f"sum(bigint(rint(double(cost) / {_COST_UNIT})))")
    )

    bits_expr = f"(units + coalesce(rare_units, 0)) * {_COST_UNIT}"
    oov_log_prob = math.log10(
        BASE_PRIOR_COUNT / (train_tokens + BASE_PRIOR_COUNT * (vocab_size + 1))
    )
    return (
        scored.join(rare_sums, "row", "left")
        .join(rare_costs, "row", "left")
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "known + coalesce(rare_known, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"n_tokens * {oov_log_prob}D + (gain + coalesce(rare_gain, 0)) * {_LOG_UNIT} AS base_score",
            f"-{bits_expr} * log10(2) AS score",
            f"{bits_expr} / n_bytes AS bits_per_byte",
        )
    )


def fit_model(texts: DataFrame, head_bits: int = HEAD_BITS) -> CorpusModel:
    """Train a model on every row of the ``text`` column, which must not contain nulls."""
    ngrams = _aggregate_ngram_counts(texts)
    suffix_expr = f"gram & {-(2 ** (NGRAM_BITS - 8 * _SHARE_BYTES))}"
    suffix_counts = (
        ngrams.groupBy(*named_columns(gram=suffix_expr))
        .agg(*named_columns(n="sum(n)"))
        .toArrow()
    )
    # Broadcasts pickle classes by reference rather than by value, so send the counts as plain arrays.
    count_tables = list(
        build_count_tables(
            suffix_counts["gram"].to_numpy(),
            suffix_counts["n"].to_numpy(),
            range(_SHARE_BYTES),
        )
    )
    low_order_counts = texts.sparkSession.sparkContext.broadcast(count_tables)

    # Train online on each shard, visiting its n-grams in pseudorandom order. Then average each parameter across
    # shards, weighted by how much training signal it received in each.
    shards = _group_by_shard(ngrams.selectExpr("*", "xxhash64(gram) AS turn"))
    shard_parameters = shards.applyInArrow(
        lambda share: _train_shard(low_order_counts, share),
        "at bigint, value float, seen double",
    )
    averaged = (
        shard_parameters.groupBy("at")
        .agg(*named_columns(value="sum(value * seen) / sum(seen)"))
        .toArrow()
    )
    parameters = initial_parameters()
    parameters[averaged["at"].to_numpy()] = averaged["value"].to_numpy()
    return CorpusModel(ngrams, low_order_counts, parameters, 2**head_bits)


def _aggregate_ngram_counts(texts: DataFrame) -> DataFrame:
    return merge_partial_counts(
        texts.mapInArrow(_count_ngrams, "gram bigint, n bigint"), "gram"
    )


def _group_by_shard(ngrams: DataFrame) -> GroupedData:
    n_shards = ngrams.count() // _GRAMS_PER_SHARE + 1
    sharded = ngrams.selectExpr(
        "*", f"pmod(xxhash64({_CONTEXT_END}), {n_shards}) AS share"
    )
    return sharded.repartition(n_shards, "share").groupBy("share")


def _build_shard_model(
    low_order_counts: Broadcast, parameters: np.ndarray, share: pa.Table
) -> ContextMixingModel:
    """Build the part of the model needed to predict the n-grams in one shard."""
    high_order_counts = build_count_tables(
        share["gram"].to_numpy(),
        share["n"].to_numpy(),
        range(_SHARE_BYTES, N_PREDICTORS),
    )
    return ContextMixingModel([*low_order_counts.value, *high_order_counts], parameters)


def _compute_ngram_costs(
    low_order_counts: Broadcast, parameters: np.ndarray, share: pa.Table
) -> pa.Table:
    totals = (
        share.group_by("gram", use_threads=False)
        .aggregate([("n", "sum"), ("other", "sum")])
        .sort_by("gram")
    )
    costs = (
        _build_shard_model(low_order_counts, parameters, share)
        .costs(totals["gram"].to_numpy())
        .astype(np.float32)
    )
    return pa.table(
        {
            "gram": totals["gram"],
            "n": pc.add(totals["n_sum"], totals["other_sum"]),
            "cost": costs,
        }
    )


def _train_shard(low_order_counts: Broadcast, share: pa.Table) -> pa.Table:
    share = share.sort_by("turn")
    model = _build_shard_model(low_order_counts, initial_parameters(), share)
    squared_grads = np.zeros(N_PARAMETERS)
    model.learn(share["gram"].to_numpy(), share["n"].to_numpy(), squared_grads)
    updated = np.flatnonzero(squared_grads)
    return pa.table(
        {
            "at": updated,
            "value": model.parameters[updated],
            "seen": np.sqrt(squared_grads[updated]),
        }
    )


def _iter_tokenized_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    for batch_slice in slice_batches(batches, size=_SLICE_BYTES):
        for start in range(0, len(batch_slice), 2**_TEXT_BITS):
            batch = batch_slice[start : start + 2**_TEXT_BITS]
            yield batch, *split_words(pc.ascii_lower(batch["text"]))


def _iter_distinct_ngrams(
    words: pa.Array, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of the texts, yield its distinct n-grams, their counts, and the text index of each occurrence."""
    joined = pc.binary_join(build_list_array(offsets, words), " ")
    data, byte_offsets = get_byte_buffer(
        pc.binary_join_element_wise(_END * CONTEXT_BYTES, joined, _END, "")
    )
    byte_windows = np.ndarray(len(data), "<i8", np.pad(data, (0, 7)), strides=(1,))
    parent_indices = np.repeat(
        np.arange(len(byte_offsets) - 1, dtype=np.int16), np.diff(byte_offsets)
    )
    parent_indices[byte_offsets[1:, None] - np.arange(1, CONTEXT_BYTES + 1)] = -1
    for start in range(0, len(data), 2 * _SLICE_BYTES):
        chunk = slice(start, start + 2 * _SLICE_BYTES)
        keys = byte_windows[chunk] & 2**NGRAM_BITS - 1
        keys <<= _TEXT_BITS
        keys |= parent_indices[chunk]
        keys.sort()
        # Drop n-grams that cross a text boundary; their keys are -1.
        keys = keys[np.searchsorted(keys, 0) :]
        text_indices = keys.astype(np.int16) & 2**_TEXT_BITS - 1
        keys >>= _TEXT_BITS
        run_starts = np.flatnonzero(run_start_mask(keys))
        ngrams = keys[run_starts]
        counts = np.diff(run_starts, append=len(keys))
        del keys
        yield ngrams, counts, text_indices


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for _, words, offsets in _iter_tokenized_slices(batches)
        for chunk in _iter_distinct_ngrams(words, offsets)
    )
    return preaggregate_counts(
        pa.table({"gram": ngrams, "n": counts}) for ngrams, counts, _ in chunks
    )


def _index_tokens_with_eos(
    words: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Append EOS to each text and return the distinct tokens, each token's dictionary index, and the text offsets."""
    words = words.dictionary_encode()
    token_indices = np.insert(
        words.indices.to_numpy(), offsets[1:], len(words.dictionary)
    )
    return (
        pa.concat_arrays([words.dictionary, pa.array([_END])]),
        token_indices,
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indexed = (
        _index_tokens_with_eos(words, offsets)
        for _, words, offsets in _iter_tokenized_slices(batches)
    )
    return preaggregate_counts(
        pa.table({"word": tokens, "n": np.bincount(token_indices)})
        for tokens, token_indices, _ in indexed
    )


def _score(
    head_costs: Broadcast, head: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, words, offsets in _iter_tokenized_slices(batches):
        n_bytes = segment_sums(
            offsets, pc.binary_length(words).to_numpy()
        ) + np.maximum(np.diff(offsets), 1)
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_bytes": n_bytes,
        }
        columns |= _sum_head_ngram_costs(*head_costs.value, words, offsets)
        yield pa.record_batch(
            columns
            | _sum_head_token_gains(head.value, *_index_tokens_with_eos(words, offsets))
        )


def _sum_head_ngram_costs(
    head: np.ndarray, costs: np.ndarray, words: pa.Array, offsets: np.ndarray
) -> dict:
    """Return each text's total fixed-point cost of head n-grams (``units``) and its remaining ``rare_grams``."""
    total_costs = np.zeros(len(offsets) - 1, np.int64)
    rare_ngrams = []
    rare_text_indices = []
    for ngrams, counts, text_indices in _iter_distinct_ngrams(words, offsets):
        head_indices = np.searchsorted(head, ngrams)
        is_rare = head[head_indices] != ngrams
        ngram_costs = np.where(
            is_rare, 0, np.rint(costs[head_indices] / _COST_UNIT).astype(np.int64)
        )
        np.add.at(total_costs, text_indices, np.repeat(ngram_costs, counts))
        rare_ngrams.append(np.repeat(ngrams[is_rare], counts[is_rare]))
        rare_text_indices.append(text_indices[np.repeat(is_rare, counts)])
    rare_ngrams = np.concatenate(rare_ngrams)
    rare_text_indices = np.concatenate(rare_text_indices)
    rare_offsets = lengths_to_offsets(
        np.bincount(rare_text_indices, minlength=len(total_costs))
    )
    return {
        "units": total_costs,
        "rare_grams": build_list_array(
            rare_offsets, rare_ngrams[np.argsort(rare_text_indices, kind="stable")]
        ),
    }


def _sum_head_token_gains(
    head: pa.Table, tokens: pa.Array, token_indices: np.ndarray, offsets: np.ndarray
) -> dict:
    """Return each text's token counts, its head tokens' log-probability ``gain`` over OOV, and its ``rare`` tokens."""
    counts = np.append(head["n"].to_numpy(), 0)[lookup_head_indices(tokens, head)]
    gains = np.rint(np.log10(1 + counts / BASE_PRIOR_COUNT) / _LOG_UNIT).astype(
        np.int64
    )[token_indices]
    rare_offsets = lengths_to_offsets(gains == 0)[offsets]
    return {
        "n_tokens": np.diff(offsets),
        "known": np.diff(offsets - rare_offsets),
        "gain": segment_sums(offsets, gains),
        "rare": build_list_array(rare_offsets, tokens.take(token_indices[gains == 0])),
    }
