"""A NumPy implementation of a context-mixing model (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each byte is predicted bit by bit. For each context order (length), a predictor looks up how often a 0 and a 1
followed that exact context and the byte's preceding bits. A mixer computes a weighted sum of the predictors'
log-odds, with a gate selecting the weights from the counts of the highest orders. An adaptive map then corrects
the sum.

Inputs are packed *n-grams*: a byte and its context in one integer, with the oldest byte least significant.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from vitalstream.llm.batches import lengths_to_offsets, run_start_mask

CONTEXT_BYTES = 5
NGRAM_BITS = 8 * (CONTEXT_BYTES + 1)
N_PREDICTORS = CONTEXT_BYTES + 1

# For one context order: the sorted (context, next byte) keys, and the cumulative count before each key.
CountTable = tuple[np.ndarray, np.ndarray]

_PRIOR_COUNT = np.float32(0.05)
_EVIDENCE_LEVELS = 8
_GATING_PREDICTORS = 3
_N_GATES = _EVIDENCE_LEVELS**_GATING_PREDICTORS
_MAX_LOG_ODDS = 12
_MAP_COLUMNS = 2 * _MAX_LOG_ODDS + 1
_MIXER_RATE, _MAP_RATE = 0.05, 0.02
_LOOKUP_BATCH_SIZE = 2**15
_PREDICTION_BATCH_SIZE = 2**11
_TRAINING_BATCH_SIZE = 128

# Parameter vector layout: one mixer weight per predictor and gate, then one correction per adaptive map cell.
_N_WEIGHTS = N_PREDICTORS * _N_GATES
N_PARAMETERS = _N_WEIGHTS + 256 * _MAP_COLUMNS


def initial_parameters() -> np.ndarray:
    """Return the initial parameters: mixer weights that double with each context order, and zero corrections."""
    weights = 2.0 ** np.arange(N_PREDICTORS)
    return np.pad(
        np.repeat(weights / weights.sum(), _N_GATES), (0, N_PARAMETERS - _N_WEIGHTS)
    ).astype(np.float32)


def bit_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading 1) and value of each bit in an n-gram's last byte, most significant first."""
    path = (
        (ngrams >> 8 * CONTEXT_BYTES | 256)[:, None] >> np.arange(7, -1, -1)
    ).astype(np.int32)
    return path >> 1, path & 1


def build_count_tables(
    ngrams: np.ndarray, occurrences: np.ndarray, orders: Iterable[int]
) -> Iterator[CountTable]:
    """Yield a count table of ``ngrams`` for each context order in ``orders``."""
    for order in orders:
        keys = _keys(ngrams, order)
        sort_indices = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[sort_indices]))
        yield keys[sort_indices[run_starts]], lengths_to_offsets(
            occurrences[sort_indices]
        )[np.append(run_starts, len(keys))]


def _keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    contexts = ngrams >> 8 * (CONTEXT_BYTES - order) & 2 ** (8 * order) - 1
    return contexts << 8 | ngrams >> 8 * CONTEXT_BYTES


def _lookup_bit_counts(table: CountTable, query_keys: np.ndarray) -> np.ndarray:
    """Look up the 0 and 1 counts for each query key's 8 bit decisions. Each bit bisects the matching key range."""
    keys, cumulative_counts = table
    query_keys, inverse_indices = np.unique(query_keys, return_inverse=True)
    low, high = (
        cumulative_counts[np.searchsorted(keys, (query_keys >> 8) + step << 8)]
        for step in (0, 1)
    )
    counts = np.empty((2, len(query_keys), 8), np.float32)
    for bit_index, shift in enumerate(range(7, -1, -1)):
        middle = cumulative_counts[
            np.searchsorted(keys, (query_keys >> shift | 1) << shift)
        ]
        counts[0, :, bit_index], counts[1, :, bit_index] = middle - low, high - middle
        is_one = query_keys >> shift & 1
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return counts.take(inverse_indices, axis=1)


class _Prediction(NamedTuple):
    bits: np.ndarray
    inputs: list[np.ndarray]
    gates: np.ndarray
    mixed: np.ndarray
    cells: np.ndarray
    refined: np.ndarray


class ContextMixingModel(NamedTuple):
    """A model with one ``counts`` table per context order, starting at order 0, and its learned ``parameters``."""

    counts: list[CountTable]
    parameters: np.ndarray

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode each n-gram's last byte."""
        nats = np.empty(len(ngrams))
        for batch_slice, counts in self._steps(ngrams, _PREDICTION_BATCH_SIZE):
            prediction = self._predict(ngrams[batch_slice], counts, counted=False)
            error_log_odds = prediction.refined * (1 - 2 * prediction.bits)
            log_loss = np.maximum(error_log_odds, 0) + np.log1p(
                np.exp(-np.abs(error_log_odds))
            )
            nats[batch_slice] = log_loss.sum(axis=1)
        return nats / np.log(2)

    def learn(
        self, ngrams: np.ndarray, occurrences: np.ndarray, squared_grad_sum: np.ndarray
    ) -> None:
        """Train online on ``ngrams`` with AdaGrad, updating the parameters and ``squared_grad_sum`` in place."""
        for batch_slice, counts in self._steps(ngrams, _TRAINING_BATCH_SIZE):
            self._correct(
                self._predict(ngrams[batch_slice], counts, counted=True),
                occurrences[batch_slice],
                squared_grad_sum,
            )

    def _steps(
        self, ngrams: np.ndarray, batch_size: int
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield a slice for each mini-batch of ``batch_size`` n-grams, with every predictor's 0 and 1 counts."""
        for block_start in range(0, len(ngrams), _LOOKUP_BATCH_SIZE):
            block = ngrams[block_start : block_start + _LOOKUP_BATCH_SIZE]
            counts = [
                _lookup_bit_counts(table, _keys(block, order))
                for order, table in enumerate(self.counts)
            ]
            for start in range(0, len(block), batch_size):
                yield slice(block_start + start, block_start + start + batch_size), [
                    bit_counts[:, start : start + batch_size] for bit_counts in counts
                ]

    def _correct(
        self,
        prediction: _Prediction,
        occurrences: np.ndarray,
        squared_grad_sum: np.ndarray,
    ) -> None:
        def compute_errors(log_odds: np.ndarray) -> np.ndarray:
            return ((1 + np.tanh(log_odds / 2)) / 2 - prediction.bits) * occurrences[
                :, None
            ]

        mixer_errors = compute_errors(prediction.mixed)
        gates = prediction.gates.ravel()
        gradient = np.bincount(
            prediction.cells.ravel(),
            compute_errors(prediction.refined).ravel(),
            N_PARAMETERS,
        )
        weight_gradients = [
            np.bincount(gates, (mixer_errors * log_odds).ravel(), _N_GATES)
            for log_odds in prediction.inputs
        ]
        gradient[:_N_WEIGHTS] = np.ravel(weight_gradients)
        squared_grad_sum += gradient**2
        step = gradient / np.sqrt(squared_grad_sum + 1)
        self.parameters[:_N_WEIGHTS] -= _MIXER_RATE * step[:_N_WEIGHTS]
        self.parameters[_N_WEIGHTS:] -= _MAP_RATE * step[_N_WEIGHTS:]

    def _predict(
        self, ngrams: np.ndarray, counts: list[np.ndarray], counted: bool
    ) -> _Prediction:
        """Predict each bit. If the n-grams are already ``counted``, leave one occurrence out to mimic unseen text."""
        nodes, bits = bit_decisions(ngrams)
        bits = bits.astype(np.float32)
        inputs, gates = [], 0
        for order, (zeros, ones) in enumerate(counts):
            if counted:
                zeros = np.maximum(zeros + bits - 1, 0)
                ones = np.maximum(ones - bits, 0)
            inputs.append(np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)))
            if order >= N_PREDICTORS - _GATING_PREDICTORS:
                evidence = np.minimum(
                    np.log2(zeros + ones + np.float32(1.5)), _EVIDENCE_LEVELS - 1
                )
                gates = gates * _EVIDENCE_LEVELS + evidence.astype(np.int64)
        weights = self.parameters[:_N_WEIGHTS].reshape(N_PREDICTORS, _N_GATES)
        mixed = sum(
            weight.take(gates) * log_odds for weight, log_odds in zip(weights, inputs)
        )
        column = (
            np.clip(mixed, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
            + np.float32(_MAX_LOG_ODDS + 0.5)
        ).astype(np.int64)
        cells = _N_WEIGHTS + nodes * _MAP_COLUMNS + column
        return _Prediction(
            bits, inputs, gates, mixed, cells, mixed + self.parameters.take(cells)
        )
