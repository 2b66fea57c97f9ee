"""Test unigram scores against a brute-force reference, and the context-mixing model's invariants and held-out loss."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import frame
from vitalstream.llm import lm_scoring
from vitalstream.llm.context_mixing import CONTEXT_BYTES, initial_parameters
from vitalstream.llm.jobs import language_model_scores
from vitalstream.llm.lm_scoring import fit_model, score_documents

TABLE_BITS = 20


def is_held_out(doc_id) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


def reference_tokens(text) -> list[bytes]:
    return [*re.findall(rb"\S+", (text or "").encode().lower()), b"\n"]


def reference_ngrams(text: str) -> np.ndarray:
    padded_bytes = (
        b"\n" * CONTEXT_BYTES + b" ".join(reference_tokens(text)[:-1]) + b"\n"
    )
    end_offsets = range(CONTEXT_BYTES + 1, len(padded_bytes) + 1)
    return np.array(
        [
            int.from_bytes(padded_bytes[end - CONTEXT_BYTES - 1 : end], "little")
            for end in end_offsets
        ]
    )


def assert_base_scores_match_reference(scores: list, rows):
    token_counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in reference_tokens(text)
    )
    total_tokens = token_counts.total()
    expected = [
        (
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in token_counts for token in tokens),
                total_tokens,
            ),
            sum(
                math.log10(
                    (token_counts[token] + 0.1)
                    / (total_tokens + 0.1 * (len(token_counts) + 1))
                )
                for token in tokens
            ),
        )
        for doc_id, tokens in (
            (doc_id, reference_tokens(text)) for doc_id, text in rows
        )
    ]
    assert len(scores) == len(rows)
    assert {row[:5]: row.base_score for row in scores} == pytest.approx(
        dict(expected), rel=1e-9, abs=1e-9
    )


def test_sample_scores_match_reference_and_outperform_zlib(spark, tiny_tables):
    rows = read_table_rows(tiny_tables, "documents", "doc_id", "text")
    scores = language_model_scores(spark, tiny_tables).collect()
    assert_base_scores_match_reference(scores, rows)
    held_out_bytes = (
        " ".join(text for doc_id, text in rows if is_held_out(doc_id)).encode().lower()
    )
    assert -sum(row.score for row in scores if row.held_out) / math.log10(
        2
    ) < 0.9 * 8 * len(zlib.compress(held_out_bytes, 9))


def test_edge_case_rows_are_scored_by_model_fit_on_training_split_only(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 30).title()) for n in range(10, 60)),
    ]
    scores = score_documents(
        documents(spark, rows), TABLE_BITS, max_head_words=20
    ).collect()
    assert_base_scores_match_reference(scores, rows)
    train_rows = [(text or "",) for doc_id, text in rows if not is_held_out(doc_id)]
    model = fit_model(frame(spark, "text string", train_rows).coalesce(1), TABLE_BITS)
    costs = [model.costs(reference_ngrams(text)) for _, text in rows]
    assert sorted(row.score for row in scores) == pytest.approx(
        sorted(-bits.sum() * math.log10(2) for bits in costs)
    )
    assert sorted(row.bits_per_byte for row in scores) == pytest.approx(
        sorted(bits.mean() for bits in costs)
    )


def test_probabilities_sum_to_one_and_training_reduces_loss(spark):
    model = fit_model(
        frame(
            spark,
            "text string",
            [(f"{generate_text(n, 100)} new york",) for n in range(200)],
        ),
        TABLE_BITS,
    )
    for context in (b"kilo ", b"\n" * 5, b"?!?!?"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
        )
        assert (2 ** -model.costs(ngrams)).sum() == pytest.approx(1, abs=1e-4)
    held_out_ngrams = reference_ngrams(generate_text("unseen", 2000))
    entropy = 2000 * (math.log2(4) + 2.5 * math.log2(12))
    baseline_model = model._replace(parameters=initial_parameters())
    assert (
        model.costs(held_out_ngrams).sum()
        < 1.03 * entropy
        < baseline_model.costs(held_out_ngrams).sum()
    )
    assert (
        model.costs(held_out_ngrams).mean()
        < model.costs(reference_ngrams(generate_text("unseen", 2000)[::-1])).mean() / 2
    )
    assert (
        model.costs(reference_ngrams("ba new york")).sum()
        < model.costs(reference_ngrams("ba york new")).sum() - 10
    )


def test_context_counts_do_not_collide(spark):
    # Use random text so that nearly every long context is unique.
    rng = random.Random(0)
    train_text, held_out_text = (
        "".join(map(chr, rng.choices(range(33, 127), k=size))) for size in (40_000, 100)
    )
    model = fit_model(
        frame(spark, "text string", [(train_text,)]), TABLE_BITS
    )._replace(parameters=initial_parameters())
    train_ngrams = reference_ngrams(train_text)
    ngrams = np.append(
        reference_ngrams(train_text)[:100], reference_ngrams(held_out_text)
    )
    expected = []
    for ngram in ngrams:
        bit_diffs = train_ngrams ^ ngram
        log_odds = np.zeros(8)
        for order in range(CONTEXT_BYTES + 1):
            next_byte_diffs = (
                bit_diffs[(bit_diffs & 2**40 - 1) >> 8 * (CONTEXT_BYTES - order) == 0]
                >> 40
            )
            match_counts, mismatch_counts = (
                (next_byte_diffs[:, None] >> np.arange(8) == bit).sum(axis=0)
                for bit in (0, 1)
            )
            log_odds += (
                2**order / 63 * np.log((match_counts + 0.05) / (mismatch_counts + 0.05))
            )
        expected.append(np.log2(1 + np.exp(-log_odds)).sum())
    assert model.costs(ngrams) == pytest.approx(expected, rel=1e-4)


def test_sharded_scores_match_unsharded_model(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_GRAMS_PER_SHARE", 2000)
    rows = [
        *((n, generate_text(n, 100)) for n in range(60)),
        (None, "quite unlike the rest"),
    ]
    scores = {
        row.doc_id: row.score
        for row in score_documents(documents(spark, rows), 8).collect()
    }
    assert scores == {
        row.doc_id: row.score
        for row in score_documents(documents(spark, rows)).collect()
    }
    model = fit_model(
        frame(
            spark,
            "text string",
            [(text,) for doc_id, text in rows if not is_held_out(doc_id)],
        )
    )
    ngrams_per_doc = [reference_ngrams(text) for _, text in rows]
    costs = np.split(
        model.costs(np.concatenate(ngrams_per_doc)),
        np.cumsum([len(ngrams) for ngrams in ngrams_per_doc]),
    )
    assert scores == pytest.approx(
        {doc_id: -bits.sum() * math.log10(2) for (doc_id, _), bits in zip(rows, costs)}
    )


def test_handles_empty_training_set(spark):
    (row,) = score_documents(
        documents(spark, [(None, "two words")]), TABLE_BITS
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_documents(documents(spark, []), TABLE_BITS).collect() == []
