"""Test token counts against the reference tokenizer libraries, and the cache size after each run."""

import random

import pytest
import sentencepiece
import tokenizers

from tests.llm.samples import EDGE_CASE_ROWS, documents, in_order, read_table_rows
from tests.support import read_output
from vitalstream.llm.jobs import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    document_token_counts,
)
from vitalstream.llm.token_counts import CACHE_TABLE, count_tokens
from vitalstream.llm.tokenizer_files import tokenizer_path


def reference_token_counts(rows, file_name: str) -> list[tuple]:
    path = str(tokenizer_path(file_name))
    texts = [text or "" for _, text in rows]
    if file_name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        tokenizer = tokenizers.Tokenizer.from_file(path)
        encoded = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    rows_with_counts = zip(rows, texts, map(len, encoded))
    return in_order(
        (row[0], len(text.encode()), count, count > 512)
        for row, text, count in rows_with_counts
    )


def test_sample_documents_match_reference_counts(spark, tiny_tables):
    rows = read_table_rows(tiny_tables, "documents", "doc_id", "text")
    assert in_order(
        document_token_counts(spark, tiny_tables)
    ) == reference_token_counts(rows, COUNTING_TOKENIZER)


@pytest.mark.parametrize(
    "file_name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER, "word_bpe_49k.json"]
)
def test_edge_cases_and_irregular_whitespace_match_reference_counts(spark, file_name):
    rng = random.Random(5)
    fragments = [*"  a1.'\n\t\r\u00a0\u2003é", "'s", "<|endoftext|>", "the"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)] + [
        " the" * 512,
        " the" * 513,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    assert in_order(
        count_tokens(documents(spark, rows), tokenizer_path(file_name))
    ) == reference_token_counts(rows, file_name)


def test_only_distinct_cache_misses_are_encoded_and_stored(spark, out_dir):
    def run_and_get_cache_size(rows, file_name: str) -> int:
        counts_df = count_tokens(
            documents(spark, rows), tokenizer_path(file_name), out_dir
        )
        assert in_order(counts_df) == reference_token_counts(rows, file_name)
        return read_output(spark, out_dir, CACHE_TABLE).count()

    rows = [(1, "12345 copies"), (2, "12345 copies"), (3, None), (4, "")]
    assert run_and_get_cache_size(rows, COUNTING_TOKENIZER) == 2
    assert run_and_get_cache_size(rows, COUNTING_TOKENIZER) == 2
    assert run_and_get_cache_size([*rows, (5, "new")], COUNTING_TOKENIZER) == 3
    assert run_and_get_cache_size(rows, ENCODING_TOKENIZER) == 5
    assert run_and_get_cache_size([], ENCODING_TOKENIZER) == 5
