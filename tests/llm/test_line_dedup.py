"""Test three-line window deduplication against hand-written cases and reference SQL."""

from tests.llm.samples import EDGE_CASE_ROWS, documents, in_order, run_sql_on_documents
from tests.support import assert_same_rows, frame
from vitalstream.llm.jobs import deduplicated_lines
from vitalstream.llm.jobs_sql import DEDUPLICATED_LINES
from vitalstream.llm.line_dedup import remove_repeated_lines, rewrite_documents


def test_sample_documents_match_reference_sql(spark, sample_tables):
    assert_same_rows(
        deduplicated_lines(spark, sample_tables),
        run_sql_on_documents(DEDUPLICATED_LINES, sample_tables),
    )


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny", "x\ny"),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd"),
        (4, " a\r\n\nb\t\nc\nend\n", "\nend\n"),
        (5, "p\nq\nr\n-\np\nq\nr", "p\nq\nr\n-"),
        (6, "a\nb", "a\nb"),
        (7, "k\nl\nm", "k\nl\nm"),
        (7, "k\nl\nm", "k\nl\nm"),
        (7, "b\nc\nd", ""),
        (None, "k\nl\nm\nn", "n"),
    ]
    result_df = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert in_order(result_df.select("doc_id", "text")) == in_order(
        (doc_id, expected_text) for doc_id, _, expected_text in cases
    )


def test_rewrite_preserves_schema_and_drops_only_emptied_documents(spark):
    rows = [
        (1, "a\nb\nc", 5, "x"),
        (2, "a\nb\nc\n", 6, "x"),
        (3, "a\nb\nc\né", 7, None),
    ]
    rows += [(4, None, None, "x"), (5, "", 9, "x")]
    docs = frame(
        spark, "doc_id bigint, text string, n_chars bigint, n_removed string", rows
    )
    rewritten_df = rewrite_documents(docs)
    assert rewritten_df.dtypes == docs.dtypes
    assert in_order(rewritten_df) == [rows[0], (3, "é", 1, None), rows[3], rows[4]]


def test_handles_edge_case_rows(spark):
    expected = [
        (doc_id, text or "", text.count("\n") + 1 if text else 0, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert in_order(
        remove_repeated_lines(documents(spark, EDGE_CASE_ROWS))
    ) == in_order(expected)
    assert remove_repeated_lines(documents(spark, [])).collect() == []
