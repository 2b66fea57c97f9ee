"""Test base quality metrics against SQL and hand-computed values, and predictions against held-out labels."""

import re

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    run_sql_on_documents,
)
from tests.support import assert_same_rows, frame, get_physical_plan
from vitalstream.llm import corpus
from vitalstream.llm.jobs import document_quality, read_corpus_table
from vitalstream.llm.jobs_sql import BASE_QUALITY_MEASURES
from vitalstream.llm.text_quality import (
    evaluate_documents,
    filter_documents_by_quality,
    get_trusted_ids,
)


def ids(spark, *doc_ids):
    return frame(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def test_base_metrics_match_sql_without_python_udfs_or_text_shuffles(
    spark, sample_tables, monkeypatch
):
    plans = []
    original_materialize = corpus.materialize
    monkeypatch.setattr(
        corpus,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    result_df = document_quality(spark, sample_tables)
    assert_same_rows(
        result_df, run_sql_on_documents(BASE_QUALITY_MEASURES, sample_tables)
    )
    for plan in (*plans, get_physical_plan(result_df)):
        assert not re.search(r"Python|Arrow|\) Exchange\nInput .*\btext#", plan)


def test_predicts_held_out_labels(spark, sample_tables):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_tables, name)
        for name in ("documents", "labels")
    )
    scored_df = evaluate_documents(
        docs_df, get_trusted_ids(labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels_df, "doc_id").where(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_base_rule_thresholds(spark):
    def make_words(start: int, count: int) -> str:
        return " ".join(f"w{number}" for number in range(start, start + count))

    cases = {
        make_words(0, 19): (19, 0, 0, True),
        make_words(0, 20): (20, 0, 0, False),
        f"{make_words(0, 9)}\n{make_words(100, 42)}\n \n \n{make_words(0, 9)}": (
            60,
            1,
            18,
            False,
        ),
        f"{make_words(0, 9)} {make_words(100, 41)}\t{make_words(0, 9)}": (
            59,
            0,
            18,
            True,
        ),
        f"{make_words(0, 7)} {make_words(100, 6)} {make_words(0, 7)}": (
            20,
            0,
            0,
            False,
        ),
        "a " * 9: (9, 0, 9, True),
        "a " * 8: (8, 0, 0, True),
    }
    scored_df = evaluate_documents(
        documents(spark, enumerate(cases)), ids(spark)
    ).orderBy("doc_id")
    assert scored_df.select(
        "n_words", "n_dup_lines", "n_repeat_words", "base_failed"
    ).collect() == list(cases.values())
    assert all(
        row.log_ratio == 0 and row.kept != row.base_failed
        for row in scored_df.collect()
    )


def test_log_ratio_is_length_normalized_and_rejects_text_unlike_trusted_set(spark):
    # Documents 40-44 are synthetic low-quality text.
    rows = [(n, generate_text(n, 2000)) for n in range(40)] + [
        (n, generate_text(n, 2000).replace(" ", "!! ")) for n in range(40, 45)
    ]
    rows += [(50, generate_text(50, 10_000))]
    scored_by_id = {
        row.doc_id: row
        for row in evaluate_documents(
            documents(spark, rows), ids(spark, *range(30))
        ).collect()
    }
    assert [
        doc_id for doc_id in sorted(scored_by_id) if not scored_by_id[doc_id].kept
    ] == [40, 41, 42, 43, 44]
    assert scored_by_id[50].log_ratio == pytest.approx(
        scored_by_id[39].log_ratio, abs=0.05
    )


@pytest.mark.parametrize(
    ("original", "copy_ids"),
    [
        (250, range(1000, 1150)),
        (0, range(-150, 0)),
        (250, [250] * 150),
        (0, [None] * 150),
    ],
    ids=["unlabelled", "trusted", "repeated row", "null ids"],
)
def test_heavily_duplicated_clean_text_passes_with_unchanged_scores(
    spark, original, copy_ids
):
    rows = [(n, generate_text(n, 400)) for n in range(300)]
    trusted_df = ids(spark, *range(200))
    duplicates = [(doc_id, rows[original][1]) for doc_id in copy_ids]
    scored_rows = evaluate_documents(
        documents(spark, rows + duplicates), trusted_df
    ).collect()
    assert [row.kept for row in scored_rows] == [True] * 450
    baseline_ratios = dict(
        evaluate_documents(documents(spark, rows), trusted_df)
        .select("doc_id", "log_ratio")
        .collect()
    )
    assert all(
        row.log_ratio == baseline_ratios.get(row.doc_id, baseline_ratios[original])
        for row in scored_rows
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    trusted_df = ids(spark, None, 4, 4, 99, 2**62)
    expected = [row for row in docs_df.collect() if len((row.text or "").split()) >= 20]
    assert in_order(filter_documents_by_quality(docs_df, trusted_df)) == in_order(
        expected
    )
    assert (1, 0, 0, 0, 0, 0, True, False, 0.0) in in_order(
        evaluate_documents(docs_df, trusted_df)
    )
    assert evaluate_documents(docs_df.limit(0), trusted_df).collect() == []
