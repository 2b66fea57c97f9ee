"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, replace_random_words, generate_text
from tests.support import add_file, arrow_table
from vitalstream.sources.workspace import Workspace

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, doc int"


def write_corpus(data_dir: str, rows, benchmark_item: str) -> None:
    docs = [
        (doc_id, text, None, "web", len(text or ""), "extra", 1)
        for doc_id, text in rows
    ]
    add_file(data_dir, "documents", arrow_table(CORPUS_SCHEMA, docs))
    labels = [(doc_id, int(doc_id != 20), None) for doc_id, _ in rows]
    add_file(
        data_dir, "labels", arrow_table("doc_id bigint, quality int, toxic int", labels)
    )
    add_file(
        data_dir,
        "benchmark",
        arrow_table("item_id bigint, text string", [(1, benchmark_item)]),
    )


def test_each_stage_removes_expected_content(spark, data_dir, out_dir):
    boilerplate = "first line\nsecond line\nthird line"
    benchmark_item = generate_text("item", 25)
    # Synthetic cases: low-quality text, repeated boilerplate, a near-duplicate and a benchmark leak.
    injected_rows = [
        (20, generate_text(20, 3000).replace(" ", "### ")),
        (21, f"{generate_text(21, 40)}\n{boilerplate}"),
        (22, f"{boilerplate}\n{generate_text(22, 40)}"),
        (23, generate_text(23, 200)),
        (24, replace_random_words(generate_text(23, 200), 0, 2)),
        (25, f"{generate_text(25, 40)} {benchmark_item}"),
    ]
    write_corpus(data_dir, EDGE_CASE_ROWS + injected_rows, benchmark_item)
    result_df = corpus_pipeline.run(spark, data_dir, out_dir)

    stage_dfs = [
        Workspace(spark, out_dir).versioned(name).read()
        for name, _ in corpus_pipeline.STAGES
    ]
    final_ids = [None, -6, 4, 5, 21, 22, 23, 2**62]
    for stage_df, extra_ids in zip(
        stage_dfs, [[4, 5, 24, 25], [4, 5, 24, 25], [25], [], []], strict=True
    ):
        assert sorted((row.doc_id for row in stage_df.collect()), key=str) == sorted(
            final_ids + extra_ids, key=str
        )
    assert all(
        stage_df.dtypes == spark.createDataFrame([], CORPUS_SCHEMA).dtypes
        for stage_df in stage_dfs[:-1]
    )
    assert stage_dfs[3].where("doc_id = 22").select("text", "n_chars").first() == (
        generate_text(22, 40),
        len(generate_text(22, 40)),
    )
    assert all(row.round_trips and row.n_tokens for row in result_df.collect())


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_all_null_corpus_returns_no_rows(spark, data_dir, rows):
    write_corpus(data_dir, rows, None)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
