"""Tests for benchmark contamination detection, using synthetic questions and documents."""

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    read_table_rows,
)
from tests.support import frame
from vitalstream.llm.decontamination import drop_contaminated, find_contamination
from vitalstream.llm.jobs import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} carries {2} {4} of flour to the mill. {1} brings {3} {5} and hands them to {6}. "
    "How much flour does {6} hold if the miller charges {7} for it?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", "Boris", 12, 7, "kg", "kg", "Ada", "$3"
)
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Wei", "Imani", "4.5", "nine", "pounds", "pounds", "Wei", "20 euros"
)
SECOND_QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Noor", "Wei", 1, 1, "g", "g", "Noor", "5€"
)
SHORT_QUESTION = "Name the smallest prime number above 90."
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, "Yes or no?"),
    (5, "2 3 5 7 11 13 17 19 23 29"),
]


def test_classifies_contaminated_and_clean_documents(spark):
    no_match = (False, 0, None, None)
    cases = {
        ORIGINAL_QUESTION: (True, 1, 1, False),
        ORIGINAL_QUESTION.upper().replace(". ", " ;\n"): (True, 1, 1, False),
        ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index("How")]: (True, 1, 1, False),
        QUESTION_VARIANT: (True, 1, 1, True),
        f"{QUESTION_VARIANT} {SECOND_QUESTION_VARIANT}": (True, 1, 1, True),
        f"{SHORT_QUESTION} {ORIGINAL_QUESTION}": (True, 2, 1, False),
        SHORT_QUESTION.replace("90", "1,000"): (True, 1, 2, True),
        "2, 3, 5, 7, 11, 13, 17, 19, 23, 29": (True, 1, 5, False),
        QUESTION_TEMPLATE.format(
            "Wei", "Imani", 4, 9, "g", "g", "Noor", "$2"
        ): no_match,
        QUESTION_TEMPLATE.format("Wei", "Wei", 4, 9, "g", "g", "Wei", "$2"): no_match,
        QUESTION_TEMPLATE.format(
            "Wei", "Imani", 4, 9, "g", "hours", "Wei", "$2"
        ): no_match,
        QUESTION_VARIANT[: QUESTION_VARIANT.index("brings")]: no_match,
        "1 2 3 4 5 6 7 8 9 10 11 12": no_match,
        "Yes or no?": no_match,
    }
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 20)} {text} {generate_text(-n, 20)}")
            for n, text in enumerate(cases)
        ],
    )
    result_df = find_contamination(
        docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).orderBy("doc_id")
    assert (
        dict(
            zip(
                cases,
                result_df.select(
                    "contaminated", "n_items", "item_id", "reparameterised"
                ).collect(),
            )
        )
        == cases
    )


def test_placeholder_heavy_questions_are_matched_as_a_whole(spark):
    shopping_template = (
        "{} buys {} kg at ${} and {} buys {} {} at ${}. What do they pay?"
    )
    # No window of this template contains four literal (non-placeholder) words.
    weights_template = "{} has {} kg, {} has {} kg, {} has {} kg, {} has {} kg."
    items = [
        shopping_template.format("Tom", 3, 4, "Mary", 5, "kg", 2),
        weights_template.format("Tom", 1, "Mary", 2, "Ada", 3, "Boris", 4),
        "Add 2 3 5 7 11 13 17 19 23 29 31 37 41 43",
    ]
    no_match = (None, None, None)
    cases = {
        shopping_template.format("Wei", 7, 9, "Noor", 6, "kg", 1): (0, 1, True),
        f"{generate_text(1, 20)} {shopping_template.format('Wei', 7, 9, 'Noor', 6, 'kg', 1)} {generate_text(2, 20)}": (
            0,
            1,
            True,
        ),
        shopping_template.format("", 7, 9, "Noor", 6, "kg", 1).removesuffix(" pay?"): (
            0,
            17 / 19,
            True,
        ),
        weights_template.format("Wei", 9, "Noor", 8, "Imani", 7, "Raj", 6): (
            1,
            1,
            True,
        ),
        shopping_template.format("Wei", 7, 9, "Wei", 6, "kg", 1): no_match,
        shopping_template.format("Wei", 7, 9, "Noor", 6, "litres", 1): no_match,
        f"{generate_text(3, 20)} Noor buys 6 kg at $1. What do they pay?": no_match,
        "Add 2 3 5 7 11 13 17 50 51 52 53 54 55 56": no_match,
    }
    result_df = find_contamination(
        documents(spark, enumerate(cases)),
        frame(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    assert (
        dict(
            zip(
                cases,
                result_df.orderBy("doc_id")
                .select("item_id", "coverage", "reparameterised")
                .collect(),
            )
        )
        == cases
    )


def test_sample_documents_match_substring_search(spark, sample_tables):
    items = [
        " ".join(text.split())
        for (text,) in read_table_rows(sample_tables, "benchmark", "text")
    ]
    rows = read_table_rows(sample_tables, "documents", "doc_id", "text")
    texts = {doc_id: " ".join(text.split()) for doc_id, text in rows}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, sample_tables)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    fragment_rows = [(8, ORIGINAL_QUESTION[:45]), (9, ORIGINAL_QUESTION[45:90])]
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (5, QUESTION_VARIANT),
        (5, QUESTION_VARIANT),
        (10, f"{generate_text('long', 50_000)} {ORIGINAL_QUESTION}"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + fragment_rows + contaminated_rows)
    benchmark = frame(spark, BENCHMARK_SCHEMA, [(None, ORIGINAL_QUESTION)])
    assert in_order(drop_contaminated(docs, benchmark)) == in_order(
        documents(spark, EDGE_CASE_ROWS + fragment_rows)
    )
    assert in_order(drop_contaminated(docs, benchmark.limit(0))) == in_order(docs)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
