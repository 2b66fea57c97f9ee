"""Test the Jaccard similarity join against a brute-force reference, and connected components on known graphs."""

import itertools
import random

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    in_order,
    generate_text,
    run_sql_on_documents,
)
from tests.support import assert_same_rows, frame
from vitalstream.llm import jaccard_join
from vitalstream.llm.components import connected_components
from vitalstream.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from vitalstream.llm.jobs import near_duplicate_classes
from vitalstream.llm.jobs_sql import NEAR_DUPLICATE_CLASSES


def brute_force_clusters(texts: list[str], similarity: SimilarityConfig) -> list[tuple]:
    def get_shingles(words: list[bytes]) -> set:
        width = min(similarity.shingle_words, len(words))
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
            if words
        }

    shingle_sets = [get_shingles(text.encode().lower().split()) for text in texts]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.min_percent * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), cluster_ids, degrees))


def test_sample_documents_match_reference_sql(spark, sample_tables):
    expected = run_sql_on_documents(NEAR_DUPLICATE_CLASSES, sample_tables)
    assert_same_rows(near_duplicate_classes(spark, sample_tables), expected)


@pytest.mark.parametrize(
    ("similarity", "pack_shingles"),
    [
        (SimilarityConfig(), 2**12),
        (SimilarityConfig(4, 85), 1),
        (SimilarityConfig(1, 60), 2**13),
    ],
)
def test_finds_each_similar_pair_exactly_once(
    spark, monkeypatch, similarity, pack_shingles
):
    monkeypatch.setattr(jaccard_join, "PACK_SHINGLES", pack_shingles)
    rng = random.Random(3)
    base_text = generate_text("base", 120)
    vocabulary = [f"w{n}" for n in range(400)]
    near_duplicates = [replace_random_words(base_text, n, n % 5) for n in range(120)]
    sliding_windows = [
        " ".join(vocabulary[start : start + 60]) for start in range(100, 300, 4)
    ]
    prefixes = [" ".join(vocabulary[:length]) for length in range(45)]
    boilerplate = [f"{base_text} {generate_text(n, n)}" for n in range(40)]
    short_texts = [
        " ".join(rng.choices("aAbcdeé", k=rng.randint(1, 7))) for _ in range(120)
    ]
    texts = (
        near_duplicates
        + sliding_windows
        + prefixes
        + boilerplate
        + short_texts
        + ["", "É", "é"]
    )
    rng.shuffle(texts)
    result_df = cluster_near_duplicates(documents(spark, enumerate(texts)), similarity)
    assert in_order(result_df) == in_order(brute_force_clusters(texts, similarity))


def test_keeps_one_row_per_cluster(spark):
    long_near_duplicate = (8, replace_random_words(EDGE_CASE_ROWS[-1][1], 0, 30))
    dropped_rows = [
        (None, generate_text("twice", 60)),
        (5, generate_text("one", 40)),
        EDGE_CASE_ROWS[-1],
    ]
    expected_rows = {*EDGE_CASE_ROWS, long_near_duplicate} - {*dropped_rows}
    result_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, long_near_duplicate, dropped_rows[0]])
    )
    assert in_order(result_df) == in_order(documents(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots = connected_components(frame(spark, "a bigint, b bigint", edges)).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
