"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import assert_matches_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_components,
)
from ticketmill.llm import queries, queries_sql
from ticketmill.llm.jaccard import drop_near_duplicates, cluster_by_jaccard


def brute_force_jaccard_clusters(texts_by_id, width, threshold_pct):
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = (text or "").encode().lower().split()
        starts = range(max(bool(words), len(words) - width + 1))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = reference_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_dense_clusters_chains_boilerplate_and_edge_cases_match_brute_force(
    spark, as_if_large, width, percent
):
    rng = random.Random(width)
    base_text = generate_text(rng, 90)
    boilerplate = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    numbers = list(map(str, range(300)))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(120)],
        *[f"{base_text} {number}" for number in range(50)],
        *[
            f"{generate_text(rng, rng.randint(1, 40))}\n{boilerplate}"
            for _ in range(60)
        ],
        *[" ".join(numbers[start : start + 100]) for start in range(0, 200, 6)],
        *[
            long_text,
            apply_random_edits(rng, long_text, 400),
            long_text[: len(long_text) // 2],
        ],
        *[
            "Two  WORDS",
            "two\twords",
            "two words two",
            "É",
            "é",
            "a " * 50,
            "a a a a a",
        ],
    ]
    rng.shuffle(texts)
    texts_by_id = dict(zip(range(-20, 10**12, 10**9), texts))
    clusters_df = cluster_by_jaccard(
        documents(spark, texts_by_id.items()), width, percent / 100, tile_sets=16
    )
    assert sorted(clusters_df.collect()) == brute_force_jaccard_clusters(
        texts_by_id, width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{number}" for number in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))]
    assert sorted(
        cluster_by_jaccard(documents(spark, rows), 1, 0.85).collect()
    ) == brute_force_jaccard_clusters(dict(rows), 1, 85)
    assert [row[2] for row in brute_force_jaccard_clusters(dict(rows), 1, 85)] == [
        1,
        1,
        3,
    ]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rows = [
        (3, "same"),
        (2, "same"),
        (2, "same"),
        (None, "no id"),
        (4, "a"),
        (4, "b"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (2, "same"),
        (4, "b"),
        (5, ""),
        (6, ""),
    ]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).isEmpty()


def test_sample_data_matches_reference_sql(spark, sample_dir):
    result_df = queries.join_similar_documents(spark, sample_dir)
    assert_matches_sql(
        result_df, queries_sql.JOIN_SIMILAR_DOCUMENTS, sample_dir, ["documents"]
    )
