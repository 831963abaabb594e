"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from motewatch.llm import queries
from motewatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from motewatch.llm.lsh_forest import LshForest
from tests.llm.corpora import (
    collect_by_doc_id,
    edited,
    make_random_text,
    read_stored_texts,
    table,
)


def brute_force_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, tuple]:
    """Return each document's cluster ID and its degree in the similarity graph."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    def compute_jaccard(a: int, b: int) -> float:
        intersection_size = len(shingles[a] & shingles[b])
        return intersection_size / (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        )

    neighbours = {
        a: [b for b in shingles if a != b and compute_jaccard(a, b) >= threshold]
        for a in shingles
    }
    cluster_ids = {}
    for root_id in sorted(shingles):
        frontier = [root_id]
        while frontier:
            if (doc_id := frontier.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                frontier += neighbours[doc_id]
    return {
        doc_id: (cluster_ids[doc_id], len(neighbours[doc_id])) for doc_id in shingles
    }


def collect_clusters(df) -> dict[int, tuple]:
    return {
        doc_id: (row.class_id, row.n_links)
        for doc_id, row in collect_by_doc_id(df).items()
    }


def test_tiling_large_group_preserves_all_similar_pairs(spark):
    base_text = make_random_text(1, 200)
    chain_words = make_random_text(2, 600).split()
    texts = [edited(base_text, seed, seed % 5) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)]
    # Sharing 8 of 10 shingles is exactly at the threshold; 7 of 10 is below it.
    texts += [
        " ".join(make_random_text(3, 14).split()[:count]) for count in (14, 12, 11)
    ]
    texts += [
        base_text.replace("a", "A").replace(" ", "\n"),
        "a b",
        "a  b",
        "b a",
        "",
        " ",
        None,
    ]
    texts += [make_random_text(seed, 50) for seed in range(100, 130)]

    joined_df = jaccard_join(table(spark, texts), block_shingles=12_000)
    assert collect_clusters(joined_df) == brute_force_clusters(dict(enumerate(texts)))


def test_similar_documents_report_matches_brute_force(spark, small_corpus):
    expected = brute_force_clusters(read_stored_texts(spark, small_corpus))
    assert collect_clusters(queries.similar_documents(spark, small_corpus)) == expected


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (make_random_text(seed, 100) for seed in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (9, edited(text_a, 0, 1)),
        (1, text_b),
        (None, text_b),
        (1, text_c),
    ]
    deduplicated = drop_near_duplicates(table(spark, rows)).collect()
    assert sorted(map(tuple, deduplicated), key=str) == sorted(
        [(4, text_a), (None, text_b), (1, text_c)], key=str
    )


@pytest.mark.parametrize(
    "forest", [LshForest(), LshForest(0.5, 0.95), LshForest(0.9, 0.9, trees=8)]
)
def test_lsh_forest_meets_target_recall_at_threshold(forest):
    num_pairs = 2_000
    intersection_size = round(100 * forest.threshold)
    set_size = (100 + intersection_size) // 2
    unions = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 100), np.uint64)
    left, right = (
        forest.labels(sets.ravel(), np.arange(num_pairs + 1) * set_size).reshape(
            num_pairs, -1
        )
        for sets in (unions[:, :set_size], unions[:, -set_size:])
    )
    assert (left == right).any(axis=1).mean() >= forest.recall - 0.002
    assert (
        forest.depth == forest.max_depth
        or forest.recall_at(forest.depth + 1) < forest.recall
    )


def test_prefixes_shorten_only_where_trie_is_sparse(spark):
    sparse, dense = 1 << 12, 2 << 12
    labels = [sparse, sparse + 64, *[dense] * 5, dense + 1, dense + 64, dense + 65]
    rows = [(member, [label]) for member, label in enumerate(labels)]
    labels_df = spark.createDataFrame(rows, "member long, labels array<long>")
    node_sizes = {
        row.member: row.size for row in LshForest().shared_nodes(labels_df).collect()
    }
    assert node_sizes == {0: 2, 1: 2, **dict.fromkeys(range(2, 7), 5), 8: 2, 9: 2}
