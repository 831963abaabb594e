"""Tests for Order MinHash against its theoretical collision probability."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit

from motewatch.llm.fingerprints import (
    CHARACTER_DELIMITER,
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
)
from tests.llm.corpora import edited, make_random_text


def estimate_similarities(spark, pairs, sketch=OrderMinHash()) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    signatures_df = pairs_df.select(
        *(sketch.signature(col(column)).alias(column) for column in "ab")
    )
    return [
        row[0]
        for row in signatures_df.select(
            signature_similarity(col("a"), col("b"))
        ).collect()
    ]


def exact_similarity(left: str, right: str) -> float:
    """Return the probability that the union's two min-hash tokens occur in both texts in the same order."""

    def index_occurrences(text: str) -> dict:
        counts, positions = Counter(), {}
        for pos, word in enumerate(text.split()):
            positions[word, counts[word]] = pos
            counts[word] += 1
        return positions

    a = index_occurrences(left)
    b = index_occurrences(right)
    concordant_pairs = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    union_size = len(a.keys() | b.keys())
    return concordant_pairs / (union_size * (union_size - 1) / 2)


TEXT_MUTATIONS = {
    "edited": lambda words: edited(" ".join(words), 0, 30).split(),
    "halves_swapped": lambda words: words[100:] + words[:100],
    "reversed": lambda words: words[::-1],
    "doubled": lambda words: words * 2,
}


@pytest.mark.parametrize("change", TEXT_MUTATIONS)
def test_estimated_similarity_matches_collision_probability(spark, change):
    texts = [make_random_text(seed, 200) for seed in range(40)]
    pairs = [(text, " ".join(TEXT_MUTATIONS[change](text.split()))) for text in texts]
    expected = sum(exact_similarity(*pair) for pair in pairs) / len(pairs)
    actual = sum(estimate_similarities(spark, pairs, OrderMinHash(k=1))) / len(pairs)
    assert actual == pytest.approx(expected, abs=0.04)


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(k=6, units=CHARACTER_DELIMITER)]
)
def test_similarity_decreases_with_edit_count(spark, sketch):
    text = make_random_text(1, 1_000)
    similarities = estimate_similarities(
        spark, [(text, edited(text, 0, n)) for n in (0, 30, 200, 1_000)], sketch
    )
    assert (
        1 == similarities[0] > similarities[1] > similarities[2] > similarities[3] == 0
    )


ALPHABETS = {
    "chinese": [chr(0x4E00 + offset) for offset in range(2_000)],
    "emoji": [chr(0x1F600 + offset) for offset in range(64)],
    "base64": string.ascii_letters + string.digits + "+/",
    "hex": "0123456789abcdef",
}


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_long_text_without_spaces_is_similar_only_to_edited_copies(spark, alphabet):
    # Synthetic test data generated from random characters.
    text, other = (
        "".join(random.Random(n).choices(ALPHABETS[alphabet], k=5_000)) for n in (0, 1)
    )
    near_duplicates = [
        f"{text[:2_500]}#{text[2_501:]}",
        f"#{text}",
        f"title {text[:-1]}",
    ]
    candidates = [*near_duplicates, text[:3_500] + other[3_500:], other]
    *near_scores, partial_score, unrelated_score = estimate_similarities(
        spark, [(text, c) for c in candidates]
    )
    assert min(near_scores) > 0.9 > partial_score > 0.1 and unrelated_score == 0


def test_short_and_repetitive_texts(spark):
    pairs = [
        (None, ""),
        ("one", "one"),
        ("one", "two"),
        ("", "one"),
        ("a " * 50, "a " * 5_000),
    ]
    assert estimate_similarities(spark, pairs) == [1, 1, 0, 0, 0]


def test_signature_to_hex_uses_fixed_width(spark):
    hex_signature = (
        spark.range(1).select(signature_to_hex(array(lit(-1), lit(10)))).first()[0]
    )
    assert hex_signature == "ffffffff0000000a"
