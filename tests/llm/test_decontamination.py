"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest

from motewatch.llm import queries
from motewatch.llm.blocks import WORD_BYTES, TextBlock
from motewatch.llm.decontamination import (
    BenchmarkWindows,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    make_random_text,
    read_stored_texts,
    table,
)


def tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[str], bool]:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 13)
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 250])
def test_contamination_matches_brute_force_with_single_or_multiple_scans(
    spark, max_broadcast_bytes
):
    long_text = make_random_text(1, 30)
    items = [
        (10, long_text),
        (9, long_text[40:]),
        (2, "Short, ITEM!"),
        (2, "x " * 20),
        (None, "nameless"),
    ]
    items += [(3, "?!"), (4, None), (5, "École")]
    fragments = [
        long_text,
        long_text[:70],
        long_text[20:150],
        "short-item",
        "short",
        "item",
        "x " * 13,
        "x " * 12,
    ]
    fragments += ["nameless", "école", "ÉCOLE", make_random_text(2, 300)]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *fragments,
        *(" ".join(rng.choices(fragments, k=4)) for _ in range(100)),
    ]

    result_df = find_contamination(
        table(spark, texts),
        benchmark(spark, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    for row in result_df.collect():
        actual = (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        assert actual == brute_force_contamination(row.text, items)


def test_hash_collision_is_not_a_match():
    def build_windows(text: str) -> BenchmarkWindows:
        return BenchmarkWindows.of(pa.table({"item_id": ["1"], "text": [text]}), 13)

    colliding = replace(build_windows("one two"), words=build_windows("one six").words)
    block = TextBlock.of(pa.array(["one two"]))
    assert (
        len(build_windows("one two").occurrences(block, block.tokens(WORD_BYTES))[0])
        == 1
    )
    assert len(colliding.occurrences(block, block.tokens(WORD_BYTES))[0]) == 0


def test_removes_contaminated_documents_or_spans(spark):
    texts = ["é leak, " + "a " * 18, "é leak, " + "a " * 19, None]
    docs = table(spark, texts)
    items = benchmark(spark, [(1, "leak")])
    assert (
        sorted(drop_contaminated(docs, items).collect()) == sorted(docs.collect())[1:]
    )
    cleaned_texts = [
        row.kept for row in sorted(remove_contaminated_spans(docs, items).collect())
    ]
    assert cleaned_texts == ["é , " + "a " * 18, "é , " + "a " * 19, ""]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 3


def test_benchmark_overlap_report_matches_brute_force(spark, small_corpus):
    items = spark.read.parquet(f"{small_corpus}/benchmark.parquet").collect()
    report = collect_by_doc_id(queries.benchmark_overlap(spark, small_corpus))
    for doc_id, text in read_stored_texts(spark, small_corpus).items():
        n_words, n_hit, item_ids, contaminated = brute_force_contamination(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert report[doc_id][1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )
    assert any(row.contaminated for row in report.values())


def test_prompt_shared_by_all_items_matches_once_per_occurrence():
    prompt = make_random_text(0, 13)
    item_ids = [str(n) for n in range(2_000)]
    items = pa.table(
        {"item_id": item_ids, "text": [f"{prompt} {n} {prompt}" for n in item_ids]}
    )
    windows = BenchmarkWindows.of(items, 13)
    block = TextBlock.of(pa.array([f"{prompt} " * 500])).lowered()
    positions, window_ids = windows.occurrences(block, block.tokens(WORD_BYTES))
    assert list(positions) == list(range(0, 13 * 500, 13))
    assert windows.items_met(0 * positions, window_ids)[1].to_pylist() == item_ids
