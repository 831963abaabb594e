"""Tests for both substring deduplicators and RunIndex against brute-force implementations."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from motewatch.llm import queries
from motewatch.llm.blocks import TextBlock
from motewatch.llm.chunk_dedup import (
    chunk_by_content,
    gear_hashes,
    remove_repeated_chunks,
)
from motewatch.llm.long_matches import remove_long_matches
from motewatch.llm.run_index import RunIndex
from tests.llm.corpora import (
    collect_by_doc_id,
    edited,
    make_random_text,
    read_stored_texts,
    table,
)


def compute_repeated_byte_masks(
    texts: list[str | None], width: int
) -> list[np.ndarray]:
    """Return one mask per text, marking bytes in any previously seen ``width``-byte substring."""
    seen, masks = set(), []
    for text in texts:
        data = (text or "").encode()
        masks.append(np.zeros(len(data), bool))
        for start in range(len(data) - width + 1):
            masks[-1][start : start + width] |= data[start : start + width] in seen
            seen.add(data[start : start + width])
    return masks


def without(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return list(zip(edges[::2], edges[1::2], strict=True))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_match_naive_suffix_array(texts):
    suffixes = [
        (text[start:], n)
        for n, text in enumerate(texts)
        for start in range(len(text) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    expected = {
        pos: (
            prev_pos,
            len(os.path.commonprefix([suffixes[pos][0], suffixes[prev_pos][0]])),
        )
        for prev_pos, pos in zip(suffix_array, suffix_array[1:])
        if suffixes[pos][0]
    }
    steps = RunIndex(TextBlock.of(pa.array(texts))).matching_statistics()
    assert {
        pos: (match_pos, length)
        for step in steps
        for pos, match_pos, length in zip(*step)
    } == expected


def test_duplicates_do_not_increase_run_count():
    text = make_random_text(1, 200)
    single_index, duplicated_index = (
        RunIndex(TextBlock.of(pa.array([text] * count))) for count in (1, 50)
    )
    assert duplicated_index.run_count == single_index.run_count


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(100, 1 << 18), (100, 2_000), (7, 500)]
)
def test_long_match_removal_matches_brute_force(spark, width, shard_bytes):
    rng = random.Random(0)
    passage = make_random_text(2, 150)
    variants = [edited(passage, seed, 1) for seed in range(6)]
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab " * 900,
        "é" * 300,
        make_random_text(3, 40) * 3,
    ]
    texts += [
        f"{make_random_text(n, n % 30)} {rng.choice(variants)} {make_random_text(-n, 9)}"
        for n in range(10, 70)
    ]
    texts += [passage[: passage.index(" ", 90)], passage[200:500], passage]

    results = collect_by_doc_id(
        remove_long_matches(table(spark, texts), width, shard_bytes)
    )
    for doc_id, mask in enumerate(compute_repeated_byte_masks(texts, width)):
        assert results[doc_id].spans == mask_to_spans(mask)
        assert results[doc_id].kept == without(texts[doc_id], mask)


def test_long_repeats_report_matches_brute_force(spark, small_corpus):
    texts = read_stored_texts(spark, small_corpus)
    report = collect_by_doc_id(queries.long_repeats(spark, small_corpus))
    for (doc_id, text), mask in zip(
        texts.items(), compute_repeated_byte_masks(texts.values(), 100)
    ):
        digest = hashlib.sha256(without(text, mask)).hexdigest()
        assert report[doc_id][1:] == (
            len(mask),
            mask.sum(),
            len(mask_to_spans(mask)),
            digest,
        )


@pytest.mark.parametrize("remove", [remove_long_matches, remove_repeated_chunks])
def test_null_id_sorts_first_and_identical_rows_count_as_one_document(spark, remove):
    shared_text = make_random_text(1, 80)
    repeated_text = make_random_text(2, 80)
    rows = remove(
        table(
            spark,
            [
                (-5, shared_text),
                (None, shared_text),
                (7, repeated_text),
                (7, repeated_text),
            ],
        )
    ).collect()
    removed_counts = sorted((str(row.doc_id), row.n_removed) for row in rows)
    assert removed_counts == [
        ("-5", len(shared_text.encode())),
        ("7", 0),
        ("7", 0),
        ("None", 0),
    ]


def test_gear_hashes_match_rolling_hash_recurrence():
    data = np.frombuffer(make_random_text(1, 50).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 2) + int(gear_hashes(np.array([byte]))[0])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_partition_text_and_are_stable_under_insertion(spark):
    text = make_random_text(1, 3_000)
    texts = [text, f"{text[:500]}inserted{text[500:]}", "😀" * 500, "", None]
    chunked_df = table(spark, texts).select(
        "text", chunk_by_content(col("text")).alias("chunks")
    )
    digests = []
    for row in chunked_df.collect():
        data = (row.text or "").encode()
        assert (
            "".join(data[chunk.start : chunk.end].decode() for chunk in row.chunks)
            == data.decode()
        )
        assert all(chunk.end - chunk.start <= 163 for chunk in row.chunks)
        digests.append({chunk.digest for chunk in row.chunks})
    assert len(digests[0]) > 400
    assert len(digests[0] - digests[1]) <= 3


def test_chunk_deduplication_matches_sequential_scan(spark, small_corpus):
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet")
    report = collect_by_doc_id(queries.repeated_chunks(spark, small_corpus))
    seen = set()
    for row in sorted(
        docs.withColumn("chunks", chunk_by_content(col("text"))).collect()
    ):
        data = row.text.encode()
        mask = np.zeros(len(data), bool)
        for start, end, _ in row.chunks:
            mask[start:end] = data[start:end] in seen
            seen.add(data[start:end])
        for start, end in mask_to_spans(mask):
            mask[start:end] = end - start >= 64
        assert report[row.doc_id].kept_text.encode() == without(row.text, mask)


def test_detects_repeated_fifty_word_passages_and_preserves_other_text(spark):
    passages = [make_random_text(seed, 50) for seed in range(300)]
    indexed_passages = enumerate(passages * 2)
    texts = [
        f"{make_random_text(1000 + n, 40)} {passage} {make_random_text(2000 + n, 40)}"
        for n, passage in indexed_passages
    ]
    for doc_id, row in collect_by_doc_id(
        remove_repeated_chunks(table(spark, texts))
    ).items():
        assert (row.n_removed > 0) == (doc_id >= len(passages))
        assert row.kept.startswith(row.text[:150]) and row.kept.endswith(
            row.text[-150:]
        )
