"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends wherever the hash is a strict local
minimum within ``radius`` bytes. Boundaries thus depend only on nearby bytes, so an insertion changes
only the adjacent chunks. Unlike bit-mask chunking, this needs no minimum chunk size, and the
boundaries in two copies of a passage resynchronise immediately.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit

from motewatch.folders import materialise
from motewatch.llm.blocks import (
    Spans,
    TextBlock,
    distinct,
    mix64,
    map_text_blocks,
    concat_ranges,
    sliding_minimum,
)
from motewatch.llm.documents import document_key, text_or_empty
from motewatch.llm.repeats import remove_spans, find_duplicate_occurrences

RADIUS = 20
MIN_SPAN_BYTES = 64

# The 32-bit hash shifts by two bits per byte, so it depends only on the last 16 bytes.
_GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
_GEAR_SHIFT = 2
_GEAR_MEMORY = 16
_MAX_CHUNK_RADII = 8
_MAX_UTF8_CHAR_BYTES = 4


def chunk_by_content(text: Column, radius: int = RADIUS) -> Column:
    """Split a text into chunks with ``start`` and ``end`` in UTF-8 bytes and a 64-bit ``digest``.

    Chunks cover the text without overlap, average ``2 * radius`` bytes and never split a character.
    Periodic text has no strict local minimum and is split every ``8 * radius`` bytes. A null or
    empty text has no chunks.
    """

    def compute_chunks(block: TextBlock) -> list:
        chunks = _chunk_block(block, radius)
        digests = block.hashes(chunks.starts, chunks.ends).view(np.int64)
        return [block.span_lists(chunks, digest=digests)]

    schema_ddl = "chunks array<struct<start: int, end: int, digest: long>>"
    return map_text_blocks(compute_chunks, schema_ddl, coalesce(text, lit("")))[
        "chunks"
    ]


def remove_repeated_chunks(
    docs: DataFrame, radius: int = RADIUS, min_span_bytes: int = MIN_SPAN_BYTES
) -> DataFrame:
    """Deduplicate chunks by digest, within and across documents, keeping the first occurrence.

    To preserve common phrases, only duplicate runs of at least ``min_span_bytes`` are removed. Adds
    ``n_bytes``, ``n_removed``, the removed byte ``spans`` and the ``kept`` text, which is empty for
    a null text. Rows with the same id and text are not deduplicated against each other.
    """
    chunks = chunk_by_content(text_or_empty(), radius)
    chunked = materialise(
        docs.select(document_key().alias("doc"), chunks.alias("chunks"))
    )
    duplicates = find_duplicate_occurrences(
        chunked.select("doc", inline("chunks")), "digest"
    ).filter("not is_first")
    return remove_spans(docs, duplicates, min_span_bytes).withColumn(
        "kept", col("kept").cast("string")
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << shift) + gear[byte]`` per byte, vectorised by window doubling."""
    hashes, window_size = _GEAR[data], 1
    while window_size < _GEAR_MEMORY:
        hashes[window_size:] += hashes[:-window_size] << (_GEAR_SHIFT * window_size)
        window_size *= 2
    return hashes


def _chunk_block(block: TextBlock, radius: int) -> Spans:
    is_char_start = block.starts_character()
    hashes = np.where(is_char_start, gear_hashes(block.data), np.iinfo(np.uint32).max)
    window_min = sliding_minimum(hashes, radius)
    neighbour_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
    cut_points = np.flatnonzero(hashes[radius:-radius] < neighbour_min) + radius

    # Drop cut points near either end of a text, which would depend on adjacent texts in the block.
    text_idx = np.searchsorted(block.bounds, cut_points, "right") - 1
    is_interior = cut_points - radius - _GEAR_MEMORY >= block.bounds[text_idx]
    is_interior &= cut_points + radius < block.bounds[text_idx + 1]
    cut_points, _ = distinct(np.concatenate([cut_points[is_interior], block.bounds]))

    max_chunk_bytes = _MAX_CHUNK_RADII * radius
    forced_cuts = concat_ranges(
        cut_points[:-1] + max_chunk_bytes,
        (np.diff(cut_points) - 1) // max_chunk_bytes,
        step=max_chunk_bytes,
    )
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        forced_cuts -= ~is_char_start[forced_cuts]
    cut_points = np.sort(np.concatenate([cut_points, forced_cuts]))
    return block.spans(cut_points[:-1], cut_points[1:])
