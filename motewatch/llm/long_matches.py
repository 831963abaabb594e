"""Exact substring deduplication using run-length Burrows-Wheeler indexes over corpus shards.

A *window* is any ``min_bytes`` consecutive bytes of a text. The corpus is too large for one index,
so it is sharded in a way that co-locates identical windows:

1. A window's *anchor* (minimizer) is the substring whose prefix has the smallest hash. Identical
   windows have identical anchors, so windows whose anchor occurs only once are skipped.
2. The rest are partitioned by ``home``, a key for the text region where their anchor first occurs.
   Adjacent windows usually share a key and are shuffled as one *segment*.
3. Each shard is indexed, and its matching statistics identify the duplicate windows.

Skewed keys are salted, and the segments holding first occurrences are replicated to every split so
that direct copies can be matched. Windows still unresolved there go through a second pass with
whole windows as anchors. Hashes are only used for partitioning: all matches compare actual bytes.
"""

import math
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from motewatch.folders import materialise
from motewatch.llm.blocks import (
    TextBlock,
    bounds_to_group_ids,
    map_text_blocks,
    concat_ranges,
    sliding_minimum,
)
from motewatch.llm.documents import document_key, text_or_empty
from motewatch.llm.repeats import remove_spans, find_duplicate_occurrences
from motewatch.llm.run_index import RunIndex
from motewatch.operators.graphs import label_components_by_min_node
from motewatch.operators.sizing import broadcast_if_small, spread

MIN_MATCH_BYTES = 100
SHARD_BYTES = 256 * 1024

_RANK_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKETS_PER_SHARD = 16
_WINDOW_LENGTHS_PER_SECTION = 8
_REPEATED, _UNDECIDED = 1, 2
_ANCHOR_SCHEMA = "anchored array<struct<start: int, end: int, anchor: long>>"
_MATCH_RESULT_SCHEMA = (
    "doc struct<doc_id: long, variant: long>, start int, end int, bytes binary"
)


def remove_long_matches(
    docs: DataFrame, min_bytes: int = MIN_MATCH_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    That occurrence may be in an earlier document or at a lower offset in the same one, and the two
    may overlap. Adds ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes,
    which are binary because a span may split a character. Null texts are treated as empty, and rows
    with the same ID and text are not deduplicated against each other.
    """
    excerpts = docs.select(
        document_key().alias("doc"),
        lit(0).alias("base"),
        text_or_empty().cast("binary").alias("bytes"),
    )

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _find_shard_repeats(shard, min_bytes)

    duplicate_spans = []
    for anchor_bytes in (math.ceil(min_bytes / 3), min_bytes):
        segments = materialise(
            _stretches(excerpts, min_bytes, anchor_bytes, shard_bytes)
        )
        shards = spread(_assign_shards(segments, shard_bytes), "shard").groupBy("shard")
        match_results = materialise(
            shards.applyInArrow(find_repeats, _MATCH_RESULT_SCHEMA)
        )
        duplicate_spans.append(match_results.where("bytes is null"))
        excerpts = match_results.where("bytes is not null").withColumnRenamed(
            "start", "base"
        )
        if excerpts.isEmpty():
            break
    return remove_spans(docs, reduce(DataFrame.unionByName, duplicate_spans))


def _find_anchor_ranges(
    block: TextBlock, min_bytes: int, anchor_bytes: int
) -> list[pa.Array]:
    """Return each text's ranges of window starts that share an anchor, with the anchor's hash."""
    size = len(block.data)
    ranks = block.octets()[:-1] << 8 * max(8 - anchor_bytes, 0)
    ranks *= _RANK_MULTIPLIER
    ranks.view("<u4")[::2] = np.arange(1, size + 1, dtype=np.uint32)
    min_ranks = sliding_minimum(ranks, min_bytes - anchor_bytes + 1)
    anchor_by_window = np.zeros(size, np.uint32)
    anchor_by_window[: len(min_ranks)] = min_ranks.view("<u4")[::2]
    tail_lengths = np.minimum(np.diff(block.bounds), min_bytes - 1)
    anchor_by_window[concat_ranges(block.bounds[1:] - tail_lengths, tail_lengths)] = 0

    runs = block.runs(anchor_by_window)
    anchor_starts = anchor_by_window[runs.starts].astype(np.int64) - 1
    anchor_hashes = block.hashes(anchor_starts, anchor_starts + anchor_bytes).view(
        np.int64
    )

    # Periodic text repeats its anchor every period. Merge ranges, as a few suffice to detect that.
    same_as_previous = np.zeros(len(anchor_hashes) + 1, bool)
    same_as_previous[1:-1] = (anchor_hashes[1:] == anchor_hashes[:-1]) & (
        runs.starts[1:] == runs.ends[:-1]
    )
    same_as_previous[1:-1] &= (
        np.diff(runs.starts // (_WINDOW_LENGTHS_PER_SECTION * min_bytes // 4)) == 0
    )
    boundaries = np.flatnonzero(~(same_as_previous & np.roll(same_as_previous, 1)))
    merged = block.spans(runs.starts[boundaries[:-1]], runs.ends[boundaries[1:] - 1])
    return [block.span_lists(merged, anchor=anchor_hashes[boundaries[:-1]])]


def _stretches(
    excerpts: DataFrame, min_bytes: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Extract a segment (``doc``, ``start``, ``bytes``) per run of windows sharing a ``home``."""
    find_anchors = partial(
        _find_anchor_ranges, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    anchor_ranges = map_text_blocks(find_anchors, _ANCHOR_SCHEMA, col("bytes"))[
        "anchored"
    ]
    occurrences = (
        materialise(excerpts.select("doc", "base", anchor_ranges.alias("anchored")))
        .select("doc", "base", inline("anchored"))
        .withColumns({name: col("base") + col(name) for name in ("start", "end")})
    )
    region = floor(col("first.start") / (shard_bytes / _BUCKETS_PER_SHARD))
    # Sections limit segment length. Align them to the first occurrence so copies split identically.
    offsets = col("first.start"), col("start") - col("first.start")
    section = array(
        *(
            F.round(offset / (_WINDOW_LENGTHS_PER_SECTION * min_bytes))
            for offset in offsets
        )
    )
    keyed_occurrences = find_duplicate_occurrences(occurrences, "anchor").withColumns(
        {"home": xxhash64("first.doc", region), "section": F.hash(section)}
    )

    group_cols = ["doc", "base", "section", "home", "is_first"]
    window_spec = Window.partitionBy(*group_cols).orderBy("start")
    segment_spans = materialise(
        keyed_occurrences.withColumn(
            "opens", col("start") > lag("end").over(window_spec)
        )
        .withColumn("number", count_if("opens").over(window_spec))
        .groupBy(*group_cols, "number")
        .agg(F.min("start").alias("start"), (F.max("end") + min_bytes - 1).alias("end"))
        .groupBy("doc", "base")
        .agg(collect_list(struct("home", "is_first", "start", "end")).alias("wanted"))
    )

    def with_bytes(span: Column) -> Column:
        span_bytes = col("bytes").substr(
            span["start"] - col("base") + 1, span["end"] - span["start"]
        )
        return span.withField("bytes", span_bytes)

    joined = excerpts.select("doc", "base", "bytes").join(
        segment_spans, ["doc", "base"]
    )
    return joined.select("doc", inline(transform("wanted", with_bytes))).distinct()


def _assign_shards(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Combine small ``home`` groups into shards and salt oversized ones across several.

    In salted groups, first occurrences are replicated and other segments are flagged ``open``.
    """
    group_sizes = segments.groupBy("home").agg(
        F.sum(col("end") - col("start")).alias("load")
    )
    group_sizes = materialise(
        group_sizes.withColumn("parts", ceil(col("load") / shard_bytes))
    )
    small_group_bytes = (
        group_sizes.where("parts = 1").agg(F.sum("load")).first()[0] or 0
    )
    num_shared_shards = small_group_bytes // shard_bytes + 1

    is_split = col("parts") > 1
    row_salt = array(pmod(xxhash64("doc", "start"), col("parts")))
    salts = when(col("is_first"), sequence(lit(0), col("parts") - 1)).otherwise(
        row_salt
    )
    shard_key = when(is_split, struct("home", "part")).otherwise(
        struct(
            pmod("home", lit(num_shared_shards)).alias("home"),
            lit(-1).cast("long").alias("part"),
        )
    )
    recheck_if_unmatched = is_split & ~col("is_first")
    return (
        segments.join(broadcast_if_small(group_sizes), "home")
        .withColumn("part", explode(salts))
        .select(
            shard_key.alias("shard"),
            "doc",
            "start",
            "bytes",
            recheck_if_unmatched.alias("open"),
        )
    )


def _find_shard_repeats(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return a shard's duplicate spans (null ``bytes``) and unmatched ``open`` spans (with bytes)."""
    positions = shard.select(["doc", "start"]).flatten()
    sort_keys = [
        (field, "ascending") for field in map(pc.field, range(positions.num_columns))
    ]
    shard = shard.take(pc.sort_indices(positions, sort_keys, null_placement="at_start"))
    block = TextBlock.of(shard["bytes"].combine_chunks())

    # Index only two copies of a segment. Later ones add nothing and reuse the second copy's result.
    content_ids = pd.Series(block.texts().dictionary_encode().indices)
    is_indexed = (content_ids.groupby(content_ids).cumcount() < 2).to_numpy()
    indexed_block = TextBlock.of(block.texts().filter(is_indexed))
    representatives = (
        pd.Series(np.cumsum(is_indexed) * is_indexed)
        .groupby(content_ids)
        .cummax()
        .to_numpy()
        - 1
    )
    indexed_offsets = concat_ranges(
        indexed_block.bounds[representatives], np.diff(block.bounds)
    )

    status = np.zeros(len(block.data), np.uint8)
    open_window_counts = (np.diff(block.bounds) - min_bytes + 1) * shard[
        "open"
    ].to_numpy()
    status[concat_ranges(block.bounds[:-1], open_window_counts)] = _UNDECIDED
    status[_duplicate_window_mask(indexed_block, min_bytes)[indexed_offsets]] = (
        _REPEATED
    )

    runs = block.runs(status)
    segment_ids = bounds_to_group_ids(runs.bounds)
    ends = runs.ends + min_bytes - 1
    offset_shift = shard["start"].to_numpy()[segment_ids] - block.bounds[segment_ids]
    is_undecided = status[runs.starts] == _UNDECIDED
    texts = block.excerpts(
        runs.starts, np.where(is_undecided, ends, runs.starts)
    ).texts()
    return pa.table(
        {
            "doc": shard["doc"].take(segment_ids),
            "start": (runs.starts + offset_shift).astype(np.int32),
            "end": (ends + offset_shift).astype(np.int32),
            "bytes": pc.if_else(is_undecided, texts, None),
        }
    )


def _duplicate_window_mask(block: TextBlock, min_bytes: int) -> np.ndarray:
    """Return a mask of the windows that also occur earlier in the block.

    Long matches link identical windows into connected components. All but the first position in
    each component are marked as duplicates.
    """
    index = RunIndex(block)
    match_positions = np.full(len(block.data) + len(block), -1)
    for position, match, length in index.matching_statistics():
        match_positions[position] = np.where(length >= min_bytes, match, -1)
    matched = np.flatnonzero(match_positions >= 0)
    first_positions = label_components_by_min_node(
        len(match_positions), matched, match_positions[matched]
    )
    return np.delete(
        first_positions < np.arange(len(match_positions)), index.terminators
    )
