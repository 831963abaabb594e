"""Shared helpers for substring deduplication: finding first occurrences and removing spans."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from motewatch.folders import materialise
from motewatch.llm.blocks import TextBlock, ranges_to_mask, map_text_blocks
from motewatch.llm.documents import text_or_empty, join_findings

_SPAN_REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"


def find_duplicate_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate ``key``, adding the key's ``first`` position and ``is_first``.

    A position is a ``doc`` key and a ``start`` offset. Most keys are unique, so a cheap count
    filters them out before positions are compared. Both aggregations combine on the map side, and
    adaptive query execution splits the joins on a skewed key.
    """
    duplicate_keys = materialise(
        occurrences.groupBy(key).count().filter("count > 1").select(key)
    )
    occurrences = materialise(occurrences.join(duplicate_keys, key, "left_semi"))
    position = struct("doc", "start")
    first_positions = materialise(
        occurrences.groupBy(key).agg(F.min(position).alias("first"))
    )
    return occurrences.join(first_positions, key).withColumn(
        "is_first", position == col("first")
    )


def remove_spans(docs: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Merge the ``start:end`` spans of each ``doc`` and remove those of at least ``min_bytes``.

    Adds ``n_bytes``, ``n_removed``, the merged ``spans`` that were removed, and the ``kept`` bytes.
    """

    def remove_from_block(block: TextBlock, doc_spans: pa.Array) -> tuple:
        runs = block.runs(
            ranges_to_mask(len(block.data), *block.listed_spans(doc_spans))
        )
        is_long = runs.ends - runs.starts >= min_bytes
        removed = block.spans(runs.starts[is_long], runs.ends[is_long])
        remaining = block.without(
            ranges_to_mask(len(block.data), removed.starts, removed.ends)
        )
        n_bytes = np.diff(block.bounds)
        return (
            n_bytes,
            n_bytes - np.diff(remaining.bounds),
            block.span_lists(removed),
            remaining.texts(),
        )

    spans_by_doc = materialise(
        spans.groupBy("doc").agg(collect_set(struct("start", "end")).alias("marks"))
    )
    return join_findings(
        docs,
        spans_by_doc,
        lambda findings: map_text_blocks(
            remove_from_block, _SPAN_REMOVAL_SCHEMA, text_or_empty(), findings["marks"]
        ),
    )
