"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
*window* is an n-gram of ``width`` words from a benchmark item, or the whole item if it is shorter.
Window hashes are broadcast, each document is scanned within its partition, and every hash match is
verified word by word. The corpus is never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zip_with,
)

from motewatch.folders import materialise
from motewatch.llm.blocks import (
    WORD_BYTES,
    Spans,
    TextBlock,
    counts_to_bounds,
    combine_hashes,
    ranges_to_mask,
    distinct,
    to_list_array,
    bounds_to_group_ids,
    map_text_blocks,
    concat_ranges,
)
from motewatch.llm.documents import (
    text_or_empty,
    with_struct_fields,
    wrap_row_as_struct,
)

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_BROADCAST_BYTES = 8 * 1024 * 1024

_PREFILTER_BITS = 22
_LOW_32_MASK = 0xFFFFFFFF
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find document words covered by a window from ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``; ``n_hit``, the matched word count; ``spans``, the matched runs as UTF-8 byte
    ranges; ``item_ids``, the sorted string ids of matched items; and ``contaminated``, true if there
    is a match and at least ``percent`` percent of the words match. Null texts have no words. Items
    with a null id still match but are omitted from ``item_ids``, and duplicate ids appear once.

    A benchmark larger than ``max_broadcast_bytes`` is sharded, with one corpus scan per shard.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        "text is not null"
    )
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    n_shards = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / max_broadcast_bytes
    )

    docs = docs.withColumns(
        {
            "spans": array().cast(_SPANS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    for shard in range(n_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        docs = with_struct_fields(
            materialise(docs) if shard else docs,
            _match_benchmark_items(shard_items.distinct(), width),
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= percent * col("n_words")
    )
    item_ids = array_sort(array_distinct(array_compact("item_ids")))
    return docs.withColumns({"item_ids": item_ids, "contaminated": is_contaminated})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    annotated = find_contamination(wrap_row_as_struct(docs), benchmark, **kwargs)
    return annotated.filter("not contaminated").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Run ``find_contamination`` and add ``kept``: the text without ``spans``, or empty if null."""

    def slice_text(start: Column, end: Column) -> Column:
        return (
            text_or_empty().cast("binary").substr(start + 1, end - start).cast("string")
        )

    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), octet_length(text_or_empty()))
    clean_text = array_join(zip_with(starts, ends, slice_text), "")
    return find_contamination(docs, benchmark, **kwargs).withColumn("kept", clean_text)


@dataclass(frozen=True)
class BenchmarkWindows:
    """Hash index of distinct benchmark windows. The ``sieve`` prefilter rejects most non-matches.

    Window ``i`` occurs in ``items[item_bounds[i]:item_bounds[i + 1]]``. A prompt shared by thousands
    of items is thus matched and verified once per occurrence, regardless of the number of items.
    """

    sieve: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray
    item_ids: pa.Array
    words: pa.DictionaryArray
    distinct_lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "BenchmarkWindows":
        block = TextBlock.of(items["text"].combine_chunks()).lowered()
        tokens = block.tokens(WORD_BYTES)
        words = block.excerpts(tokens.starts, tokens.ends).texts().dictionary_encode()
        n_words = np.diff(tokens.bounds)
        n_windows = np.where(n_words > 0, np.maximum(n_words - width, 0) + 1, 0)
        starts, item_idx = concat_ranges(
            tokens.bounds[:-1], n_windows
        ), bounds_to_group_ids(counts_to_bounds(n_windows))
        lengths = np.minimum(n_words, width)[item_idx]

        word_hashes = block.hashes(tokens.starts, tokens.ends)
        hashes = np.zeros(len(starts), np.uint64)
        distinct_lengths, _ = distinct(lengths)
        for length in distinct_lengths:
            window_idx = np.flatnonzero(lengths == length)
            hashes[window_idx] = combine_hashes(word_hashes, range(length))[
                starts[window_idx]
            ]
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> (64 - _PREFILTER_BITS)] = True

        order = np.argsort(hashes, kind="stable")
        hashes, starts, lengths, item_idx = (
            values[order] for values in (hashes, starts, lengths, item_idx)
        )
        word_ids = words.indices.to_numpy()
        duplicates = (
            np.flatnonzero((np.diff(hashes) == 0) & (np.diff(lengths) == 0)) + 1
        )
        duplicates = duplicates[
            _windows_match(
                word_ids,
                starts[duplicates],
                word_ids,
                starts[duplicates - 1],
                lengths[duplicates],
            )
        ]
        bounds = np.delete(np.arange(len(item_idx) + 1), duplicates)
        # Deduplicate windows that repeat within the same item.
        same_item_duplicates = duplicates[
            item_idx[duplicates] == item_idx[duplicates - 1]
        ]
        return cls(
            prefilter,
            *(values[bounds[:-1]] for values in (hashes, starts, lengths)),
            np.delete(item_idx, same_item_duplicates),
            bounds - np.searchsorted(same_item_duplicates, bounds),
            items["item_id"].combine_chunks(),
            words,
            distinct_lengths,
        )

    def items_met(
        self, text_idx: np.ndarray, window_idx: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Resolve window matches to distinct (text, item) pairs, as text indices and item ids."""
        match_keys, _ = distinct(text_idx << 32 | window_idx)
        starts, ends = (
            self.item_bounds[(match_keys & _LOW_32_MASK) + offset] for offset in (0, 1)
        )
        item_idx = self.items[concat_ranges(starts, ends - starts)]
        pairs, _ = distinct(
            np.repeat(match_keys & ~_LOW_32_MASK, ends - starts) | item_idx
        )
        return pairs >> 32, self.item_ids.take(pairs & _LOW_32_MASK)

    def occurrences(
        self, block: TextBlock, tokens: Spans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting token index and window index of each match in a block."""
        word_hashes = block.hashes(tokens.starts, tokens.ends)
        token_idx_parts = [np.empty(0, np.int64)]
        window_idx_parts = [np.empty(0, np.int64)]
        for length in self.distinct_lengths:
            hashes = combine_hashes(word_hashes, range(length))
            candidates = np.flatnonzero(
                self.sieve[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            first_match = np.searchsorted(self.hashes, hashes[candidates])
            counts = (
                np.searchsorted(self.hashes, hashes[candidates], "right") - first_match
            )
            token_idx_parts.append(np.repeat(candidates, counts))
            window_idx_parts.append(concat_ranges(first_match, counts))
        token_idx = np.concatenate(token_idx_parts)
        window_idx = np.concatenate(window_idx_parts)
        text_end = tokens.bounds[np.searchsorted(tokens.bounds, token_idx, "right")]
        in_bounds = token_idx + self.lengths[window_idx] <= text_end
        return self._verified(
            block, tokens, token_idx[in_bounds], window_idx[in_bounds]
        )

    def _verified(
        self,
        block: TextBlock,
        tokens: Spans,
        token_idx: np.ndarray,
        window_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(token_idx):
            return token_idx, window_idx
        lengths = self.lengths[window_idx]
        expected_ids = self.words.indices.to_numpy()
        candidate_mask = ranges_to_mask(
            len(tokens.starts), token_idx, token_idx + lengths
        )
        candidate_words = block.excerpts(
            tokens.starts[candidate_mask], tokens.ends[candidate_mask]
        ).texts()
        actual_ids = np.full(len(candidate_mask), -1)
        actual_ids[candidate_mask] = (
            pc.index_in(candidate_words, self.words.dictionary).fill_null(-1).to_numpy()
        )
        is_match = _windows_match(
            actual_ids, token_idx, expected_ids, self.starts[window_idx], lengths
        )
        return token_idx[is_match], window_idx[is_match]


def _windows_match(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return a mask of the window pairs that have identical words in ``left`` and ``right``."""
    is_match = np.ones(len(lengths), bool)
    for step in range(lengths.max(initial=0)):
        offset = np.minimum(step, lengths - 1)
        is_match &= left[left_starts + offset] == right[right_starts + offset]
    return is_match


def _match_benchmark_items(items: DataFrame, width: int) -> Column:
    """Match ``items`` against each document, merging with its prior ``spans`` and ``item_ids``."""
    index_arrays = vars(BenchmarkWindows.of(items.toArrow(), width))
    broadcast_index = items.sparkSession.sparkContext.broadcast(index_arrays)

    def scan_block(
        block: TextBlock, prior_spans: pa.Array, prior_ids: pa.Array
    ) -> tuple:
        windows = BenchmarkWindows(**broadcast_index.value)
        block = block.lowered()
        tokens = block.tokens(WORD_BYTES)
        token_idx, window_idx = windows.occurrences(block, tokens)

        prior_ranges = np.searchsorted(tokens.starts, block.listed_spans(prior_spans))
        starts, ends = np.concatenate(
            [prior_ranges, [token_idx, token_idx + windows.lengths[window_idx]]], axis=1
        )
        runs = Spans.of_runs(
            ranges_to_mask(len(tokens.starts), starts, ends), tokens.bounds
        )
        spans = Spans(
            tokens.starts[runs.starts], tokens.ends[runs.ends - 1], runs.bounds
        )
        n_hit = np.diff(counts_to_bounds(runs.ends - runs.starts)[runs.bounds])

        text_idx = np.searchsorted(tokens.bounds, token_idx, "right") - 1
        item_ids = _append_to_lists(prior_ids, *windows.items_met(text_idx, window_idx))
        return np.diff(tokens.bounds), n_hit, block.span_lists(spans), item_ids

    schema_ddl = (
        f"n_words long, n_hit long, spans {_SPANS_SCHEMA}, item_ids array<string>"
    )
    return map_text_blocks(
        scan_block, schema_ddl, text_or_empty(), col("spans"), col("item_ids")
    )


def _append_to_lists(
    lists: pa.Array, row_idx: np.ndarray, values: pa.Array
) -> pa.Array:
    """Return ``lists`` with each ``values[i]`` added to the list at ``row_idx[i]``."""
    row_idx = np.concatenate(
        [
            bounds_to_group_ids(counts_to_bounds(lists.value_lengths().to_numpy())),
            row_idx,
        ]
    )
    values = pa.concat_arrays([lists.flatten(), values.cast(lists.type.value_type)])
    return to_list_array(
        values.take(np.argsort(row_idx)),
        counts_to_bounds(np.bincount(row_idx, minlength=len(lists))),
    )
