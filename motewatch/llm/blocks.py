"""Vectorised helpers for UDFs: text blocks backed by a contiguous byte array, and span hashing."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 256 * 1024

# Lookup tables for ``TextBlock.tokens``. Word bytes are ASCII letters, digits and non-ASCII bytes.
WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NON_WHITESPACE_BYTES = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Sorted ranges within a block. The spans of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_runs(cls, labels: np.ndarray, bounds: np.ndarray) -> "Spans":
        """Return the maximal runs of equal, non-zero ``labels``, split at ``bounds``."""
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = labels[1:] != labels[:-1]
        is_boundary[bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(labels[run_bounds[:-1]] != 0)
        starts = run_bounds[nonzero_runs]
        return cls(
            starts, run_bounds[nonzero_runs + 1], np.searchsorted(starts, bounds)
        )


@dataclass(frozen=True)
class TextBlock:
    """Texts concatenated into one byte array. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view over an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lowered(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased. Byte offsets are preserved."""
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def without(self, drop_mask: np.ndarray) -> "TextBlock":
        """Return a copy without the bytes selected by ``drop_mask``."""
        dropped_before = np.searchsorted(np.flatnonzero(drop_mask), self.bounds)
        return TextBlock(self.data[~drop_mask], self.bounds - dropped_before)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "TextBlock":
        """Extract the given byte ranges into a new block, one text per range."""
        return TextBlock(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_bounds(ends - starts),
        )

    def starts_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    def tokens(self, byte_classes: bytes) -> Spans:
        """Tokenise into runs of same-class bytes using a lookup table. Class 0 is a delimiter."""
        return self.runs(
            np.frombuffer(self.data.tobytes().translate(byte_classes), np.uint8)
        )

    def runs(self, labels: np.ndarray) -> Spans:
        return Spans.of_runs(labels, self.bounds)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted, non-empty ranges by the text that contains them."""
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def span_lists(self, spans: Spans, **extra_fields: np.ndarray) -> pa.Array:
        """Build a struct list per text: text-relative ``start`` and ``end``, plus extra fields."""
        text_offsets = self.bounds[bounds_to_group_ids(spans.bounds)]
        starts = spans.starts - text_offsets
        ends = spans.ends - text_offsets
        fields = {
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            **extra_fields,
        }
        return to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)), spans.bounds
        )

    def listed_spans(self, span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert ``span_lists`` to block-relative starts and ends. Null lists count as empty."""
        text_offsets = np.repeat(
            self.bounds[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = span_lists.flatten().flatten()
        return text_offsets + starts.to_numpy(), text_offsets + ends.to_numpy()

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        limb_counts = (ends - starts + 7) >> 3
        offsets = concat_ranges(starts, limb_counts, step=8)
        remaining = np.repeat(ends, limb_counts) - offsets
        limbs = mix64(
            self.octets()[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        limbs += remaining.view(np.uint64) * _GOLDEN_RATIO_64
        return np.diff(counts_to_bounds(mix64(limbs))[counts_to_bounds(limb_counts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at ``offsets`` from each position, treating those past the end as 0."""
    combined = np.zeros_like(hashes)
    for offset in offsets:
        combined *= _FIRST_MULTIPLIER
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return mix64(combined)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    return np.cumulative_sum(counts, include_initial=True)


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the bounds of contiguous groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` values starting at ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` elements that fits within one group."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and their counts."""
    return np.unique(values, return_counts=True)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices that group texts into blocks of about ``BLOCK_BYTES``. No text is split."""
    block_ids = (
        counts_to_bounds(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)[:-1]
        // BLOCK_BYTES
    )
    block_bounds = [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(texts)]
    return (slice(start, end) for start, end in pairwise(block_bounds))


def map_text_blocks(
    func: Callable[..., Sequence], schema_ddl: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to each text block in an Arrow UDF, returning a ``schema_ddl`` struct column.

    ``func`` takes a ``TextBlock`` and an Arrow array for each of ``extra_cols``, and returns one
    array per field. A task's working memory thus scales with the block size or its longest text.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in block_slices(batch.field(0)):
                texts, *extra_arrays = batch[row_slice].flatten()
                results = zip(
                    func(TextBlock.of(texts), *extra_arrays), arrow_fields, strict=True
                )
                arrays = [
                    _as_arrow(values).cast(field.type) for values, field in results
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and rerun it.
    return arrow_udf(process_batches, schema).asNondeterministic()(
        struct(text, *extra_cols)
    )


def _as_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
