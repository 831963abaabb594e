"""Token counts by section or field, from a single encoding of the whole document.

Encoding sections separately would give different tokens from those a model sees. Instead, token
character spans are interval-joined to the sections, and a rule allocates boundary-crossing tokens:

- ``first`` and ``last``: to the section containing the token's first or last character.
- ``most``: to the section with the largest overlap, with ties going to the earliest.
- ``share``: to each section in proportion to its character overlap.

Under every rule the section counts sum to the document total. BOS and EOS ids are not counted.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    split,
    transform,
)

from motewatch.llm.blocks import (
    TextBlock,
    counts_to_bounds,
    to_list_array,
    bounds_to_group_ids,
    map_text_blocks,
    concat_ranges,
)
from motewatch.llm.documents import valid_utf8_text, with_struct_fields
from motewatch.llm.pieces import PieceModel

ALLOCATION_RULES = ("first", "last", "most", "share")

# Zero-width regular expressions that match between two sections.
LINE_BOUNDARY = r"(?<=\n)(?!\z)"
SENTENCE_BOUNDARY = r"(?<=\n|[.!?] )(?!\z)"

_TOKEN_COUNTS_SCHEMA = "n_tokens long, sections array<struct<start: int, end: int, tokens: double, n_crossing: int>>"


def count_tokens_by_section(
    docs: DataFrame,
    model: PieceModel,
    boundary: str = LINE_BOUNDARY,
    rule: str = "most",
) -> DataFrame:
    """Add ``n_tokens`` and the ``sections`` delimited by the zero-width regex ``boundary``.

    Each section has ``start`` and ``end`` character offsets, the ``tokens`` allocated by ``rule``,
    and ``n_crossing``, the number of tokens shared with another section. A null or empty text
    yields one empty section with no tokens.
    """
    lengths = transform(
        split(valid_utf8_text(), boundary), lambda section: length(section)
    )
    return with_struct_fields(
        docs, _section_token_counts(valid_utf8_text(), lengths, model, rule)
    )


def count_tokens_by_field(
    df: DataFrame,
    model: PieceModel,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "most",
) -> DataFrame:
    """Add ``n_tokens`` and ``sections`` for the document formed by concatenating ``fields``.

    There is one section per field, in the order given. A separator belongs to the preceding field,
    and null fields are treated as empty.
    """
    values = [make_valid_utf8(coalesce(col(c).cast("string"), lit(""))) for c in fields]
    parts = array(*(concat(value, lit(separator)) for value in values[:-1]), values[-1])
    lengths = transform(parts, lambda part: length(part))
    return with_struct_fields(
        df, _section_token_counts(array_join(parts, ""), lengths, model, rule)
    )


def _section_token_counts(
    text: Column, lengths: Column, model: PieceModel, rule: str
) -> Column:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")

    def count_tokens(
        block: TextBlock, section_lengths: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        byte_to_char = counts_to_bounds(block.starts_character())
        edges = counts_to_bounds(section_lengths.flatten().to_numpy())
        text_bounds = counts_to_bounds(section_lengths.value_lengths().to_numpy())
        if not np.array_equal(edges[text_bounds], byte_to_char[block.bounds]):
            raise ValueError("a boundary between sections must not consume characters")

        _, token_spans = model.encode(block)
        starts = byte_to_char[token_spans.starts]
        # A token with an empty span is assigned to the character that follows it.
        ends = np.maximum(byte_to_char[token_spans.ends], starts + 1)
        token_counts, n_crossing = _allocate_tokens(starts, ends, edges, rule)

        text_offsets = edges[text_bounds[bounds_to_group_ids(text_bounds)]]
        sections = pa.StructArray.from_arrays(
            [
                edges[:-1] - text_offsets,
                edges[1:] - text_offsets,
                token_counts,
                n_crossing,
            ],
            ["start", "end", "tokens", "n_crossing"],
        )
        return np.diff(token_spans.bounds), to_list_array(sections, text_bounds)

    return map_text_blocks(count_tokens, _TOKEN_COUNTS_SCHEMA, text, lengths)


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts of each section between ``edges``."""
    char_to_section = bounds_to_group_ids(edges)
    n_sections = len(edges) - 1
    first = char_to_section[starts]
    last = char_to_section[ends - 1]
    n_contained = np.bincount(first[first == last], minlength=n_sections)

    crossing = np.flatnonzero(first != last)
    n_spanned = last[crossing] - first[crossing] + 1
    token = np.repeat(crossing, n_spanned)
    section = concat_ranges(first[crossing], n_spanned)
    overlap = np.minimum(ends[token], edges[section + 1]) - np.maximum(
        starts[token], edges[section]
    )
    if rule == "share":
        weights = overlap / (ends[token] - starts[token])
    elif rule == "most":
        weights = np.zeros(len(token))
        weights[
            np.lexsort((section, -overlap, token))[counts_to_bounds(n_spanned)[:-1]]
        ] = 1
    else:
        weights = section == (first if rule == "first" else last)[token]
    token_counts = n_contained + np.bincount(section, weights, n_sections)
    return token_counts.astype(float), np.bincount(
        section[overlap > 0], minlength=n_sections
    )
