"""SentencePiece normalisation that tracks the source offset of every output byte."""

import re
from dataclasses import dataclass

import numpy as np

from motewatch.llm.blocks import (
    TextBlock,
    counts_to_bounds,
    ranges_to_mask,
    bounds_to_group_ids,
    concat_ranges,
)

SPACE_MARK = "▁"
_SPACE = ord(" ")


@dataclass(frozen=True)
class Aligned:
    """Normalised texts, with ``origin`` mapping each byte to its offset in the source block."""

    block: TextBlock
    origin: np.ndarray
    source_ends: np.ndarray

    def without(self, drop_mask: np.ndarray) -> "Aligned":
        return Aligned(
            self.block.without(drop_mask), self.origin[~drop_mask], self.source_ends
        )


class CharacterMap:
    """A model's precompiled rewrite rules: a double-array trie of keys, then their replacements.

    Verbatim symbols are copied unchanged and take precedence over the rules.
    """

    def __init__(self, charsmap: bytes, verbatim_symbols: list[bytes]) -> None:
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_bytes], "<u4")
        self._label = units & 0x800000FF
        self._ends_key = (units & 0x100) != 0
        self._jump = ((units >> 10) << ((units & 0x200) >> 6)).astype(np.int32)
        self._value = (units & 0x7FFFFFFF).astype(np.int32)
        self._replacements = np.frombuffer(charsmap[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)
        self._verbatim = sorted(verbatim_symbols, key=len)

    def apply(self, block: TextBlock) -> Aligned:
        """Apply the rewrite rules using leftmost-longest matching."""
        size = len(block.data)
        char_starts = np.flatnonzero(block.starts_character())
        origin = np.repeat(char_starts, np.diff(char_starts, append=size))
        if not (len(self._label) or self._verbatim):
            return Aligned(block, origin, block.bounds[1:])

        # Output ranges are copied from a buffer holding the text followed by the replacements.
        key_lengths, replacement_starts = self._longest_keys(block, char_starts)
        copy_starts = np.arange(size)
        copy_lengths = np.ones(size, np.int64)
        match_starts = np.flatnonzero(key_lengths)
        copy_starts[match_starts] = size + replacement_starts[match_starts]
        replacement_ends = self._terminators[
            np.searchsorted(self._terminators, replacement_starts[match_starts])
        ]
        copy_lengths[match_starts] = replacement_ends - replacement_starts[match_starts]
        for symbol in self._verbatim:
            offsets = _find_occurrences(block, symbol)
            key_lengths[offsets], copy_starts[offsets], copy_lengths[offsets] = (
                len(symbol),
                offsets,
                len(symbol),
            )

        selected_starts = _select_leftmost_matches(key_lengths)
        copy_lengths[
            ranges_to_mask(
                size,
                selected_starts + 1,
                selected_starts + key_lengths[selected_starts],
            )
        ] = 0
        data = np.concatenate([block.data, self._replacements])[
            concat_ranges(copy_starts, copy_lengths)
        ]
        mapped = TextBlock(data, counts_to_bounds(copy_lengths)[block.bounds])
        return Aligned(mapped, np.repeat(origin, copy_lengths), block.bounds[1:])

    def _longest_keys(
        self, block: TextBlock, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest key length and replacement offset.

        The trie traversal is vectorised over all ``starts``.
        """
        key_lengths, replacement_starts = np.zeros((2, len(block.data)), np.int64)
        if not len(self._label):
            return key_lengths, replacement_starts
        text_end = block.bounds[1:][bounds_to_group_ids(block.bounds)]
        node = np.full(len(starts), self._jump[0])
        depth = 0
        while len(starts):
            byte = block.data[starts + depth]
            node ^= byte
            matched = self._label[node] == byte
            starts = starts[matched]
            node = node[matched]
            depth = depth + 1
            is_key = self._ends_key[node]
            node ^= self._jump[node]
            key_lengths[starts[is_key]] = depth
            replacement_starts[starts[is_key]] = self._value[node[is_key]]
            has_more = starts + depth < text_end[starts]
            starts, node = starts[has_more], node[has_more]
        return key_lengths, replacement_starts


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's character map, followed by its whitespace rules."""

    character_map: CharacterMap
    adds_leading_space: bool
    squeezes_spaces: bool

    def apply(self, block: TextBlock) -> Aligned:
        text = self.character_map.apply(block)
        if self.squeezes_spaces:
            text = _trim_end(_replace_space_marks(_collapse_spaces(text)))
            is_non_empty = np.diff(text.block.bounds) > 0
            source_starts = text.origin[text.block.bounds[:-1][is_non_empty]]
        else:
            text = _replace_space_marks(text)
            is_non_empty = np.diff(block.bounds) > 0
            source_starts = block.bounds[:-1][is_non_empty]
        if not self.adds_leading_space:
            return text
        insert_offsets = text.block.bounds[:-1][is_non_empty]
        prefixed = TextBlock(
            np.insert(text.block.data, insert_offsets, _SPACE),
            text.block.bounds + counts_to_bounds(is_non_empty),
        )
        return Aligned(
            prefixed,
            np.insert(text.origin, insert_offsets, source_starts),
            text.source_ends,
        )


def _find_occurrences(block: TextBlock, substring: bytes) -> np.ndarray:
    pattern = re.escape(substring[:1]) + b"(?=" + re.escape(substring[1:]) + b")"
    offsets = np.array(
        [match.start() for match in re.finditer(pattern, block.data.tobytes())],
        np.int64,
    )
    return offsets[
        offsets + len(substring)
        <= block.bounds[np.searchsorted(block.bounds, offsets, "right")]
    ]


def _select_leftmost_matches(key_lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of non-overlapping matches, selected greedily from left to right."""
    starts = np.flatnonzero(key_lengths)
    ends = starts + key_lengths[starts]
    is_selected = np.ones(len(starts), bool)
    for i in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1:
        if starts[i] < ends[i - 1]:
            is_selected[i], ends[i] = False, ends[i - 1]
    return starts[is_selected]


def _collapse_spaces(text: Aligned) -> Aligned:
    """Strip leading spaces and collapse consecutive spaces into one."""
    is_space = text.block.data == _SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[text.block.bounds] = True
    return text.without(is_space & follows_space[:-1])


def _replace_space_marks(text: Aligned) -> Aligned:
    """Replace ``SPACE_MARK`` with a space, since the model does not distinguish between them."""
    mark_offsets = _find_occurrences(text.block, SPACE_MARK.encode())
    if not len(mark_offsets):
        return text
    data = text.block.data.copy()
    data[mark_offsets] = _SPACE
    replaced = Aligned(
        TextBlock(data, text.block.bounds), text.origin, text.source_ends
    )
    return replaced.without(
        ranges_to_mask(
            len(data), mark_offsets + 1, mark_offsets + len(SPACE_MARK.encode())
        )
    )


def _trim_end(text: Aligned) -> Aligned:
    space_runs = text.block.runs(text.block.data == _SPACE)
    text_ids = bounds_to_group_ids(space_runs.bounds)
    is_trailing = space_runs.ends == text.block.bounds[text_ids + 1]
    source_ends = text.source_ends.copy()
    source_ends[text_ids[is_trailing]] = text.origin[space_runs.starts[is_trailing]]
    trailing_mask = ranges_to_mask(
        len(text.origin), space_runs.starts[is_trailing], space_runs.ends[is_trailing]
    )
    return Aligned(text.block, text.origin, source_ends).without(trailing_mask)
