"""Restore obfuscated words using noisy-channel decoding.

Each character has a few weighted arcs: keep it, replace it with a similar-looking letter
(``h3ll0``), or delete it if it is a repeat (``heeello``), letter spacing (``h e l l o``) or a word
split (``hel lo``). The Viterbi algorithm finds the path through this lattice that minimises the arc
costs plus the cost under a character language model trained on the corpus. Costs are negative
log-probabilities scaled by 100.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motewatch.llm.blocks import (
    Spans,
    TextBlock,
    block_slices,
    counts_to_bounds,
    map_text_blocks,
    concat_ranges,
)
from motewatch.llm.documents import valid_utf8_text, with_struct_fields

# Substitutes for each letter: digits, symbols, Cyrillic letters, and an asterisk for any vowel.
HOMOGLYPHS = {
    "a": "4@а*",
    "b": "86",
    "c": "(с",
    "e": "3€е*",
    "g": "69",
    "i": "1!|і*",
    "l": "1!|",
    "o": "0о*",
    "p": "р",
    "s": "5$ѕ",
    "t": "7+",
    "u": "*",
    "x": "х",
    "y": "у",
    "z": "2",
}
SEPARATOR_CHARS = " .,-_*/~"
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060"

_HOMOGLYPH_COST = 150
_DIGIT_IN_WORD_COST = 200
_REPEATED_CHAR_COST = 30
_SPACED_OUT_COST = 50
_TYPO_COST = 600
_SPLIT_COST = 1000
NO_ARC = -1

_MAX_SPACING = 3
# Longer runs without a word boundary are split into consecutive lattices.
_MAX_LATTICE_LENGTH = 128

# Model vocabulary: the word boundary (GAP), a to z, and one symbol for all other letters.
GAP, _OTHER_LETTER, SYMBOLS = 0, 27, 28
EPSILON_SYMBOL = SYMBOLS
_NGRAM_ORDER = 4
_NUM_CONTEXTS = SYMBOLS ** (_NGRAM_ORDER - 1)
_CHAR_TABLE_SIZE = 0x3042


@dataclass(frozen=True)
class CharacterModel:
    """Flat table of each symbol's cost given the previous three symbols in the same word."""

    costs: np.ndarray


class Alphabet:
    """Character lookup tables. Out-of-range code points share the last two: letter, non-letter."""

    def __init__(self) -> None:
        characters = [*map(chr, range(_CHAR_TABLE_SIZE)), "\0"]
        self.symbol = np.array([_char_to_symbol(char) for char in characters], np.uint8)
        self.is_digit = np.array([char.isdigit() for char in characters])
        self.is_spacer = np.array([char in SEPARATOR_CHARS for char in characters])
        self.is_invisible = np.array([char in INVISIBLE_CHARS for char in characters])
        letters_by_homoglyph = {
            ord(char): [
                _char_to_symbol(letter)
                for letter, homoglyphs in HOMOGLYPHS.items()
                if char in homoglyphs
            ]
            for char in "".join(HOMOGLYPHS.values())
        }
        self.lookalikes = np.zeros(
            (len(characters), max(map(len, letters_by_homoglyph.values()))), np.uint8
        )
        for code_point, letters in letters_by_homoglyph.items():
            self.lookalikes[code_point, : len(letters)] = letters
        self.is_lookalike = self.lookalikes[:, 0] > 0
        self.is_glyph = (self.symbol != GAP) | self.is_lookalike

    @staticmethod
    def entries(code_points: np.ndarray) -> np.ndarray:
        """Map code points to lookup table indices.

        Out-of-range code points in the Basic Multilingual Plane are mostly letters and use the
        letter entry. Those in higher planes are mostly emoji and use the non-letter entry.
        """
        return (
            np.minimum(code_points, _CHAR_TABLE_SIZE - 1) + (code_points > 0xFFFF)
        ).astype(np.intp)


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model on all texts, with interpolated Witten-Bell smoothing.

    Each task and the resulting model hold a dense array of all 28 ** 4 possible 4-grams. An empty
    corpus gives a uniform distribution.
    """
    alphabet = Alphabet()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in batches:
            for row_slice in block_slices(batch["text"]):
                code_points, bounds = _to_code_points(
                    TextBlock.of(batch["text"][row_slice])
                )
                symbols = np.insert(
                    alphabet.symbol[alphabet.entries(code_points)], bounds[1:], GAP
                )
                np.add.at(counts, _encode_ngrams(symbols), 1)
        # Skip n-gram 0 (consecutive word boundaries), which has zero cost.
        observed_ngrams = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            {"gram": observed_ngrams, "count": counts[observed_ngrams]}
        )

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    ngrams, totals = (
        partial_counts.groupBy("gram").agg(F.sum("count")).toArrow().columns
    )
    counts = np.zeros(SYMBOLS**_NGRAM_ORDER)
    counts[ngrams.to_numpy()] = totals.to_numpy()

    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        n_continuations = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + n_continuations * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_continuations
        )
    costs = np.rint(-100 * np.log(probs.ravel())).astype(np.int16)
    costs[0] = 0
    return CharacterModel(costs)


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``, the most likely deobfuscated form of each text, or empty for a null text.

    Numbers are preserved. Spaces are preserved unless they separate single characters or the model
    scores the two sides as much more likely to be one word.
    """
    alphabet = Alphabet()

    def restore_texts(block: TextBlock) -> list[pa.Array]:
        return [deobfuscate_block(block, model, alphabet).texts()]

    return with_struct_fields(
        docs, map_text_blocks(restore_texts, "restored string", valid_utf8_text())
    )


def deobfuscate_block(
    block: TextBlock, model: CharacterModel, alphabet: Alphabet
) -> TextBlock:
    """Decode a block with one lattice per ambiguous word, as context resets at word boundaries."""
    code_points, bounds = _to_code_points(block)
    table_idx = alphabet.entries(code_points)
    symbols = alphabet.symbol[table_idx]
    deletion_costs = _compute_deletion_costs(code_points, table_idx, bounds, alphabet)
    spaces = np.flatnonzero((code_points == ord(" ")) & (deletion_costs == NO_ARC))
    deletion_costs[
        spaces[_compute_merge_gains(spaces, symbols, bounds, model) > _SPLIT_COST]
    ] = _SPLIT_COST

    words = Spans.of_runs(
        alphabet.is_glyph[table_idx] | (deletion_costs != NO_ARC), bounds
    )
    has_alternatives = _any_within(
        alphabet.is_lookalike[table_idx] | (deletion_costs != NO_ARC), words
    )
    is_ambiguous = has_alternatives & _any_within(symbols != GAP, words)
    starts = words.starts[is_ambiguous]
    ends = words.ends[is_ambiguous]
    n_lattices = -((starts - ends) // _MAX_LATTICE_LENGTH)
    starts = concat_ranges(starts, n_lattices, step=_MAX_LATTICE_LENGTH)
    lengths = np.minimum(np.repeat(ends, n_lattices) - starts, _MAX_LATTICE_LENGTH)

    # At each position, arc 0 keeps the character, arc 1 deletes it, and the rest replace homoglyphs.
    positions = concat_ranges(starts, lengths)
    epsilons = np.full(len(positions), EPSILON_SYMBOL, np.uint8)
    emissions = np.column_stack(
        [symbols[positions], epsilons, alphabet.lookalikes[table_idx[positions]]]
    )
    costs = np.where(emissions > 0, np.int16(_HOMOGLYPH_COST), np.int16(NO_ARC))
    costs[:, 0] = alphabet.is_digit[table_idx[positions]] * _DIGIT_IN_WORD_COST
    costs[:, 1] = deletion_costs[positions]
    best_arcs = viterbi(emissions, costs, counts_to_bounds(lengths), model)

    code_points = code_points.copy()
    replaced = np.flatnonzero(best_arcs > 1)
    deleted = positions[best_arcs == 1]
    code_points[positions[replaced]] = emissions[replaced, best_arcs[replaced]] + (
        ord("a") - 1
    )
    return _from_code_points(
        np.delete(code_points, deleted), bounds - np.searchsorted(deleted, bounds)
    )


def viterbi(
    emissions: np.ndarray, costs: np.ndarray, bounds: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the arc index at each position on the minimum-cost path through each lattice.

    All lattices are decoded as one batch, keeping only the lowest-cost path for each context. Every
    path starts after a word boundary and includes the cost of a final word boundary.
    """
    lattice = np.arange(len(bounds) - 1)
    context, path_cost = np.zeros((2, len(lattice)), np.int64)
    arc_positions, arcs = np.nonzero(costs != NO_ARC)
    arc_bounds = counts_to_bounds(np.bincount(arc_positions, minlength=len(costs)))
    arc_symbols = emissions[arc_positions, arcs]
    arc_costs = costs[arc_positions, arcs]

    backpointers, active = [], lattice
    while len(active):
        positions = bounds[lattice[active]] + len(backpointers)
        n_arcs = arc_bounds[positions + 1] - arc_bounds[positions]
        parent = np.repeat(active, n_arcs)
        arc_idx = concat_ranges(arc_bounds[positions], n_arcs)
        lattice = lattice[parent]
        context = context[parent]
        symbol = arc_symbols[arc_idx]
        is_epsilon = symbol == EPSILON_SYMBOL
        ngram = np.where(is_epsilon, 0, context * SYMBOLS + symbol)
        path_cost = path_cost[parent] + arc_costs[arc_idx] + model.costs[ngram]
        context = np.where(is_epsilon, context, ngram % _NUM_CONTEXTS * (symbol != GAP))

        is_final = arc_positions[arc_idx] + 1 == bounds[lattice + 1]
        path_cost += model.costs[context * SYMBOLS * is_final]
        state = lattice * _NUM_CONTEXTS + context * ~is_final
        order = np.argsort(state << 22 | path_cost, kind="stable")
        best = order[np.diff(state[order], prepend=-1) != 0]
        lattice = lattice[best]
        context = context[best]
        path_cost = path_cost[best]
        backpointers.append(
            (parent[best], arc_idx[best], np.flatnonzero(is_final[best]))
        )
        active = np.flatnonzero(~is_final[best])

    best_arcs = np.zeros(len(costs), np.int64)
    path = active
    for parent, arc_idx, finished in reversed(backpointers):
        path = np.concatenate([path, finished])
        best_arcs[arc_positions[arc_idx[path]]] = arcs[arc_idx[path]]
        path = parent[path]
    return best_arcs


def _compute_deletion_costs(
    code_points: np.ndarray,
    table_idx: np.ndarray,
    bounds: np.ndarray,
    alphabet: Alphabet,
) -> np.ndarray:
    """Return the cost of deleting each character, or ``NO_ARC`` where deletion is not allowed."""
    costs = np.full(len(code_points), NO_ARC, np.int16)
    is_glyph = alphabet.is_glyph[table_idx]
    is_separator = alphabet.is_spacer[table_idx]

    tokens = Spans.of_runs(is_glyph & ~is_separator, bounds)
    gap_starts = tokens.ends[:-1]
    gap_widths = tokens.starts[1:] - tokens.ends[:-1]
    is_first_token = np.zeros(len(tokens.starts) + 1, bool)
    is_first_token[tokens.bounds] = True
    is_interior = ~is_first_token[1:-1]
    is_single_char = tokens.ends - tokens.starts == 1
    typo_positions = gap_starts[
        is_interior & (gap_widths == 1) & (code_points[gap_starts] != ord(" "))
    ]
    costs[typo_positions[is_separator[typo_positions]]] = _TYPO_COST
    is_letter_spacing = (
        is_interior
        & is_single_char[:-1]
        & is_single_char[1:]
        & (gap_widths <= _MAX_SPACING)
    )
    spacing_positions = concat_ranges(
        gap_starts[is_letter_spacing], gap_widths[is_letter_spacing]
    )
    costs[spacing_positions[is_separator[spacing_positions]]] = _SPACED_OUT_COST

    case_folded = code_points | 0x20
    is_repeat = np.zeros(len(code_points) + 1, bool)
    is_repeat[1:-1] = (
        is_glyph[1:] & is_glyph[:-1] & (case_folded[1:] == case_folded[:-1])
    )
    is_repeat[bounds] = False
    repeat_positions = np.flatnonzero(is_repeat)
    costs[repeat_positions] = np.where(
        is_repeat[repeat_positions - 1] | is_repeat[repeat_positions + 1],
        _REPEATED_CHAR_COST,
        _TYPO_COST,
    )
    costs[alphabet.is_invisible[table_idx]] = 0
    return costs


def _compute_merge_gains(
    space_positions: np.ndarray,
    symbols: np.ndarray,
    bounds: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the model cost saved by deleting each space, or 0 if it is not between two letters.

    Only symbols whose context includes the space change cost. A few lookups thus prune nearly all
    spaces, which keeps lattices about one word long.
    """

    def advance_context(context: np.ndarray, next_symbol: np.ndarray) -> np.ndarray:
        return (context * SYMBOLS + next_symbol) % _NUM_CONTEXTS * (next_symbol != GAP)

    context_size = _NGRAM_ORDER - 1
    padded = np.insert(symbols, np.repeat(bounds, context_size), GAP)
    padded_positions = space_positions + context_size * np.searchsorted(
        bounds, space_positions, "right"
    )
    merged_context, split_context = np.zeros((2, len(padded_positions)), np.int32)
    for lag in range(context_size, 0, -1):
        merged_context = advance_context(merged_context, padded[padded_positions - lag])
    gains = model.costs[merged_context * SYMBOLS].astype(np.int32)
    for lead in range(1, context_size + 1):
        next_symbol = padded[padded_positions + lead]
        gains += model.costs[split_context * SYMBOLS + next_symbol]
        gains -= model.costs[merged_context * SYMBOLS + next_symbol]
        merged_context = advance_context(merged_context, next_symbol)
        split_context = advance_context(split_context, next_symbol)
    return gains * (
        (padded[padded_positions - 1] != GAP) & (padded[padded_positions + 1] != GAP)
    )


def _any_within(mask: np.ndarray, spans: Spans) -> np.ndarray:
    prefix_sums = counts_to_bounds(mask)
    return prefix_sums[spans.ends] > prefix_sums[spans.starts]


def _char_to_symbol(character: str) -> int:
    if not character.isalpha():
        return GAP
    base = unicodedata.normalize("NFKD", character.lower())[0]
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else _OTHER_LETTER


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its preceding context in the same word as an integer n-gram id."""
    symbols = symbols.astype(np.int32)
    weight = (symbols[:-1] != GAP) * np.int32(SYMBOLS)
    ngrams = symbols.copy()
    for _ in range(_NGRAM_ORDER - 1):
        ngrams[1:] = symbols[1:] + ngrams[:-1] * weight
    return ngrams


def _to_code_points(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        block.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    continuation_offsets = np.flatnonzero(~block.starts_character())
    return code_points, block.bounds - np.searchsorted(
        continuation_offsets, block.bounds
    )


def _from_code_points(code_points: np.ndarray, bounds: np.ndarray) -> TextBlock:
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    multibyte_idx = np.flatnonzero(code_points > 0x7F)
    extra_bytes = counts_to_bounds(
        1 + (code_points[multibyte_idx] > 0x7FF) + (code_points[multibyte_idx] > 0xFFFF)
    )
    return TextBlock(data, bounds + extra_bytes[np.searchsorted(multibyte_idx, bounds)])
