"""SentencePiece encoding and decoding, with piece offsets into the original text.

Normalisation is done here so that the alignment is known. The ``sentencepiece`` package only
segments the normalised text, and the piece offsets are then mapped back through the alignment.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from motewatch.llm.blocks import (
    Spans,
    TextBlock,
    counts_to_bounds,
    to_list_array,
    bounds_to_group_ids,
    map_text_blocks,
)
from motewatch.llm.documents import valid_utf8_text, with_struct_fields
from motewatch.llm.normalisation import SPACE_MARK, CharacterMap, Normaliser

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_WORD_CACHE_BYTES = 3 * 1024 * 1024


class Segmenter:
    """Segments normalised text into pieces, caching the results for recent words.

    Text is only pre-split into words when that cannot change the result, which holds for BPE
    models in which no piece crosses a word boundary.
    """

    def __init__(self, processor: SentencePieceProcessor, by_word: bool) -> None:
        self.processor = processor
        self._unit = re.compile(rb" *[^ ]+| +" if by_word else rb"(?s).+")
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def segment(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids and their per-text bounds."""
        if self._known_bytes > _WORD_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words_by_text = [self._unit.findall(text) for text in texts]
        uncached = list(set(chain.from_iterable(words_by_text)).difference(self._known))
        if uncached:
            encoded = self.processor.encode(uncached, out_type="numpy", num_threads=1)
            self._known.update(
                zip(uncached, map(np.ndarray.tobytes, encoded), strict=True)
            )
            self._known_bytes += sum(map(len, uncached))
        packed = [
            b"".join(map(self._known.__getitem__, words)) for words in words_by_text
        ]
        counts = np.array([len(ids) // 4 for ids in packed])
        return np.frombuffer(b"".join(packed), np.int32), counts_to_bounds(counts)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. It is serialised with the tasks, so executors need no model file."""

    normaliser: Normaliser
    segmenter: Segmenter
    piece_widths: np.ndarray
    decoder: SentencePieceProcessor

    def encode(self, block: TextBlock) -> tuple[np.ndarray, Spans]:
        """Return the block's piece ids and each piece's byte span within the block."""
        aligned = self.normaliser.apply(block)
        texts = aligned.block.texts().to_pylist()
        ids, bounds = self.segmenter.segment(texts)

        widths = self.piece_widths[ids]
        unk_positions = np.flatnonzero(ids == self.decoder.unk_id())
        for i in np.unique(np.searchsorted(bounds, unk_positions, "right") - 1):
            pieces = self.segmenter.processor.encode(texts[i].decode(), out_type=str)
            widths[bounds[i] : bounds[i + 1]] = [
                _piece_byte_length(piece) for piece in pieces
            ]

        starts = aligned.origin[counts_to_bounds(widths)[:-1]]
        ends = np.roll(starts, -1)
        has_pieces = np.diff(bounds) > 0
        ends[bounds[1:][has_pieces] - 1] = aligned.source_ends[has_pieces]
        return ids, Spans(starts, ends, bounds)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        sequences = [ids[start:end] for start, end in pairwise(bounds)]
        return pa.array(
            [self.decoder.decode(seq) if len(seq) else "" for seq in sequences]
        )


def load_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, or the default model in the ``TOKENIZER_DIR`` directory."""
    with open(
        path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}", "rb"
    ) as file:
        return parse_model(file.read())


def parse_model(serialised: bytes) -> PieceModel:
    model = ModelProto.FromString(serialised)
    spec = model.normalizer_spec
    trainer = model.trainer_spec
    if trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError(
            "only models that mark spaces at the start of pieces are supported"
        )
    symbols = [p.piece.encode() for p in model.pieces if p.type == p.USER_DEFINED]
    character_map = CharacterMap(spec.precompiled_charsmap, symbols)
    normaliser = Normaliser(
        character_map, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )

    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
    spans_words = any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in model.pieces)
    segmenter = Segmenter(
        SentencePieceProcessor(model_proto=model.SerializeToString()),
        by_word=trainer.model_type == trainer.BPE and not spans_words,
    )
    widths = np.array(
        [1 if p.type == p.BYTE else _piece_byte_length(p.piece) for p in model.pieces]
    )
    return PieceModel(
        normaliser, segmenter, widths, SentencePieceProcessor(model_proto=serialised)
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_eos: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add each text's piece ``ids`` and the UTF-8 byte span ``starts[i]:ends[i]`` of piece ``i``.

    The ids match those of the ``sentencepiece`` package. When one character or normalisation rule
    produces several pieces, the last gets the whole span and the others get empty spans. The EOS
    id has an empty span at the end of the text, and is the only id for a null or empty text. With
    ``round_trip``, the ids are also decoded into a ``decoded`` column.
    """
    eos_id = model.decoder.eos_id()
    if add_eos and eos_id < 0:
        raise ValueError("the model has no end id")

    def encode(block: TextBlock) -> list[pa.Array]:
        ids, spans = model.encode(block)
        text_offsets = block.bounds[bounds_to_group_ids(spans.bounds)]
        starts, ends, bounds = (
            spans.starts - text_offsets,
            spans.ends - text_offsets,
            spans.bounds,
        )
        if add_eos:
            ids = np.insert(ids, bounds[1:], eos_id)
            starts = np.insert(starts, bounds[1:], np.diff(block.bounds))
            ends = np.insert(ends, bounds[1:], np.diff(block.bounds))
            bounds = bounds + np.arange(len(bounds))
        arrays = [
            to_list_array(values.astype(np.int32), bounds)
            for values in (ids, starts, ends)
        ]
        return [*arrays, model.decode(ids, bounds)] if round_trip else arrays

    schema = "ids array<int>, starts array<int>, ends array<int>"
    schema += ", decoded string" if round_trip else ""
    return with_struct_fields(docs, map_text_blocks(encode, schema, valid_utf8_text()))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null ids are skipped; null lists give an empty string."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            bounds = counts_to_bounds(batch.value_lengths().fill_null(0).to_numpy())
            yield model.decode(batch.flatten().to_numpy(), bounds)

    return df.withColumn("decoded", arrow_udf(decode, "string")(array_compact("ids")))


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())
