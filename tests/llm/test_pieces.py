"""Tests for encoding against the sentencepiece package, and for token counts against manual counts."""

import hashlib
from fractions import Fraction
from importlib import resources
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from motewatch.llm import queries
from motewatch.llm.blocks import TextBlock
from motewatch.llm.pieces import decode_pieces, encode_pieces, parse_model
from motewatch.llm.token_counts import (
    ALLOCATION_RULES,
    SENTENCE_BOUNDARY,
    count_tokens_by_field,
    count_tokens_by_section,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    make_random_text,
    read_stored_texts,
    table,
)

# Whitespace, ligatures, full-width and combining forms, and control and out-of-vocabulary characters.
FRAGMENTS = [
    " ",
    "  ",
    "the",
    "A",
    "e",
    "\N{COMBINING ACUTE ACCENT}",
    "ﬁ",
    "Ｗ",
    "㍿",
    "ｶ",
    "ﾞ",
]
FRAGMENTS += [
    "¨",
    "\n",
    "\t",
    "\x01",
    "\x00",
    "▁",
    "😀",
    "𒀀",
    "１２",
    "<s>",
    "①②",
    "\xa0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


@pytest.fixture(
    scope="module", params=["as_shipped", "mapped", "squeezed", "no_byte_fallback"]
)
def variant(request, serialised_model):
    """Our model and the reference processor for the bundled vocabulary under varying tokenizer settings."""
    proto = ModelProto.FromString(serialised_model)
    if request.param != "as_shipped":
        charsmap_path = (
            resources.files("sentencepiece") / "package_data" / "nmt_nfkc_cf.bin"
        )
        proto.normalizer_spec.precompiled_charsmap = charsmap_path.read_bytes()
        proto.pieces.add(piece="①②", type=ModelProto.SentencePiece.USER_DEFINED)
    proto.normalizer_spec.remove_extra_whitespaces = request.param == "squeezed"
    if request.param == "no_byte_fallback":
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    serialised = proto.SerializeToString()
    return parse_model(serialised), SentencePieceProcessor(model_proto=serialised)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_ids_and_spans_match_sentencepiece(variant, texts):
    model, reference = variant
    block = TextBlock.of(pa.array(texts))
    ids, spans = model.encode(block)
    for text, offset, (start, end) in zip(texts, block.bounds, pairwise(spans.bounds)):
        pieces = reference.encode(text, out_type="proto").pieces
        assert list(ids[start:end]) == [piece.id for piece in pieces]
        actual_spans = zip(
            spans.starts[start:end] - offset,
            spans.ends[start:end] - offset,
            strict=True,
        )
        expected_spans = [(piece.begin, piece.end) for piece in pieces]
        # When collapsing whitespace, sentencepiece includes stripped leading text in the first span.
        num_skipped = int(model.normaliser.squeezes_spaces)
        assert list(actual_spans)[num_skipped:] == expected_spans[num_skipped:]


def test_spans_partition_text_and_ids_round_trip(spark, piece_model):
    texts = ["Grüße  aus\tKöln 𒀀!", " leading", make_random_text(1, 60_000), "", None]
    encoded_df = encode_pieces(table(spark, texts), piece_model)
    for row in decode_pieces(encoded_df, piece_model).collect():
        text_bytes = (row.text or "").encode()
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(row.starts, row.ends))
            == text_bytes
        )
        assert (row.ids[-1], row.starts[-1], row.ends[-1]) == (
            2,
            len(text_bytes),
            len(text_bytes),
        )
        assert row.decoded.encode() == text_bytes


def test_missing_ids_decode_to_empty_string(spark, piece_model):
    ids_df = spark.createDataFrame([(None,), ([],), ([264, None],)], "ids array<int>")
    assert [row.decoded for row in decode_pieces(ids_df, piece_model).collect()] == [
        "",
        "",
        "a",
    ]


def test_round_trip_report_digests_match_sentencepiece(
    spark, small_corpus, serialised_model
):
    reference = SentencePieceProcessor(model_proto=serialised_model)
    report = collect_by_doc_id(queries.piece_round_trip(spark, small_corpus))
    for doc_id, text in read_stored_texts(spark, small_corpus).items():
        ids = reference.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), reference.decode(ids))
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        assert report[doc_id][1:4] == (len(ids), *digests)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first", [1, 0, 0]),
        ("last", [0, 0, 1]),
        ("most", [0, 0, 1]),
        ("share", [0.4, 0, 0.6]),
    ],
)
def test_allocates_token_spanning_three_fields(spark, piece_model, rule, expected):
    df = spark.createDataFrame([("wo", None, "rld")], "a string, b string, c string")
    result = count_tokens_by_field(df, piece_model, ["a", "b", "c"], "", rule).first()
    assert result.n_tokens == 1
    assert [section.tokens for section in result.sections] == pytest.approx(expected)
    assert [section.n_crossing for section in result.sections] == [1, 0, 1]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_section_token_counts_match_per_character_reference(
    spark, piece_model, serialised_model, rule
):
    reference = SentencePieceProcessor(model_proto=serialised_model)
    texts = ["One. Two words! A b? Größe 𒀀.\n\nEnd\n", "x", "", None]
    for row in count_tokens_by_section(
        table(spark, texts), piece_model, SENTENCE_BOUNDARY, rule
    ).collect():
        section_by_char = [
            i
            for i, section in enumerate(row.sections)
            for _ in range(section.start, section.end)
        ]
        expected = [Fraction(0)] * len(row.sections)
        for start, end in reference.encode_as_offset_mapping(row.text or "")["offsets"]:
            overlaps = section_by_char[start : max(end, start + 1)]
            sections_by_rule = {
                "first": overlaps[:1],
                "last": overlaps[-1:],
                "most": [max(overlaps, key=overlaps.count)],
            }
            for section_index in sections_by_rule.get(rule, overlaps):
                expected[section_index] += Fraction(
                    1, len(sections_by_rule.get(rule, overlaps))
                )
        assert [section.tokens for section in row.sections] == pytest.approx(expected)
        assert sum(expected) == row.n_tokens


def test_line_token_counts_sum_to_document_total(spark, small_corpus, serialised_model):
    reference = SentencePieceProcessor(model_proto=serialised_model)
    lines_by_doc = (
        queries.line_token_counts(spark, small_corpus).toPandas().groupby("doc_id")
    )
    for doc_id, text in read_stored_texts(spark, small_corpus).items():
        doc_lines = lines_by_doc.get_group(doc_id)
        assert (
            doc_lines.tokens.sum()
            == doc_lines.n_tokens.max()
            == len(reference.encode(text))
        )
        assert [
            text[start:end] for start, end in zip(doc_lines.start, doc_lines.end)
        ] == text.splitlines(True)
