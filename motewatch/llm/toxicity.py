"""Toxicity scoring for deobfuscated text.

One insult makes a text toxic regardless of its length, so the score is a noisy-OR: each known term
in the deobfuscated text has an independent probability of making it toxic. Terms are words and word
prefixes, learnt only from labelled examples. The second and third occurrences of a term count as
separate terms, so a word can be harmless once but predictive when repeated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    explode,
    log,
    rank,
    rint,
    sort_array,
    when,
    xxhash64,
)

from motewatch.folders import materialise
from motewatch.llm.blocks import (
    WORD_BYTES,
    TextBlock,
    counts_to_bounds,
    to_list_array,
    bounds_to_group_ids,
    map_text_blocks,
)
from motewatch.llm.deobfuscation import Alphabet, CharacterModel, deobfuscate_block
from motewatch.llm.documents import valid_utf8_text, with_struct_fields
from motewatch.llm.jaccard_join import jaccard_join
from motewatch.operators.sizing import broadcast_if_small, spread

_STEM_BYTES = (4, 5, 6)
# The lowest bits of a term's hash encode its specificity, from the shortest stem to a whole word.
_SPECIFICITY = 0b0011
# The next bits encode the number of earlier occurrences in the same text.
_LOOKBACK_OCCURRENCES = 0b1100
_MAX_COUNTED_OCCURRENCES = 3
_PREFILTER_BITS = 18

# Minimum log-likelihood gain on its examples' labels, in nats, for a term to be a candidate.
_MIN_EVIDENCE = 8.0
_ITERATIONS = 50
_FIXED_POINT_SCALE = 2.0**32


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their noisy-OR probabilities, and the background probability."""

    characters: CharacterModel
    terms: np.ndarray
    chances: np.ndarray
    background: float


def train_toxicity(examples: DataFrame, char_model: CharacterModel) -> ToxicityModel:
    """Train a classifier on ``text`` and ``label``, as returned by ``sample_labelled_examples``.

    Near duplicates with the same label count as one example, and every predictive term is kept.
    The examples stay distributed; only per-term sums are collected to the driver. With no toxic
    examples, every score is 0.
    """
    alphabet = Alphabet()

    def list_terms(block: TextBlock) -> list[pa.Array]:
        text_ids, hashes = _numbered(
            *_extract_terms(deobfuscate_block(block, char_model, alphabet))
        )
        return [
            to_list_array(
                hashes, counts_to_bounds(np.bincount(text_ids, minlength=len(block)))
            )
        ]

    terms = map_text_blocks(list_terms, "terms array<long>", col("text"))["terms"]
    featurised = materialise(
        _weight_examples(examples).withColumn("terms", terms).drop("text")
    )
    total_weight, toxic_weight = featurised.agg(
        _fixed_point_sum("weight"), _fixed_point_sum("toxic")
    ).first()
    if not toxic_weight or toxic_weight == total_weight:
        return ToxicityModel(
            char_model, np.empty(0, np.int64), np.empty(0), float(bool(toxic_weight))
        )

    example_terms = featurised.select(
        "example", "weight", "toxic", explode("terms").alias("term")
    )
    predictive_terms = materialise(
        _select_predictive_terms(example_terms, toxic_weight / total_weight)
    )
    return ToxicityModel(
        char_model,
        *_fit_em(example_terms, predictive_terms, total_weight, toxic_weight)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``n_terms``, the number of known terms found.

    A text with no known terms, such as a null or empty one, gets the background probability.
    """
    alphabet = Alphabet()
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[model.terms >> (64 - _PREFILTER_BITS)] = True

    def score(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        text_ids, terms = _extract_terms(
            deobfuscate_block(block, model.characters, alphabet)
        )
        candidates = np.flatnonzero(prefilter[terms >> (64 - _PREFILTER_BITS)])
        text_ids, terms = _numbered(text_ids[candidates], terms[candidates])
        term_ids = np.searchsorted(model.terms, terms)
        is_known = model.terms.take(term_ids, mode="clip") == terms
        text_ids = text_ids[is_known]
        probs = model.chances[term_ids[is_known]]
        scores = _noisy_or(text_ids, probs, model.background, len(block))
        return scores, np.bincount(text_ids, minlength=len(block))

    return with_struct_fields(
        docs, map_text_blocks(score, "score double, n_terms long", valid_utf8_text())
    )


def _weight_examples(examples: DataFrame) -> DataFrame:
    """Return each ``example`` with its ``text``, ``weight`` and ``toxic`` (weight times label).

    Near duplicates share a total weight of 1, or their ordinary words would look predictive. Those
    with different labels are weighted separately, since their small difference may be the insult.
    """
    keyed = spread(examples).select(xxhash64("text").alias("doc_id"), "text", "label")
    clustered = jaccard_join(keyed)
    group_keys = ["class_id", "label"]
    weights = materialise(
        clustered.groupBy(*group_keys).agg((1 / F.count("*")).alias("weight"))
    )
    toxic_weight = (col("weight") * col("label")).alias("toxic")
    weighted = clustered.join(broadcast_if_small(weights), group_keys)
    return weighted.select(
        col("doc_id").alias("example"), "text", "weight", toxic_weight
    )


def _extract_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every lowercased word and stem."""
    block = TextBlock.of(pc.utf8_lower(block.texts().view(pa.string())))
    words = block.tokens(WORD_BYTES)
    word_text_ids = bounds_to_group_ids(words.bounds)
    text_ids = []
    terms = []
    for specificity, ends in enumerate(
        [*(words.starts + n for n in _STEM_BYTES), words.ends]
    ):
        eligible = np.flatnonzero(ends <= words.ends)
        hashes = block.hashes(words.starts[eligible], ends[eligible]).view(np.int64)
        text_ids.append(word_text_ids[eligible])
        terms.append(hashes & ~(_LOOKBACK_OCCURRENCES | _SPECIFICITY) | specificity)
    return np.concatenate(text_ids), np.concatenate(terms)


def _numbered(text_ids: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode each term's first few occurrences per text as distinct terms, sorted by text."""
    order = np.lexsort((terms, text_ids))
    text_ids = text_ids[order]
    terms = terms[order]
    positions = np.arange(len(order))
    is_first = (np.diff(text_ids, prepend=-1) != 0) | (np.diff(terms, prepend=0) != 0)
    n_previous = positions - np.maximum.accumulate(positions * is_first)
    is_counted = n_previous < _MAX_COUNTED_OCCURRENCES
    return (
        text_ids[is_counted],
        (terms | n_previous << _SPECIFICITY.bit_length())[is_counted],
    )


def _select_predictive_terms(example_terms: DataFrame, base_rate: float) -> DataFrame:
    """Return terms whose examples are mostly toxic, significantly so, with their ``count``.

    Among terms that occur in the same set of examples, only the most specific are kept: a stem
    must add information over its full word, and a later occurrence over the previous one.
    """
    rate, count = col("rate"), col("count")
    clean_component = when(
        rate < 1, (1 - rate) * log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = count * (rate * log(rate / base_rate) + clean_component)
    sort_keys = -col("term").bitwiseAND(_SPECIFICITY), col("term").bitwiseAND(
        _LOOKBACK_OCCURRENCES
    )
    return (
        example_terms.groupBy("term")
        .agg(
            (_fixed_point_sum("toxic") / _fixed_point_sum("weight")).alias("rate"),
            _fixed_point_sum("weight").alias("count"),
            bit_xor("example").alias("holders"),
        )
        .filter((rate > (1 + base_rate) / 2) & (log_likelihood_ratio >= _MIN_EVIDENCE))
        .withColumn(
            "rank", rank().over(Window.partitionBy("holders").orderBy(*sort_keys))
        )
        .filter("rank = 1")
        .select("term", "count")
    )


def _fit_em(
    example_terms: DataFrame,
    predictive_terms: DataFrame,
    total_weight: float,
    toxic_weight: float,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the term and background probabilities by expectation maximisation.

    Responsibility for each toxic example is split among its terms and the background, so a
    harmless word that only co-occurs with an insult receives little of it.
    """
    terms, doc_freqs = (
        column.to_numpy()
        for column in predictive_terms.toArrow().sort_by("term").columns
    )
    probs = np.full(len(terms), 0.1)
    background = toxic_weight / total_weight
    if not len(terms):
        return terms, probs, background

    # Non-toxic examples have no responsibility to assign; they only add to document frequencies.
    toxic_examples = materialise(
        example_terms.filter("toxic > 0")
        .join(broadcast_if_small(predictive_terms), "term", "left_semi")
        .groupBy("example", "toxic")
        .agg(sort_array(collect_set("term")).alias("terms"))
    )
    unmatched_weight = max(
        toxic_weight - toxic_examples.agg(_fixed_point_sum("toxic")).first()[0], 0
    )
    for _ in range(_ITERATIONS):
        expected_counts = _compute_expected_counts(
            toxic_examples, terms, probs, background
        )
        # A pseudocount of one non-toxic example per term keeps rare terms below probability 1.
        probs = expected_counts[:-1] / (doc_freqs + 1)
        background = (unmatched_weight + expected_counts[-1]) / total_weight
    return terms, probs, float(background)


def _compute_expected_counts(
    toxic_examples: DataFrame, terms: np.ndarray, probs: np.ndarray, background: float
) -> np.ndarray:
    """Return the expected number of toxic examples due to each term, with the background last."""

    def compute_responsibilities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            example_ids = batch["terms"].value_parent_indices().to_numpy()
            term_ids = np.searchsorted(terms, batch["terms"].flatten().to_numpy())
            scores = _noisy_or(example_ids, probs[term_ids], background, len(batch))
            scale = batch["toxic"].to_numpy() / np.maximum(scores, 1e-9)
            cause_ids = np.append(term_ids, np.full(len(batch), len(terms)))
            responsibilities = np.append(
                probs[term_ids] * scale[example_ids], background * scale
            )
            yield pa.record_batch({"cause": cause_ids, "share": responsibilities})

    responsibilities_df = toxic_examples.mapInArrow(
        compute_responsibilities, "cause long, share double"
    )
    sums = (
        responsibilities_df.groupBy("cause")
        .agg(_fixed_point_sum("share").alias("blame"))
        .toArrow()
    )
    return np.bincount(
        sums["cause"].to_numpy(), sums["blame"].to_numpy(), len(terms) + 1
    )


def _fixed_point_sum(column: str) -> Column:
    """Sum values in [0, 1] in fixed point, so that row order cannot change the model."""
    return (
        F.sum(rint(col(column) * _FIXED_POINT_SCALE).cast("long")) / _FIXED_POINT_SCALE
    )


def _noisy_or(
    text_ids: np.ndarray, probs: np.ndarray, background: float, n_texts: int
) -> np.ndarray:
    return 1 - (1 - background) * np.exp(
        np.bincount(text_ids, np.log1p(-probs), n_texts)
    )
