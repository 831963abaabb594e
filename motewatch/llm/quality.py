"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The updates follow McMahan et al., "Ad click prediction: a view from the trenches" (2013).
Each shard of the examples trains from the same state, and the resulting states are averaged.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, pmod, xxhash64

from motewatch.llm.blocks import (
    NON_WHITESPACE_BYTES,
    WORD_BYTES,
    Spans,
    TextBlock,
    block_slices,
    combine_hashes,
    distinct,
    mix64,
    bounds_to_group_ids,
    map_text_blocks,
    window_starts,
)
from motewatch.llm.documents import (
    text_or_empty,
    with_struct_fields,
    wrap_row_as_struct,
)
from motewatch.operators.sizing import spread

SHARD_BYTES = 8 * 1024 * 1024

# Words are byte class 2. Punctuation runs (class 1) are also tokens, as they best signal junk text.
_TOKEN_BYTES = bytes(map(sum, zip(WORD_BYTES, NON_WHITESPACE_BYTES, strict=True)))
_MAX_SHAPE_LENGTH = 12
_REPEAT_DISTANCES = (1, 2, 3)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing of n-grams of up to ``longest`` tokens into ``bits`` bits.

    Each n-gram is counted once by its lowercased text and once by its token shapes, so signals
    such as all caps or repeated words generalise to words not seen in training.
    """

    longest: int = 2
    bits: int = 18

    def vectors(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse vectors as (text, feature, value), plus bias feature 0."""
        tokens = block.tokens(_TOKEN_BYTES)
        token_text_ids = bounds_to_group_ids(tokens.bounds)
        token_hashes = block.lowered().hashes(tokens.starts, tokens.ends)
        keys = [np.arange(len(block)) << self.bits]
        for hashes in (token_hashes, _hash_token_shapes(block, tokens, token_hashes)):
            for n in range(1, self.longest + 1):
                starts = window_starts(tokens.bounds, n)
                features = (
                    combine_hashes(hashes, range(n))[starts] >> (64 - self.bits)
                ).view(np.int64)
                keys.append(
                    token_text_ids[starts] << self.bits | np.maximum(features, 1)
                )
        keys, counts = distinct(np.concatenate(keys))
        text_ids = keys >> self.bits
        features = keys & ((1 << self.bits) - 1)
        values = np.sqrt(counts / np.bincount(text_ids, counts)[text_ids])
        return text_ids, features, np.where(features == 0, 1.0, values)


@dataclass(frozen=True)
class Ftrl:
    """FTRL with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the gradient (``z``) and squared-gradient (``n``) accumulators."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one example. Its rows are accumulators ``z`` and ``n``."""
        z, n = state[0, features], state[1, features]
        weights = self.weights(z, n)
        gradient = (_logistic(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[0, features], state[1, features] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityModel:
    ngrams: HashedNgrams
    weights: np.ndarray


def train_quality(
    examples: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    optimiser: Ftrl = Ftrl(),
    epochs: int = 3,
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Train a classifier on ``text`` and ``label``, as returned by ``sample_labelled_examples``.

    Shard assignment and order within a shard come from text hashes, so the result does not depend
    on the partitioning. Only the model, with ``2 ** bits`` features, is collected to the driver.
    With no examples, it scores everything 0.5.
    """
    total_bytes = examples.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    state = np.zeros((2, 1 << ngrams.bits))
    for epoch in range(epochs):
        sort_key = xxhash64(lit(epoch), "text")
        shard = pmod(sort_key, lit(math.ceil(total_bytes / shard_bytes)))
        sharded = examples.select(
            "text", "label", sort_key.alias("turn"), shard.alias("shard")
        )
        state = _train_epoch(spread(sharded, "shard"), state, ngrams, optimiser)
    return QualityModel(ngrams, optimiser.weights(*state).astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1. Null or empty texts use only the bias."""

    def score(block: TextBlock) -> list[np.ndarray]:
        text_ids, features, values = model.ngrams.vectors(block)
        return [_logistic(np.bincount(text_ids, model.weights[features] * values))]

    return with_struct_fields(
        docs, map_text_blocks(score, "score double", text_or_empty())
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return (
        score_quality(wrap_row_as_struct(docs), model)
        .filter(col("score") >= threshold)
        .select("row.*")
    )


def _train_epoch(
    sharded: DataFrame, initial_state: np.ndarray, ngrams: HashedNgrams, optimiser: Ftrl
) -> np.ndarray:
    """Train once on each shard, then average each feature over the shards that updated it."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        state = initial_state.copy()
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        for rows in block_slices(texts):
            text_ids, features, values = ngrams.vectors(TextBlock.of(texts[rows]))
            bounds = np.searchsorted(text_ids, np.arange(text_ids[-1] + 2))
            for label, (start, end) in zip(labels[rows], pairwise(bounds), strict=True):
                optimiser.learn(state, features[start:end], values[start:end], label)
        updated = np.flatnonzero(state[1] != initial_state[1])
        return pa.table(
            {
                "feature": updated,
                "pull": state[0, updated],
                "squares": state[1, updated],
            }
        )

    means = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "feature long, pull double, squares double")
        .groupBy("feature")
        .agg(avg("pull"), avg("squares"))
    )
    features, *accumulators = (column.to_numpy() for column in means.toArrow().columns)
    state = initial_state.copy()
    state[:, features] = accumulators
    return state


def _hash_token_shapes(
    block: TextBlock, tokens: Spans, token_hashes: np.ndarray
) -> np.ndarray:
    """Hash each token's length, class and case. All repeats of a recent word share one hash."""
    first_byte = block.data[tokens.starts]
    last_byte = block.data[tokens.ends - 1]
    is_word = np.frombuffer(WORD_BYTES, bool)[first_byte]
    shape = np.minimum(tokens.ends - tokens.starts, _MAX_SHAPE_LENGTH)
    for flag in (is_word, _is_uppercase(first_byte), _is_uppercase(last_byte)):
        shape = 2 * shape + flag
    text_ids = bounds_to_group_ids(tokens.bounds)
    for lag in _REPEAT_DISTANCES:
        is_repeat = (token_hashes[lag:] == token_hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
        shape[lag:][is_repeat & is_word[lag:]] = 0
    return mix64(shape.view(np.uint64))


def _is_uppercase(byte: np.ndarray) -> np.ndarray:
    return (byte >= ord("A")) & (byte <= ord("Z"))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
