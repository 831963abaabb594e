"""A MinHash LSH forest, based on Bawa, Condie and Ganesan, "LSH Forest" (2005).

Each tree assigns a set a *label*, a sequence of MinHash values. Sets with Jaccard similarity ``s``
share a prefix of length ``d`` with probability ``s ** d``. Each tree is a prefix trie stored as
sorted labels, and two sets are a candidate pair if their prefixes map to the same node.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftright, struct, when, xxhash64

from motewatch.folders import materialise
from motewatch.llm.blocks import mix64

_DIGIT_BITS = 6


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds pairs at ``threshold`` with probability at least ``recall``.

    Prefixes are shortened from ``max_depth`` until the recall target is met. In sparse parts of the
    trie they are shortened by up to ``spare_levels`` more, provided the node contains at most
    ``node_size`` sets, which improves recall at little cost.
    """

    threshold: float = 0.8
    recall: float = 0.999
    trees: int = 32
    max_depth: int = 12
    spare_levels: int = 2
    node_size: int = 4

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def depth(self) -> int:
        """The longest prefix length that meets the recall target. Deeper levels are not needed."""
        for depth in range(self.max_depth, 0, -1):
            if self.recall_at(depth) >= self.recall:
                return depth
        raise ValueError(
            "the forest needs more trees to reach this recall at this threshold"
        )

    @property
    def _digits(self) -> int:
        return min(self.spare_levels, self.depth - 1)

    def labels(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one label per tree, packed into a long, for each non-empty set of hashes.

        The high bits hash the required levels, and each optional level is a digit in the low bits.
        A right shift therefore shortens the prefix, and labels sort in trie order.
        """
        keys = (hashes >> 32).astype(np.uint32) | 1
        seeds = mix64(np.arange(self.depth * self.trees, dtype=np.uint64))
        permuted = np.empty_like(keys)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(keys, multiplier, out=permuted), bounds[:-1]
            )
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        levels = mix64(np.array(min_hashes) + seeds[:, None]).reshape(
            self.depth, self.trees, -1
        )
        labels = levels[self._digits :].sum(axis=0)
        for level in levels[: self._digits]:
            labels = labels << _DIGIT_BITS | level >> (64 - _DIGIT_BITS)
        return labels.T.ravel().view(np.int64)

    def shared_nodes(self, members: DataFrame) -> DataFrame:
        """Map each ``member``'s ``labels`` to the nodes it shares, as ``node`` and ``size``.

        Labels are pre-aggregated so that each subtrie has a bounded number of rows, regardless of
        how many sets it contains.
        """
        member_labels = members.select("member", explode("labels").alias("label"))
        subtrie_window = Window.partitionBy(
            shiftright("label", self._digits * _DIGIT_BITS)
        )
        selected_node = struct(col("label").alias("node"), col("count").alias("size"))
        for dropped_levels in range(1, self._digits + 1):
            prefix = shiftright("label", dropped_levels * _DIGIT_BITS)
            size = F.sum("count").over(
                subtrie_window.orderBy(prefix).rangeBetween(0, 0)
            )
            ancestor = struct(
                xxhash64(prefix, lit(dropped_levels)).alias("node"), size.alias("size")
            )
            selected_node = when(size <= self.node_size, ancestor).otherwise(
                selected_node
            )
        nodes = (
            member_labels.groupBy("label")
            .count()
            .select("label", selected_node.alias("chosen"))
        )
        shared = materialise(nodes.select("label", "chosen.*").filter("size > 1"))
        return member_labels.join(shared, "label").drop("label")
