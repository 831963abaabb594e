"""A self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are first collapsed into one weighted *member*, and an LSH forest generates
candidates. Candidate pairs are never materialised as rows: members that share nodes are packed into
*blocks* of bounded size, and each pair of blocks sharing a node is compared exactly with a matrix
product. A block pair emits only a link count and a component root per member. A large cluster of
near-duplicates is therefore split into many evenly sized block pairs, distributed across executors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from motewatch.folders import materialise
from motewatch.llm.blocks import (
    NON_WHITESPACE_BYTES,
    TextBlock,
    counts_to_bounds,
    combine_hashes,
    distinct,
    to_list_array,
    bounds_to_group_ids,
    map_text_blocks,
    concat_ranges,
    window_starts,
)
from motewatch.llm.documents import document_key, text_or_empty, join_findings
from motewatch.llm.lsh_forest import LshForest
from motewatch.operators.graphs import (
    connected_components,
    label_components_by_min_node,
)
from motewatch.operators.sizing import broadcast_if_small, spread

SHINGLE_WORDS = 5
BLOCK_SHINGLES = 400_000

# Each member counts as at least this many shingles, which bounds the matrix size of a block pair.
_MIN_MEMBER_LOAD = 400
_RARE_SHINGLE_DOC_FREQ = 8
_DENSE_COLUMNS = 2048


def jaccard_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``forest.threshold``.

    Adds ``n_links`` (the number of other rows linked to this one), ``class_id`` (the ID of the
    first document in its connected component) and ``class_size``. A shingle is ``words``
    whitespace-delimited tokens, with ASCII letters lowercased. Shorter texts yield one shingle, so
    null, empty and blank texts form one cluster. Identical rows are linked like other duplicates.
    """
    clusters = _find_duplicate_clusters(docs, forest, words, block_shingles)
    class_id = col("leader.doc_id").alias("class_id")
    findings = materialise(clusters.select("doc", class_id, "class_size", "n_links"))
    singleton_defaults = struct(
        col("doc_id").cast("long").alias("class_id"),
        lit(1).cast("long").alias("class_size"),
        lit(0).cast("long").alias("n_links"),
    )
    return join_findings(
        docs,
        broadcast_if_small(findings),
        lambda result: coalesce(result, singleton_defaults),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate each ``jaccard_join`` cluster, keeping exactly one row of its first document."""
    clusters = _find_duplicate_clusters(docs, forest, words, BLOCK_SHINGLES)
    leader_flags = materialise(
        clusters.select("doc", (col("doc") == col("leader")).alias("leads"))
    )
    keyed_rows = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    singletons = keyed_rows.join(broadcast_if_small(leader_flags), "doc", "left_anti")
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(xxhash64(to_json("row")))
    )
    leaders = (
        keyed_rows.join(
            broadcast_if_small(leader_flags.filter("leads")), "doc", "left_semi"
        )
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return singletons.select("row.*").union(leaders.select("row.*"))


def _find_duplicate_clusters(
    docs: DataFrame, forest: LshForest, words: int, block_shingles: int
) -> DataFrame:
    """Return ``n_links`` and the cluster's ``leader`` and size for each linked ``doc`` key."""

    def compute_sketches(block: TextBlock) -> tuple[np.ndarray, pa.Array]:
        shingles, bounds = _hash_shingles(block, words)
        label_bounds = np.arange(len(bounds)) * forest.trees
        return np.diff(bounds), to_list_array(
            forest.labels(shingles, bounds), label_bounds
        )

    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    sketch = map_text_blocks(
        compute_sketches, "n_shingles long, labels array<long>", col("text")
    ).alias("sketch")
    sketches = materialise(
        texts.select("doc", unhex(sha2("text", 256)).alias("digest"), sketch)
    )
    deduplicated = sketches.groupBy("digest").agg(
        F.min("doc").alias("doc"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    member_id = monotonically_increasing_id().alias("member")
    members = materialise(
        deduplicated.select(member_id, "digest", "doc", "copies", "sketch.*")
    )

    nodes = materialise(forest.shared_nodes(members))
    blocks = materialise(_assign_blocks(nodes, members, block_shingles))
    verified_links = materialise(
        _verified(
            texts, blocks, _find_block_pairs(nodes, blocks), words, forest.threshold
        )
    )
    doc_clusters = sketches.select("doc", "digest").join(
        materialise(_aggregate_links_by_digest(members, verified_links)), "digest"
    )
    return doc_clusters.drop("digest").distinct()


def _aggregate_links_by_digest(
    members: DataFrame, verified_links: DataFrame
) -> DataFrame:
    """Sum link counts across block pairs and assign each linked ``digest`` to its cluster."""
    edges = verified_links.select(
        col("member").alias("source"), col("root").alias("target")
    )
    components = connected_components(edges.distinct()).toDF("member", "component")
    link_counts = verified_links.groupBy("member").agg(F.sum("links").alias("links"))
    linked_members = materialise(
        members.join(components.join(link_counts, "member"), "member", "left")
        .withColumn("component", coalesce("component", "member"))
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter("n_links > 0")
        .select("digest", "doc", "copies", "component", "n_links")
    )
    clusters = linked_members.groupBy("component").agg(
        F.min("doc").alias("leader"), F.sum("copies").alias("class_size")
    )
    clustered_members = linked_members.join(
        broadcast_if_small(materialise(clusters)), "component"
    )
    return clustered_members.select("digest", "leader", "class_size", "n_links")


def _hash_shingles(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and their per-text bounds."""
    tokens = block.tokens(NON_WHITESPACE_BYTES)
    token_hashes = block.lowered().hashes(tokens.starts, tokens.ends)
    token_counts = np.diff(tokens.bounds)
    padding = np.maximum(words - token_counts, 0)
    padded = np.insert(token_hashes, np.repeat(tokens.bounds[1:], padding), 0)
    starts = window_starts(counts_to_bounds(token_counts + padding), words)
    return combine_hashes(padded, range(words))[starts], counts_to_bounds(
        token_counts + padding - words + 1
    )


def _assign_blocks(
    nodes: DataFrame, members: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign a ``block`` to each member that has candidates, co-locating most candidate pairs.

    The blocking key, ``home``, is the largest node containing the member or one of its candidates.
    Skewed keys are salted into several blocks.
    """
    largest_node = F.max("home").alias("home")
    largest_by_member = nodes.groupBy("member").agg(
        F.max(struct("size", "node")).alias("home")
    )
    largest_by_node = materialise(
        nodes.join(largest_by_member, "member").groupBy("node").agg(largest_node)
    )
    keyed_members = materialise(
        nodes.join(largest_by_node, "node")
        .groupBy("member")
        .agg(largest_node)
        .join(members.select("member", "doc", "copies", "n_shingles"), "member")
    )
    load = F.sum(greatest("n_shingles", lit(_MIN_MEMBER_LOAD)))
    salt_counts = materialise(
        keyed_members.groupBy("home").agg(ceil(load / block_shingles).alias("parts"))
    )
    block_id = xxhash64("home", pmod("doc.variant", col("parts"))).alias("block")
    return keyed_members.join(broadcast_if_small(salt_counts), "home").select(
        "member", "doc", "copies", block_id
    )


def _find_block_pairs(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the (``left``, ``right``) block pairs that share a node, including self-pairs."""
    node_blocks = nodes.join(blocks, "member").select("node", "block").distinct()
    pairs = node_blocks.toDF("node", "left").join(
        node_blocks.toDF("node", "right"), "node"
    )
    return pairs.filter(col("left") <= col("right")).select("left", "right").distinct()


def _verified(
    texts: DataFrame,
    blocks: DataFrame,
    block_pairs: DataFrame,
    words: int,
    threshold: float,
) -> DataFrame:
    """Return the ``links`` count and component ``root`` per block pair and linked ``member``."""

    def verify(block_pair: pa.Table) -> pa.Table:
        return _verify_block_pair(block_pair, threshold)

    shingle_sets = (
        texts.join(broadcast_if_small(blocks), "doc")
        .dropDuplicates(["member"])
        .select(
            "block",
            "member",
            "copies",
            _shingle_set(col("text"), words).alias("shingles"),
        )
    )
    exploded_pairs = block_pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    grouped = spread(
        shingle_sets.join(exploded_pairs, "block"), "left", "right"
    ).groupBy("left", "right")
    return grouped.applyInArrow(verify, "member long, links long, root long")


def _shingle_set(text: Column, words: int) -> Column:
    def collect_distinct_shingles(block: TextBlock) -> list[pa.Array]:
        shingles, bounds = _hash_shingles(block, words)
        text_ids = bounds_to_group_ids(bounds)
        shingles = shingles[np.lexsort((shingles, text_ids))].view(np.int64)
        is_first = np.append(
            True, (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
        )
        return [to_list_array(shingles[is_first], counts_to_bounds(is_first)[bounds])]

    return map_text_blocks(collect_distinct_shingles, "shingles array<long>", text)[
        "shingles"
    ]


def _verify_block_pair(block_pair: pa.Table, threshold: float) -> pa.Table:
    shingle_sets = block_pair["shingles"].combine_chunks()
    block_ids, member_ids, copies = (
        block_pair[name].to_numpy() for name in ("block", "member", "copies")
    )
    left, right = (
        np.flatnonzero(block_ids == block_pair[side][0].as_py())
        for side in ("left", "right")
    )
    sizes = shingle_sets.value_lengths().to_numpy()

    intersections = _count_intersections(
        shingle_sets.take(left), shingle_sets.take(right)
    )
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    adjacency = (similarity >= threshold) & (left[:, None] != right)
    link_counts = np.zeros(len(block_pair), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )

    rows, columns = np.nonzero(adjacency)
    roots = label_components_by_min_node(len(block_pair), left[rows], right[columns])
    return pa.table(
        {"member": member_ids, "links": link_counts, "root": member_ids[roots]}
    ).filter(link_counts > 0)


def _count_intersections(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the intersection size for every pair of left and right shingle sets.

    Rare shingles are counted from posting lists, and frequent ones by dense matrix multiplication.
    """
    left_shingles, left_set_ids = _build_postings(left)
    right_shingles, right_set_ids = _build_postings(right)
    posting_starts = np.searchsorted(right_shingles, left_shingles)
    doc_freqs = np.searchsorted(right_shingles, left_shingles, "right") - posting_starts

    rare_freqs = np.where(doc_freqs <= _RARE_SHINGLE_DOC_FREQ, doc_freqs, 0)
    flat_indices = (
        np.repeat(left_set_ids * len(right), rare_freqs)
        + right_set_ids[concat_ranges(posting_starts, rare_freqs)]
    )
    intersections = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    frequent_shingles, _ = distinct(left_shingles[doc_freqs > _RARE_SHINGLE_DOC_FREQ])
    for start in range(0, len(frequent_shingles), _DENSE_COLUMNS):
        column_shingles = frequent_shingles[start : start + _DENSE_COLUMNS]
        left_matrix = _build_incidence_matrix(
            left_shingles, left_set_ids, len(left), column_shingles
        )
        right_matrix = _build_incidence_matrix(
            right_shingles, right_set_ids, len(right), column_shingles
        )
        intersections += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersections


def _build_postings(shingle_sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles in ascending order, with the index of the set each came from."""
    shingles = shingle_sets.flatten().to_numpy()
    order = np.argsort(shingles)
    return shingles[order], shingle_sets.value_parent_indices().to_numpy()[order]


def _build_incidence_matrix(
    shingles: np.ndarray,
    set_ids: np.ndarray,
    num_sets: int,
    column_shingles: np.ndarray,
) -> np.ndarray:
    """Build a binary matrix where entry (i, j) is 1 if set i contains ``column_shingles[j]``."""
    in_range = slice(
        shingles.searchsorted(column_shingles[0]),
        shingles.searchsorted(column_shingles[-1], "right"),
    )
    column_indices = np.searchsorted(column_shingles, shingles[in_range])
    is_match = column_shingles[column_indices] == shingles[in_range]
    matrix = np.zeros((num_sets, len(column_shingles)), np.float32)
    matrix[set_ids[in_range][is_match], column_indices[is_match]] = 1
    return matrix
