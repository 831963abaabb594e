"""Compare skew-safe operators with brute force, using low thresholds to exercise every split."""

import itertools
import math
import random
from datetime import timedelta
from statistics import median_low

import pytest
from pyspark.sql.functions import col, collect_list, floor, nullifzero

from motewatch.operators.graphs import connected_components
from motewatch.operators.percentiles import compute_median_and_mad, compute_percentiles
from motewatch.operators.sequences import runs, with_preceding_max, with_next_row
from motewatch.operators.sizing import join_summaries
from motewatch.session import overridden
from tests.comparing import assert_same_rows
from tests.samples import at, table

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "17",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def chance():
    return random.Random(11)


def test_finds_next_row_across_dense_single_row_and_empty_chunks(spark, chance):
    series = {
        "busy": sorted(chance.sample(range(300), 150)),
        None: [3, 95, 96, 250],
        "lone": [7],
    }
    df = table(
        spark, [(key, n) for key in series for n in series[key]], "key string, n int"
    )
    expected = [
        (key, n, None if next_n is None else (next_n,))
        for key, numbers in series.items()
        for n, next_n in itertools.zip_longest(numbers, numbers[1:])
    ]
    assert_same_rows(with_next_row(df, ["key"], "n", floor(col("n") / 10)), expected)


@pytest.mark.parametrize(
    ("max_gap", "min_points"), [(None, 1), (600, 1), (None, 3), (600, 2)]
)
def test_merges_runs_across_day_boundaries(spark, chance, max_gap, min_points):
    points, expected = [], []
    for key, repeat_probability in enumerate((0.3, 0.8, 0.97, 1.0)):
        minute, value, key_runs = 0, 2.0, []
        for _ in range(150):
            gap = chance.choice([1, 120, 600, 601, 3000])
            minute += gap
            value = (
                value
                if chance.random() < repeat_probability
                else float(chance.randrange(6))
            )
            points.append((key, at(minute), value))
            if (
                not key_runs
                or key_runs[-1][0][1] // 2 != value // 2
                or gap > (max_gap or math.inf)
            ):
                key_runs.append([])
            key_runs[-1].append((at(minute), value))
        for run, next_run in itertools.zip_longest(key_runs, key_runs[1:]):
            times, values = zip(*run)
            next_start = next_run and next_run[0][0]
            if (label := int(values[0] // 2)) and len(run) >= min_points:
                expected.append(
                    (key, label, times[0], times[-1], len(run), max(values), next_start)
                )

    df = table(spark, points, "key int, event_time timestamp, value double")
    gap_limit = max_gap and timedelta(minutes=max_gap)
    band = nullifzero(floor(col("value") / 2))
    assert_same_rows(runs(df, ["key"], band, gap_limit, min_points), expected)


def test_preceding_max_excludes_ties_and_spans_chunks(spark, chance):
    pairs = [(chance.randrange(60), chance.randrange(1000)) for _ in range(100)]
    expected = [
        (n, v, max((w for m, w in pairs if m < n), default=None)) for n, v in pairs
    ]
    df = table(spark, pairs, "n long, v long")
    assert_same_rows(
        with_preceding_max(df, "top", "v", "n", floor(col("n") / 7)), expected
    )


@pytest.mark.parametrize("max_gathered", [1, 600, 10_000])
def test_order_statistics_are_exact_for_collected_and_partitioned_groups(
    spark, chance, max_gathered
):
    groups = {
        "hot": [chance.gauss(0, 1) for _ in range(3000)],
        "tied": [chance.choice([-1.0, 0.0, 0.0, 0.0, 7.5]) for _ in range(500)],
        None: [2.0, 1.0],
        "one": [4.0],
    }
    percentiles = {f"p{percent}": percent for percent in (1, 50, 98, 100)}
    expected_percentiles, expected_median_mad = [], []
    for key, values in groups.items():
        ranks = [
            math.ceil(percent * len(values) / 100) for percent in percentiles.values()
        ]
        expected_percentiles.append(
            (key, len(values), *[sorted(values)[n - 1] for n in ranks])
        )
        median = median_low(values)
        mad = median_low(abs(value - median) for value in values)
        expected_median_mad.append((key, len(values), median, mad))

    pairs = [(key, value) for key in groups for value in groups[key]]
    df = table(spark, pairs, "name string, value double")
    with overridden(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(
            compute_percentiles(df, ["name"], percentiles, max_gathered),
            expected_percentiles,
        )
        assert_same_rows(
            compute_median_and_mad(df, ["name"], max_gathered), expected_median_mad
        )


@pytest.mark.parametrize("max_broadcast_keys", [2, 100])
def test_summary_join_result_is_independent_of_broadcast_limit(
    spark, chance, max_broadcast_keys
):
    keys = [0] * 200 + [chance.randrange(20) for _ in range(100)]
    df = table(spark, [(key,) for key in [*keys, None]], "key int")
    summaries_df = df.groupBy("key").count().filter(col("key") != 3)
    joined_df = join_summaries(df, summaries_df, ["key"], "count", max_broadcast_keys)
    assert_same_rows(joined_df, [(key, keys.count(key)) for key in keys if key != 3])


def make_mixed_topology_graph(rng):
    """Return edges for a long chain with shuffled IDs, a star, a sparse graph and a self-loop."""
    chain_nodes = rng.sample(range(-150, 150), 300)
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    sparse_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    return [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        *sparse_edges,
        (2**62, 2**62),
    ]


@pytest.mark.parametrize("edges_per_block", [40, 10_000])
def test_connected_components(spark, chance, edges_per_block):
    edges = make_mixed_topology_graph(chance)
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        table(spark, edges, "source long, target long"), edges_per_block
    )
    components = (
        result_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in components) == sorted(
        map(sorted, set(component_by_node.values()))
    )
    assert all(row.component in row.nodes for row in components)
