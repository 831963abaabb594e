"""Exact order statistics of ``value`` for groups of any size.

Spark's exact percentile collects all of a group's distinct values in one task. Here the groups are
counted first, and only small ones are collected. Large groups are reduced to value counts and
range-partitioned into even slices. The slice totals identify which slice contains each requested
rank, and only those slices are scanned.

Percentiles use the nearest-rank method: percentile p of n values has rank ``ceil(p * n / 100)``.
There is no interpolation, so a median is the lower middle value. Null keys are grouped normally.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    element_at,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from motewatch.folders import cut_lineage
from motewatch.operators.sizing import broadcast_if_few_rows

MAX_COLLECTED_VALUES = 100_000


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    max_collected_values: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Return each group's ``sample_count`` and one column per entry in ``percentiles``."""
    small_groups, large_groups = _split_by_size(df, keys, max_collected_values)
    percentile_cols = [
        _percentile_from_sorted(col("values"), percent).alias(name)
        for name, percent in percentiles.items()
    ]
    result = small_groups.select(*keys, "sample_count", *percentile_cols)
    if large_groups is None:
        return result
    return result.unionByName(
        large_groups.named(_percentiles_from_counts(large_groups.tally, percentiles))
    )


def compute_median_and_mad(
    df: DataFrame, keys: Sequence[str], max_collected_values: int = MAX_COLLECTED_VALUES
) -> DataFrame:
    """Return each group's ``sample_count``, ``median_val`` and median absolute deviation (``spread``)."""

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - col("median_val"))

    small_groups, large_groups = _split_by_size(df, keys, max_collected_values)
    result = (
        small_groups.withColumn(
            "median_val", _percentile_from_sorted(col("values"), 50)
        )
        .withColumn(
            "spread",
            _percentile_from_sorted(sort_array(transform("values", abs_deviation)), 50),
        )
        .drop("values")
    )
    if large_groups is None:
        return result
    medians = broadcast_if_few_rows(
        cut_lineage(_percentiles_from_counts(large_groups.tally, {"median_val": 50})),
        large_groups.count,
    )
    deviations = large_groups.tally.join(medians, "group").withColumn(
        "value", abs_deviation(col("value"))
    )
    mads = _percentiles_from_counts(_compute_value_counts(deviations), {"spread": 50})
    return result.unionByName(large_groups.named(mads.join(medians, "group")))


@dataclass(frozen=True)
class _LargeGroups:
    """Groups that are too large to collect in one task.

    ``count`` is the number of groups, ``directory`` maps surrogate group IDs to keys and sizes,
    and ``tally`` holds the value counts per group ID.
    """

    count: int
    directory: DataFrame
    tally: DataFrame

    def named(self, results: DataFrame) -> DataFrame:
        return (
            results.join(self.directory, "group")
            .select("key.*", "*")
            .drop("key", "group")
        )


def _split_by_size(
    df: DataFrame, keys: Sequence[str], max_collected_values: int
) -> tuple[DataFrame, _LargeGroups | None]:
    """Return the small groups with their sorted ``values``, and the large groups if any exist."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("sample_count"))
    group_lookup = cut_lineage(
        group_sizes.filter(col("sample_count") > max_collected_values).select(
            monotonically_increasing_id().alias("group"),
            struct(*keys).alias("key"),
            "sample_count",
        )
    )
    large_groups = None
    if group_count := group_lookup.count():
        group_lookup = broadcast_if_few_rows(group_lookup, group_count)
        join_condition = [col(key).eqNullSafe(col("key")[key]) for key in keys]
        large_group_rows = df.join(group_lookup, join_condition).withColumn(
            "copies", lit(1)
        )
        large_groups = _LargeGroups(
            group_count, group_lookup, _compute_value_counts(large_group_rows)
        )
        df = df.join(group_lookup, join_condition, "left_anti")
    # Partial aggregation into lists would not shrink the data, so collect after the shuffle.
    sorted_values = sort_array(collect_list("value")).alias("values")
    small_groups = (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("sample_count"), sorted_values)
    )
    return small_groups, large_groups


def _nearest_rank(percent: int) -> Column:
    return expr(f"({percent:d} * sample_count + 99) DIV 100")


def _percentile_from_sorted(sorted_values: Column, percent: int) -> Column:
    return element_at(sorted_values, _nearest_rank(percent).cast("int"))


def _compute_value_counts(df: DataFrame) -> DataFrame:
    """Return each group's distinct values with their count (``copies``) and partition (``slice``).

    Range boundaries are randomly sampled, so the result is stored to keep them stable across reads.
    """
    value_counts = df.groupBy("group", "value").agg(F.sum("copies").alias("copies"))
    partitioned = value_counts.repartitionByRange("group", "value")
    return cut_lineage(partitioned.withColumn("slice", spark_partition_id()))


def _percentiles_from_counts(
    value_counts: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    group_window = Window.partitionBy("group")
    slices = (
        value_counts.groupBy("group", "slice")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(group_window.orderBy("slice"))
                - col("size"),
                "sample_count": F.sum("size").over(group_window),
            }
        )
    )
    contains_target_rank = exists(
        array(*map(_nearest_rank, percentiles.values())),
        lambda rank: (rank - col("before")).between(1, col("size")),
    )
    slice_window = Window.partitionBy("group", "slice").orderBy("value")
    cumulative_counts = value_counts.join(
        slices.filter(contains_target_rank), ["group", "slice"]
    ).withColumn("reached", col("before") + F.sum("copies").over(slice_window))
    return cumulative_counts.groupBy("group").agg(
        *[
            F.min(when(col("reached") >= _nearest_rank(percent), col("value"))).alias(
                name
            )
            for name, percent in percentiles.items()
        ]
    )
