"""Size-aware partitioning and join strategies. Sizes are always checked before broadcasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_ROWS = 500_000
MAX_SALTED_KEYS = 100_000
ROWS_PER_SALT = 20_000

# Below this size per core, a scan produces too few input splits to keep all cores busy.
_SMALL_BYTES_PER_CORE = 8 * 1024 * 1024
_MIN_BYTES_PER_TASK = 64 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, or a huge value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data that Spark would otherwise coalesce into few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_if_small(df: DataFrame, stored_bytes: int) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A few megabytes of compressed JSON form a single split but take seconds to parse. A large
    input already has enough splits and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, stored_bytes // _MIN_BYTES_PER_TASK)
    is_small = stored_bytes < cores * _SMALL_BYTES_PER_CORE
    return df.repartition(num_partitions) if is_small and num_partitions > 1 else df


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored lookup if its files are small; otherwise it is shuffled."""
    return broadcast(lookup) if estimate_size_bytes(lookup) <= max_bytes else lookup


def broadcast_if_few_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known ``row_count`` is within the limit."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    count_col: str,
    max_broadcast_keys: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join each row to its key's single summary; ``count_col`` holds the key's row count.

    Up to ``max_broadcast_keys`` summaries are broadcast, largest keys first. Any remaining rows use
    a shuffle join, in which no key can hold more than ``1 / max_broadcast_keys`` of the data.
    The summaries are read repeatedly, so materialise them first.
    """
    keys = list(keys)
    if summaries.count() <= max_broadcast_keys:
        return df.join(broadcast(summaries), keys)
    hot_summaries = broadcast(
        summaries.orderBy(desc(count_col), *keys).limit(max_broadcast_keys)
    )
    shuffle_joined = df.join(hot_summaries, keys, "left_anti").join(summaries, keys)
    return df.join(hot_summaries, keys).unionByName(shuffle_joined)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join a possibly skewed ``df`` to a ``lookup`` with few rows per key, using salting.

    A hot key's distinct rows are hashed into buckets of about ``rows_per_salt``, and its lookup
    rows are replicated to each bucket for a shuffle join. Only the list of the ``MAX_SALTED_KEYS``
    hottest keys is broadcast. Any hot key beyond that limit is joined unsalted, and holds less
    than ``1 / MAX_SALTED_KEYS`` of the rows.
    """
    keys = list(keys)
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_parts")
    )
    hot_keys = (
        salt_counts.filter("_parts > 1")
        .orderBy(desc("_parts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_parts", lit(1))

    def with_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        joined = join_side.join(broadcast(hot_keys), keys, "left")
        return joined.withColumn("_salt", salt).drop("_parts")

    salted = with_salt(df, pmod(xxhash64(*df.columns), num_salts))
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    # Force a sort-merge join: Spark's size estimates ignore the explode, so a broadcast is unsafe.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")
