"""Seeded sampling, repeated subsample tests and the Poisson bootstrap.

Random draws depend only on the seed and the data, never on row order or partitioning, so task
retries are deterministic. No operator here has O(replicates * users) cost.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)

from pulsemill.functions.hashing import seeded_hash
from pulsemill.functions.measures import pooled_ctr
from pulsemill.operators.significance import SIZE_COLUMNS, moments, welch_from_moments
from pulsemill.operators.units import PAIR_COLUMNS, Pair
from pulsemill.scratch import broadcast_if_small

SEED = 20220721
SAMPLE_SIZE = 500
SUBSAMPLE_REPLICATES = 10_000
BOOTSTRAP_REPLICATES = 2_000
# Number of hash blocks used to index each side's units in parallel.
NUMBERING_BLOCKS = 1024
# Maximum number of tasks that draw each side's bootstrap weights.
BOOTSTRAP_SHARDS = 32

_SIDE_KEY = (*PAIR_COLUMNS, "treated")


def sample_units(
    units: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Uniformly sample ``size`` units per arm, or all of a smaller arm, numbered by ``draw``.

    Each task keeps only its ``size`` lowest hashes, so a whole arm is never shuffled to one task.
    Spark applies this optimization itself up to its window group limit threshold; larger samples
    are first drawn within hash blocks.
    """
    sort_key = seeded_hash(seed, "exp_group", "user_id")

    def take_top_k(df: DataFrame, *partition_columns: Column) -> DataFrame:
        window = Window.partitionBy("exp_group", *partition_columns).orderBy(
            sort_key, "user_id"
        )
        return df.withColumn("draw", row_number().over(window)).filter(
            col("draw") <= size
        )

    if size > int(
        units.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        units = take_top_k(units, pmod(sort_key, NUMBERING_BLOCKS))
    return take_top_k(units)


def with_sample_size(side_sizes: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Add ``sample_size``: ``size``, or half of the smaller side if it has under ``size`` units."""
    min_side_size = least(*SIZE_COLUMNS)
    sample_size = when(min_side_size >= size, size).otherwise(floor(min_side_size / 2))
    return side_sizes.withColumn("sample_size", sample_size.cast("int"))


def count_units_per_side(units_by_side: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_control`` and ``n_treatment`` for each comparison."""
    treated = col("treated")
    return units_by_side.groupBy(*by).agg(
        count_if(~treated).alias("n_control"), count_if(treated).alias("n_treatment")
    )


def subsample_tests(
    units_by_side: DataFrame,
    metrics: Sequence[str],
    pairs: Sequence[Pair],
    replicates: int = SUBSAMPLE_REPLICATES,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Run Welch's t-test per ``metric`` and ``replicate`` on samples drawn without replacement.

    Each side's units are indexed from 0. Each replicate samples indices and joins them back to the
    units, so the cost is O(units + draws). Pairs with a ``sample_size`` under 2 produce no rows.
    ``units_by_side`` is read three times, so materialize the units with ``pin`` first.
    """
    sample_key = [*_SIDE_KEY, "replicate"]
    side_sizes = with_sample_size(
        count_units_per_side(units_by_side, PAIR_COLUMNS), size
    ).filter(col("sample_size") >= 2)
    pool_sizes = stack(lit(2), lit(False), "n_control", lit(True), "n_treatment")
    draw_indices_udf = arrow_udf(_draw_sample_indices, "array<bigint>")
    sample_indices = draw_indices_udf(
        "pool_size", "sample_size", seeded_hash(seed, *sample_key)
    )
    draws = (
        side_sizes.select(
            *PAIR_COLUMNS, "sample_size", pool_sizes.alias("treated", "pool_size")
        )
        .withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
        .repartition(
            units_by_side.sparkSession.sparkContext.defaultParallelism,
            *PAIR_COLUMNS,
            "replicate",
        )
        .withColumn("number", explode(sample_indices))
        .select(*sample_key, _encode_join_key(pairs))
    )
    indexed_units = broadcast_if_small(
        _with_unit_index(units_by_side).select(_encode_join_key(pairs), *metrics)
    )
    moment_aggs = [moments(name).alias(name) for name in metrics]
    sample_moments = (
        draws.join(indexed_units, "seat").groupBy(*sample_key).agg(*moment_aggs)
    )
    side_moments = sample_moments.unpivot(
        sample_key, list(metrics), "metric", "moments"
    )
    test_results = welch_from_moments(
        side_moments, [*PAIR_COLUMNS, "metric", "replicate"]
    )
    return test_results.withColumn("sample_size", col("n_control").cast("int"))


def poisson_bootstrap(
    units_by_side: DataFrame,
    by: Sequence[str],
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap each side's pooled CTR and their ``difference`` with Poisson(1) unit weights.

    The weights of m units with equal likes and views sum to one Poisson(m) weight. Drawing that
    instead gives the same distribution, at a cost that scales with the number of distinct
    (likes, views) pairs rather than users.
    """
    side_key = [*by, "treated"]
    cell_seed = seeded_hash(seed, *side_key, "likes", "views")
    num_partitions = units_by_side.sparkSession.sparkContext.defaultParallelism
    cells = (
        units_by_side.groupBy(*side_key, "likes", "views")
        .agg(count("*").alias("units"))
        .withColumns({"side": to_json(struct(*side_key)), "seed": cell_seed})
        .repartition(num_partitions, "side", pmod("seed", BOOTSTRAP_SHARDS))
        .sortWithinPartitions("side")
    )
    schema = f"{units_by_side.select(side_key).schema.toDDL()}, replicate INT, likes BIGINT, views BIGINT"
    partial_sums = cells.mapInArrow(
        partial(_weighted_sums, keys=side_key, replicates=replicates), schema
    )
    return pooled_difference(partial_sums, [*by, "replicate"])


def pooled_difference(units_by_side: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``ctr_control``, ``ctr_treatment`` and ``difference`` (treatment minus control)."""
    treated = col("treated")
    rates = units_by_side.groupBy(*by).agg(
        pooled_ctr(~treated).alias("ctr_control"),
        pooled_ctr(treated).alias("ctr_treatment"),
    )
    return rates.withColumn("difference", col("ctr_treatment") - col("ctr_control"))


def percentile_interval(
    replicates: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Return the percentile interval (``ci_low``, ``ci_high``) of non-null replicate differences."""
    tail = (1 - confidence) / 2
    return replicates.groupBy(*by).agg(
        percentile("difference", tail).alias("ci_low"),
        percentile("difference", 1 - tail).alias("ci_high"),
    )


def _with_unit_index(units_by_side: DataFrame) -> DataFrame:
    """Add ``number``, a contiguous zero-based index within each side, computed per hash block."""
    block_key = [*_SIDE_KEY, "block"]
    units_by_block = units_by_side.withColumn(
        "block", pmod(xxhash64("user_id"), NUMBERING_BLOCKS)
    )
    offset = F.sum("count").over(Window.partitionBy(*_SIDE_KEY).orderBy("block")) - col(
        "count"
    )
    block_offsets = (
        units_by_block.groupBy(*block_key)
        .count()
        .select(*block_key, offset.alias("start"))
    )
    rank = row_number().over(Window.partitionBy(*block_key).orderBy("user_id"))
    units_with_offsets = units_by_block.join(
        broadcast_if_small(block_offsets), block_key
    )
    return units_with_offsets.withColumn("number", col("start") + rank - 1)


def _encode_join_key(pairs: Sequence[Pair]) -> Column:
    """Pack pair, side and ``number`` into one integer, joining several times faster than four keys."""
    control, treatment = map(col, PAIR_COLUMNS)
    pair_indices = (
        when((control == c) & (treatment == t), i) for i, (c, t) in enumerate(pairs)
    )
    unit_pair_key = col("number") * len(pairs) + coalesce(*pair_indices)
    return (2 * unit_pair_key + col("treated").cast("int")).alias("seat")


def _create_rngs(seeds: pa.Array) -> Iterator[np.random.Generator]:
    return map(np.random.default_rng, seeds.to_numpy().view(np.uint64))


def _draw_sample_indices(
    pool_sizes: pa.Array, sample_sizes: pa.Array, seeds: pa.Array
) -> pa.Array:
    sample_params = zip(
        _create_rngs(seeds), pool_sizes.to_pylist(), sample_sizes.to_pylist()
    )
    draws = [
        rng.choice(pool_size, size, replace=False, shuffle=False)
        for rng, pool_size, size in sample_params
    ]
    return pa.array(draws, pa.list_(pa.int64()))


def _weighted_sums(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], replicates: int
) -> Iterator[pa.RecordBatch]:
    """Yield Poisson-weighted sums per side and replicate. Each batch must be sorted by side."""
    replicate_ids = pa.array(np.arange(1, replicates + 1, dtype=np.int32))
    for batch in batches:
        side_codes = batch["side"].dictionary_encode().indices.to_numpy()
        for start, length in zip(
            *np.unique(side_codes, return_index=True, return_counts=True)[1:]
        ):
            cells = batch.slice(start, length)
            likes, views = np.zeros((2, replicates), np.int64)
            counts = (cells[name].to_pylist() for name in ("units", "likes", "views"))
            for rng, unit_count, cell_likes, cell_views in zip(
                _create_rngs(cells["seed"]), *counts
            ):
                weights = rng.poisson(unit_count, replicates)
                likes += cell_likes * weights
                views += cell_views * weights
            key_arrays = {name: pa.repeat(cells[name][0], replicates) for name in keys}
            yield pa.record_batch(
                {
                    **key_arrays,
                    "replicate": replicate_ids,
                    "likes": likes,
                    "views": views,
                }
            )
