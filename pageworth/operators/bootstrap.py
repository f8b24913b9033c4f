"""A deterministic percentile bootstrap for groups of any size (Efron and Tibshirani, 1993).

Each group's sampling units are hash-partitioned into blocks of several thousand. Each block makes
its exact share of every replicate's draws and returns one sum per replicate, so draws are never
shuffled and no task holds a whole group. Zero-valued units (most visits) receive their share of
the draws without being shuffled at all. Blocks and seeds are derived only from the data, so the
draws do not depend on row order, partitioning, task retries or other groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Resampling
from pageworth.operators import draws
from pageworth.operators.draws import resample_blocks, resample_lists
from pageworth.operators.lookups import look_up
from pageworth.runtime import materialize, shared_shuffle, task_count, union_all

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(draws)

INTERVAL = ("boot_median", "ci_low", "ci_high")
BLOCK_UNITS = 16_384
UNITS_PER_TASK = 4_000_000


def resample_size(num_units: Column, resampling: Resampling) -> Column:
    """Return the number of draws per resample for a sample of size `num_units`."""
    if resampling.sample_size is not None:
        num_units = F.lit(resampling.sample_size)
    elif resampling.max_draws is not None:
        num_units = F.least(num_units, F.lit(resampling.max_draws))
    return num_units.cast("bigint")


def group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a materialized table of `keys` and each group's row count, `units`."""
    return materialize(rows.groupBy(*keys).agg(F.expr("count(*) AS units")))


def resample(
    rows: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    resampling: Resampling = DEFAULTS.resampling,
) -> DataFrame:
    """Resample each group's rows once with replacement, adding a 1-based `draw` number.

    Each draw number is hashed to a position in the group. Every block computes all of its group's
    draws and emits those within its own range, so the rows are shuffled only once. `unit_col`
    identifies a row within its group. `rows` is read more than once.
    """
    columns = [
        unit_col,
        *(name for name in rows.columns if name not in (*keys, unit_col)),
    ]
    sizes = group_sizes(rows, keys)
    members_df = _with_block(rows, keys, unit_col, sizes)
    members_df = shared_shuffle(
        members_df, [*keys, "block"], _estimate_task_count(sizes)
    )
    members_agg = F.sort_array(F.collect_list(F.struct(*columns))).alias("members")
    blocks_df = members_df.groupBy(*keys, "block", "units").agg(members_agg)

    def sample_row(draw: Column) -> Column:
        index = F.pmod(_seed(resampling, *keys, draw), "units") - F.col("offset")
        return F.struct(
            draw.alias("draw"), F.get("members", index.try_cast("int")).alias("row")
        )

    draw_numbers = F.sequence(
        F.lit(1), resample_size(F.col("units"), resampling).cast("int")
    )
    block_draws = F.filter(
        F.transform(draw_numbers, sample_row), lambda x: x["row"].isNotNull()
    )
    return (
        _with_offsets(blocks_df, members_df, keys, unit_col)
        .select(*keys, F.inline(block_draws))
        .select(*keys, "draw", "row.*")
    )


def replicate_means(
    rows: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    value: str,
    resampling: Resampling = DEFAULTS.resampling,
    sizes: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's bootstrap distribution: `replicate`, `sample_size` and `replicate_mean`.

    Args:
        rows: one row per group and `unit_col`, with no nulls. It may be read more than once.
        sizes: materialized `keys` and `units` of the groups to resample. Defaults to all groups.
        weight: if given, a unit is a cluster of that many observations and `value` is their sum.
    """
    if sizes is None:
        sizes = group_sizes(rows, keys)
    units_df = rows.select(
        *keys,
        F.col(unit_col).alias("unit"),
        F.col(value).cast("double").alias("total"),
        (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"),
    )
    blocks_df = _aggregate_blocks(units_df, keys, sizes).withColumns(
        {
            "sample_size": resample_size(F.col("units"), resampling),
            "seed": _seed(resampling, *keys),
        }
    )
    resample_partition = partial(resample_blocks, replicates=resampling.replicates)
    sums_df = blocks_df.mapInArrow(resample_partition, blocks_df.schema.toNullable())

    mean = "sum(total) / (sample_size + sum(extra_weights[place]))"
    # Clamp the mean so rounding error cannot push it outside the range of the input values.
    implicit_zero = "if(sum(count) < max(units), 0D, NULL)"
    low = f"least(min(lowest), {implicit_zero})"
    high = f"greatest(max(highest), {implicit_zero})"
    return (
        sums_df.selectExpr("*", "posexplode(totals) AS (place, total)")
        .groupBy(*keys, F.expr("place + 1 AS replicate"), "sample_size")
        .agg(F.expr(f"least(greatest({mean}, {low}), {high}) AS replicate_mean"))
    )


def trial_stats(
    rows: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    value: str,
    sizes: DataFrame,
    sample_sizes: Sequence[int],
    resampling: Resampling = DEFAULTS.resampling,
) -> DataFrame:
    """Compute the `mean` and `sd` of independent resamples of each group at each `sample_size`.

    See `replicate_means` for the other arguments. The rows are shuffled once for all sample sizes.
    """
    if min(sample_sizes, default=0) < 2:
        raise ValueError("a trial needs a sample size of at least 2")
    units_df = rows.selectExpr(
        *keys, f"{unit_col} AS unit", f"double({value}) AS total", "1D AS weight"
    )
    blocks_df = (
        _aggregate_blocks(units_df, keys, sizes)
        .withColumn("sample_size", F.explode(F.lit(sorted(set(sample_sizes)))))
        .withColumn("squares", F.transform("totals", lambda total: total * total))
        .withColumn("seed", _seed(resampling, *keys, "sample_size"))
        .drop("extra_weights")
    )
    resample_partition = partial(
        resample_blocks, replicates=resampling.replicates, second="squares"
    )
    sum_sq_dev = "sum(squares[trial]) - pow(sum(total), 2) / sample_size"
    # For constant values, any residual in the sum of squared deviations is rounding error.
    variance = f"if({sum_sq_dev} > 1e-12 * sum(squares[trial]), ({sum_sq_dev}) / (sample_size - 1), 0)"
    return (
        blocks_df.mapInArrow(resample_partition, blocks_df.schema.toNullable())
        .selectExpr("*", "posexplode(totals) AS (trial, total)")
        .groupBy(*keys, "sample_size", "trial")
        .agg(
            F.expr("sum(total) / sample_size AS mean"),
            F.expr(f"sqrt({variance}) AS sd"),
        )
    )


def percentile_interval(
    replicates: DataFrame,
    keys: Sequence[str],
    resampling: Resampling = DEFAULTS.resampling,
) -> DataFrame:
    """Compute each group's `INTERVAL`: the median and percentile bounds of `replicate_mean`."""
    quantiles = F.percentile("replicate_mean", _levels(resampling))
    return _split_interval(replicates.groupBy(*keys).agg(quantiles.alias("_interval")))


def with_array_interval(
    rows: DataFrame, sample_col: str, resampling: Resampling = DEFAULTS.resampling
) -> DataFrame:
    """Replace the array column `sample_col` with the `INTERVAL` columns for each array's mean.

    Identical arrays produce identical intervals. Empty or null arrays produce nulls.
    """
    replicates = resampling.replicates
    levels = _levels(resampling)

    @F.arrow_udf("array<double>")
    def interval_udf(seeds: pa.Array, samples: pa.Array, sizes: pa.Array) -> pa.Array:
        return resample_lists(seeds, samples, sizes, replicates, levels)

    sample_size = resample_size(F.size(sample_col), resampling)
    rows = rows.withColumn(
        "_interval",
        interval_udf(_seed(resampling, sample_col), sample_col, sample_size),
    )
    return _split_interval(rows.drop(sample_col))


def _estimate_task_count(sizes: DataFrame) -> int:
    (total_units,) = sizes.agg(F.expr("coalesce(sum(units), 0)")).first()
    return task_count(sizes.sparkSession, total_units / UNITS_PER_TASK)


def _aggregate_blocks(
    units_df: DataFrame, keys: Sequence[str], sizes: DataFrame
) -> DataFrame:
    """Aggregate units to one row per block, with `totals` and `extra_weights` (weight - 1) arrays.

    Units for which both are 0 are omitted. Every group has at least one block, even if empty.
    """
    members_df = _with_block(
        units_df.filter("total != 0 OR weight != 1"), keys, "unit", sizes
    )
    placeholder_df = sizes.selectExpr(*keys, "units", "0L AS block")
    members_df = shared_shuffle(
        union_all(members_df, placeholder_df),
        [*keys, "block"],
        _estimate_task_count(sizes),
    )
    members_agg = "collect_list(struct(unit, total, weight - 1 AS extra)) FILTER (WHERE weight > 0)"
    blocks_df = members_df.groupBy(*keys, "block", "units").agg(
        F.expr(f"sort_array({members_agg}) AS members"),
        F.expr("min(total / weight) AS lowest"),
        F.expr("max(total / weight) AS highest"),
    )
    blocks_df = blocks_df.selectExpr(
        "*", "members.total AS totals", "members.extra AS extra_weights"
    )
    return _with_offsets(blocks_df.drop("members"), members_df, keys, "unit").drop(
        "block"
    )


def _with_block(
    rows: DataFrame, keys: Sequence[str], unit_col: str, sizes: DataFrame
) -> DataFrame:
    """Filter `rows` to the groups in `sizes`, adding the group's `units` and a hashed `block` id.

    Very large groups get about sqrt(units) blocks, which keeps both block count and size small.
    """
    num_blocks = F.expr(f"ceil(units / greatest({BLOCK_UNITS}, sqrt(units)))")
    joined_df = look_up(rows, sizes.select(*keys, "units"), keys)
    return joined_df.withColumn("block", F.pmod(F.xxhash64(unit_col), num_blocks))


def _with_offsets(
    rows: DataFrame, members_df: DataFrame, keys: Sequence[str], unit_col: str
) -> DataFrame:
    """Add each block's member `count` and `offset`, the total count of its group's prior blocks."""
    counts_df = members_df.groupBy(*keys, "block").agg(F.count(unit_col).alias("count"))
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("block"))
    offsets_df = counts_df.withColumn("offset", running_count - F.col("count"))
    return rows.join(offsets_df.hint("merge"), [*keys, "block"])


def _seed(resampling: Resampling, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(resampling.seed).cast("bigint"), *columns)


def _levels(resampling: Resampling) -> list[float]:
    return [0.5, resampling.alpha / 2, 1 - resampling.alpha / 2]


def _split_interval(rows: DataFrame) -> DataFrame:
    bounds = {
        name: F.expr(f"_interval[{index}]") for index, name in enumerate(INTERVAL)
    }
    return rows.withColumns(bounds).drop("_interval")
