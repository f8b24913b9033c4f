"""Executor-side random sampling for the bootstrap.

Every RNG is seeded from the data, so a retried task reproduces its draws exactly. This module is
pickled by value for executors and must not import anything else from the package.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Small enough for a batch's arrays to fit in the CPU cache.
_DRAWS_PER_BATCH = 15_000
_SPLITTING, _DRAWING = 1, 2


def count_draws_below(
    seed: int, position: int, size: int, draws: np.ndarray
) -> np.ndarray:
    """Count how many of each replicate's uniform `draws` from [0, `size`) fall below `position`.

    The range is repeatedly bisected, and a binomial seeded by the range splits its draws between
    the halves. Tasks that query different positions therefore get consistent results without
    coordination, and the counts between their positions are exactly multinomial.
    """
    low, high = 0, size
    draws_below = np.zeros_like(draws)
    while low < position < high:
        middle = (low + high) // 2
        left_probability = (middle - low) / (high - low)
        left_draws = _make_rng(seed, _SPLITTING, low, high).binomial(
            draws, left_probability
        )
        if position < middle:
            high, draws = middle, left_draws
        else:
            low = middle
            draws = draws - left_draws
            draws_below = draws_below + left_draws
    return draws_below + draws if position >= high else draws_below


def resample_sums(
    rng: np.random.Generator, columns: Sequence[np.ndarray], draws: np.ndarray
) -> np.ndarray:
    """For each replicate, sum each column over `draws` rows sampled uniformly with replacement.

    All-zero rows do not affect the sums, and most visits have no revenue. A binomial therefore
    determines how many draws hit nonzero rows, and only those draws are generated.
    """
    sums = np.zeros((len(columns), len(draws)))
    is_nonzero = np.any([column != 0 for column in columns], axis=0)
    columns = [column[is_nonzero] for column in columns]
    nonzero_draws = (
        draws if is_nonzero.all() else rng.binomial(draws, is_nonzero.mean())
    )
    replicates = np.flatnonzero(nonzero_draws)
    chunk_size = max(1, _DRAWS_PER_BATCH // max(1, nonzero_draws.max()))
    for start in range(0, len(replicates), chunk_size):
        chunk = replicates[start : start + chunk_size]
        end_offsets = np.cumsum(nonzero_draws[chunk])
        sampled_indices = rng.integers(len(columns[0]), size=end_offsets[-1])
        for column_sums, column in zip(sums, columns):
            column_sums[chunk] = np.add.reduceat(
                column.take(sampled_indices), end_offsets - nonzero_draws[chunk]
            )
    return sums


def resample_blocks(
    batches: Iterator[pa.RecordBatch], replicates: int, second: str = "extra_weights"
) -> Iterator[pa.RecordBatch]:
    """Replace each block's `totals` and the array column named by `second` with replicate sums."""
    for batch in batches:
        block_metadata = batch.select(
            ["seed", "offset", "count", "units", "sample_size"]
        ).to_pylist()
        for index, block in enumerate(block_metadata):
            seed = block["seed"]
            start = block["offset"]
            end = block["offset"] + block["count"]
            total_draws = np.full(replicates, block["sample_size"])
            draws = count_draws_below(seed, end, block["units"], total_draws)
            draws = draws - count_draws_below(seed, start, block["units"], total_draws)

            totals = _list_to_numpy(batch["totals"][index])
            second_values = _list_to_numpy(batch[second][index])
            columns = [totals, second_values] if second_values.any() else [totals]
            sums = resample_sums(_make_rng(seed, _DRAWING, start, end), columns, draws)
            result_row = _replace_list_column(batch.slice(index, 1), "totals", sums[0])
            yield _replace_list_column(result_row, second, sums[1:].sum(axis=0))


def resample_lists(
    seeds: pa.Array,
    samples: pa.Array,
    sizes: pa.Array,
    replicates: int,
    levels: Sequence[float],
) -> pa.Array:
    """Return the quantiles at `levels` of each list's bootstrap means; null for empty/null lists."""
    positions = np.multiply(levels, replicates - 1)
    results = []
    for seed, sample, size in zip(seeds.to_pylist(), samples, sizes.to_pylist()):
        if not sample.is_valid or len(sample) == 0:
            results.append(None)
            continue
        values = _list_to_numpy(sample)
        rng = _make_rng(seed, _DRAWING, 0, len(values))
        (sums,) = resample_sums(rng, [values], np.full(replicates, size))
        means = np.sort(sums / size).clip(values.min(), values.max())
        results.append(np.interp(positions, np.arange(replicates), means))
    return pa.array(results, pa.list_(pa.float64()))


def _make_rng(seed: int, stream_id: int, low: int, high: int) -> np.random.Generator:
    entropy = np.array([seed, stream_id, low, high], dtype="<i8").view("<u4")
    return np.random.default_rng(entropy)


def _list_to_numpy(list_scalar: pa.ListScalar) -> np.ndarray:
    return list_scalar.values.to_numpy(zero_copy_only=False)


def _replace_list_column(
    row: pa.RecordBatch, name: str, values: np.ndarray
) -> pa.RecordBatch:
    return row.set_column(row.schema.get_field_index(name), name, pa.array([values]))
