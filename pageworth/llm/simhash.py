"""SimHash fingerprints and exact Hamming-distance search using built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.operators.lookups import look_up
from pageworth.runtime import materialize

BITS = 64
# More flipped bits per block would make the blocks more selective and the index far larger.
_MAX_FLIPS = 2


def simhash(feature: str, weight: str) -> Column:
    """Aggregate 64-bit feature hashes by a weighted majority vote per bit (Charikar, 2002)."""
    bit_exprs = (
        f"if(2 * sum(getbit({feature}, {bit}) * {weight}) > sum({weight}), "
        f"shiftleft(1L, {bit}), 0L)"
        for bit in range(BITS)
    )
    return F.expr(
        f"aggregate(array({', '.join(bit_exprs)}), 0L, (bits, bit) -> bits | bit)"
    )


def within_radius(
    query_df: DataFrame,
    reference_df: DataFrame,
    radius: int,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows on `join_keys` where the `fingerprint` Hamming distance is at most `radius`.

    Returns each pair once, with the other columns of both sides and their `distance`.
    """
    return find_candidate_pairs(query_df, reference_df, radius, join_keys).filter(
        F.col("distance") <= radius
    )


def find_candidate_pairs(
    query_df: DataFrame,
    reference_df: DataFrame,
    radius: int,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Return candidate pairs, a superset of the pairs within Hamming distance `radius`.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): with fingerprints split into m
    blocks, a matching pair differs by at most radius // m bits in at least one block. The smaller
    side is indexed under every such variant of each block, so a single equi-join finds all pairs.
    Up to radius 11, blocks have at least 16 bits and under 1% of unrelated pairs become candidates.
    Every three additional bits of radius multiply that rate by about five.
    """
    if not 0 <= radius <= BITS:
        raise ValueError(f"the radius must be between 0 and {BITS}")
    num_blocks = radius // (_MAX_FLIPS + 1) + 1
    block_radius = radius // num_blocks
    blocks = [
        range(*bounds)
        for bounds in pairwise(BITS * i // num_blocks for i in range(num_blocks + 1))
    ]
    masks = [_mask(block) for block in blocks]
    flip_masks_sql = ", ".join(
        _long_array_sql(
            [
                _mask(bits)
                for n in range(block_radius + 1)
                for bits in combinations(block, n)
            ]
        )
        for block in blocks
    )

    def explode_blocks(df: DataFrame) -> DataFrame:
        df = df.selectExpr(
            "*", f"posexplode({_long_array_sql(masks)}) AS (block, bits)"
        )
        return df.withColumn("bits", F.expr("bits & fingerprint"))

    smaller_df, larger_df = sorted([reference_df, query_df], key=lambda df: df.count())
    index = (
        explode_blocks(smaller_df)
        .withColumn("flipped", F.expr(f"explode(array({flip_masks_sql})[block])"))
        .withColumn("bits", F.expr("bits ^ flipped"))
        .withColumnRenamed("fingerprint", "indexed")
        .drop("flipped")
    )
    first_match_sql = " ".join(
        f"WHEN bit_count((fingerprint ^ indexed) & {mask}L) <= {block_radius} THEN {block}"
        for block, mask in enumerate(masks)
    )
    output_cols = dict.fromkeys(
        query_df.drop("fingerprint").columns + reference_df.drop("fingerprint").columns
    )
    return (
        look_up(
            explode_blocks(larger_df), materialize(index), [*join_keys, "block", "bits"]
        )
        .filter(f"block = CASE {first_match_sql} END")
        .select(*output_cols, F.expr("bit_count(fingerprint ^ indexed) AS distance"))
    )


def _mask(bits) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in bits)


def _long_array_sql(values: list[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
