"""Skew-aware joins against page-level or user-level lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.runtime import materialize

MAX_BROADCAST_BYTES = 8 * 2**20
MAX_ROWS_PER_KEY = 100_000
MAX_SALTED_KEYS = 100_000
# Bloom filter size in 64-bit words. The filter stays selective up to about ten million keys.
FILTER_WORDS = 2**20

_SAMPLED_ROWS_AT_LIMIT = 100


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` (`inner` or `left`) to a materialized `table` with one row per key.

    The table is broadcast if its files are small. Otherwise hot keys are salted across as many
    tasks as they need, and only the table rows for those keys are replicated. Detecting hot keys
    costs an extra pass over `rows`.
    """
    keys = list(keys)
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)

    hot_keys = find_hot_keys(rows, keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    # Hashing the source partition ID spreads duplicate rows and is stable across task retries.
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    rows = rows.join(hot_keys, keys, "left").withColumn("_salt", row_salt)
    table = (
        table.join(hot_keys, keys, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return rows.join(table.hint("merge"), [*keys, "_salt"], how).drop("_salt", "_salts")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the materialized `table` is small on disk. Does not handle skew."""
    return F.broadcast(table) if _is_broadcastable(table) else table


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in the materialized `table`, to shrink a later shuffle.

    A table too large to broadcast is replaced by a Bloom filter, which admits false positives.
    The caller's result must therefore not depend on unmatched rows being removed.
    """
    if not _is_broadcastable(table):
        return _join_bloom_filter(rows, table, keys, "left_semi")
    return rows.join(F.broadcast(table.select(*keys)), list(keys), "left_semi")


def join_few(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an `inner` or `left_semi` join to a materialized `table` that few `rows` match.

    Most unmatched rows are dropped before any shuffle. Does not handle skew.
    """
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return _join_bloom_filter(rows, table, keys, "left_semi").join(
        table, list(keys), how
    )


def look_up_few(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner `look_up`, dropping most unmatched rows before any shuffle."""
    if not _is_broadcastable(table):
        rows = _join_bloom_filter(rows, table, keys, "left_semi")
    return look_up(rows, table, keys)


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is not in the materialized `table`.

    If the table is too large to broadcast, `rows` is read twice and only the rows that match a
    Bloom filter are shuffled.
    """
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), "left_anti")
    false_positives = _join_bloom_filter(rows, table, keys, "left_semi").join(
        table, list(keys), "left_anti"
    )
    return false_positives.unionByName(
        _join_bloom_filter(rows, table, keys, "left_anti")
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detect hot keys from a sample, with the number of tasks each needs in `_salts`.

    The result is marked for broadcast, so it is capped at the `MAX_SALTED_KEYS` most frequent keys.
    Any other key holds a tiny share of the rows and is processed unsalted.
    """
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / MAX_ROWS_PER_KEY)
    num_salts = F.expr(f"ceil(count(*) / {MAX_ROWS_PER_KEY * fraction}D) AS _salts")
    hot_keys = (
        rows.sample(fraction, seed=0).groupBy(*keys).agg(num_salts).filter("_salts > 1")
    )
    return F.broadcast(
        materialize(hot_keys.orderBy(F.desc("_salts")).limit(MAX_SALTED_KEYS))
    )


def _join_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a Bloom filter of the table's keys. Each key sets three bits in one word."""

    def word_and_mask(*key_cols: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key_cols)
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (40, 48, 56)
        )
        a, b, c = (
            F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
            for pos in positions
        )
        return F.pmod(key_hash, F.lit(FILTER_WORDS)), a.bitwiseOR(b).bitwiseOR(c)

    # Cast the keys first: equal numbers only hash to the same value if their types match.
    word, mask = word_and_mask(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    bloom_filter = table.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    word, mask = word_and_mask(*keys)
    might_contain = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _is_broadcastable(table: DataFrame) -> bool:
    folders = {unquote(path).rsplit("/", 1)[0] for path in table.inputFiles()}
    sizes = [filesystem.size_in_bytes(table.sparkSession, folder) for folder in folders]
    return bool(sizes) and sum(sizes) <= MAX_BROADCAST_BYTES
