"""Split oversized blocks of sets into sub-blocks without losing any similar pair.

Similar sets differ in few shingles. If a block's varying shingles are partitioned into more groups
than the maximum number of differences, any two similar sets match exactly on at least one group
(Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006). A set's intersection with
a group is its *signature* for that group.

Perfectly correlated shingles, such as those around a template placeholder, form a single *trait*.
Two sets that differ in a trait differ in all of its shingles, so far fewer groups are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.operators.lookups import look_up
from pageworth.runtime import materialize

# Skip shingles present in, or absent from, less than this fraction of a block as uninformative.
_MIN_SHARE = 1 / 64


class BlockVariation:
    """Per-block shingle statistics for `members`, at a similarity threshold of `percent` %.

    `members` must contain the profile columns and the block key, `anchor`.
    """

    def __init__(self, members: DataFrame, percent: int) -> None:
        self._members = members
        slack = f"{100 + percent:d} * n_shared - {2 * percent:d} * n_shingles"
        block_stats = members.groupBy("anchor").agg(
            F.expr("count(*) AS members"),
            F.expr("bit_xor(xxhash64(profile)) AS everyone"),
            F.expr(
                f"greatest(2 * max({slack}), 0) DIV {100 + percent:d} AS most_different"
            ),
        )
        shingle_stats = (
            members.select("anchor", "profile", F.explode("shingles").alias("shingle"))
            .groupBy("anchor", "shingle")
            .agg(
                F.expr("count(*) AS holders"),
                F.expr("bit_xor(xxhash64(profile)) AS pattern"),
            )
        )
        frequencies = look_up(shingle_stats, materialize(block_stats), ["anchor"])
        frequencies = frequencies.withColumn("share", F.expr("holders / members"))
        self._shingles = materialize(frequencies.filter(F.col("share") >= _MIN_SHARE))

    def constants(self) -> DataFrame:
        """Return the shingles `common` to all members of each block, keyed by `anchor`."""
        common_by_block = self._shingles.filter("holders = members").groupBy("anchor")
        return common_by_block.agg(F.collect_list("shingle").alias("common"))

    def signed(self) -> DataFrame:
        """Return the members of blocks expected to split well, with a `signatures` column."""
        signature = "xxhash64(anchor, at, array_intersect(own, shingles))"
        signatures = f"transform(groups, (own, at) -> {signature})"
        with_groups = look_up(self._members, materialize(self._groups()), ["anchor"])
        return with_groups.withColumn("signatures", F.expr(signatures)).drop("groups")

    def _groups(self) -> DataFrame:
        """Build the `groups` for each `anchor`, using one representative shingle per trait.

        Traits with few shingles would require many groups, so a minimum `weight` is applied. It is
        chosen to minimize the expected number of candidate matches per member.
        """
        partition_by = "PARTITION BY anchor"
        entropy = "-log2(share * share + (1 - share) * (1 - share))"
        gain = f"sum(bits) OVER ({partition_by} ORDER BY weight DESC) / needed - log2(needed)"
        rank = f"row_number() OVER ({partition_by} ORDER BY bits DESC, shingle)"
        return (
            self._shingles.filter(F.col("share") <= 1 - _MIN_SHARE)
            .groupBy(
                "anchor",
                "most_different",
                F.expr("least(pattern, pattern ^ everyone) trait"),
            )
            .agg(
                *map(
                    F.expr,
                    ["count(*) weight", "min(shingle) shingle", f"max({entropy}) bits"],
                )
            )
            .withColumn("needed", F.expr("most_different DIV weight + 1"))
            .withColumn("gain", F.expr(gain))
            .withColumn(
                "best",
                F.expr(f"max(struct(gain, weight, needed)) OVER ({partition_by})"),
            )
            # Each trait contributes at most one bit, so a positive gain means no group is empty.
            .filter("best.gain > 0 AND weight >= best.weight")
            .withColumn("group", F.expr(f"{rank} % best.needed"))
            .groupBy("anchor", "group")
            .agg(F.sort_array(F.collect_list("shingle")).alias("own"))
            .groupBy("anchor")
            .agg(F.sort_array(F.collect_list("own")).alias("groups"))
        )
