"""Blocking for a set similarity join: place every candidate pair in a cell of bounded size.

Similar sets share one of their rarest shingles (prefix filtering). The posting lists of those
shingles that start with the same set, their *anchor*, form a block. An oversized block is divided
into parts, and each pair of parts forms a cell.

An oversized block usually holds variants of one text. Variants close enough to that text are
provably similar to each other. They form a *clique*, whose members need no pairwise comparison.

More distant variants, such as pages from one template, produce many oversized blocks with nearly
the same members. These blocks are merged, then split by signature as long as that reduces the row
count (see `pigeonhole`). Shingles common to all their members are dropped before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.llm.parcels import MAX_TASKS
from pageworth.llm.pigeonhole import BlockVariation
from pageworth.operators.lookups import broadcast_if_small, look_up
from pageworth.runtime import materialize, task_count

# Target size of one part of a block. Bounds task memory and runtime without affecting results.
PART_PROFILES = 512
PART_SHINGLES = 500_000
# A block that needs all-pairs comparison across more parts than this is split where possible.
MAX_FACING_PARTS = 4
PARTS_PER_TASK = 16

CELL_KEYS = ("anchor", "low", "high")


class Blocks:
    """Candidate blocks over materialized `profiles`, for a similarity threshold of `percent` %.

    `profiles` has the columns `profile` (the id), `weight`, `n_shingles`, `n_shared` and `shingles`
    (the `n_shared` shingles that are not unique to the profile, rarest first).

    Attributes:
        cliques: the `profile`, `weight` and `clique` of each clique member, or `None` if no block
            is oversized.
    """

    def __init__(self, profiles: DataFrame, percent: int) -> None:
        self._profiles, self._percent = profiles, percent
        self.cliques = self._layouts = self._constants = None
        anchors = materialize(self._find_anchors())
        oversized = materialize(_find_oversized_blocks(anchors))
        if not oversized.filter(f"load > {MAX_FACING_PARTS}").isEmpty():
            anchors = materialize(_merge_oversized_blocks(anchors, oversized))
            oversized = materialize(_find_oversized_blocks(anchors))
        if oversized.isEmpty():
            self._entries = materialize(
                _entries(anchors).selectExpr("*", "bigint(NULL) AS clique")
            )
            return
        self.cliques = materialize(
            self._find_cliques(_assign_home_blocks(anchors, oversized))
        )
        cliques = broadcast_if_small(self.cliques.drop("weight"))
        self._entries = materialize(_entries(anchors).join(cliques, "profile", "left"))
        self._split_blocks()

    def cells(self) -> DataFrame:
        """Return one row per profile and cell, sorted in partitions by `CELL_KEYS`, `part` and id.

        `n_common` counts the shingles omitted from `shingles` because the whole cell shares them.
        """
        members = self._with_sets(self._entries).withColumn("n_common", F.lit(0))
        if self._constants is not None:
            members = look_up(members, self._constants, ["origin"], "left").withColumns(
                {
                    "shingles": F.coalesce(
                        F.array_except("shingles", "common"), "shingles"
                    ),
                    "n_common": F.coalesce(F.array_size("common"), F.lit(0)),
                }
            )
        return (
            self._with_parts(members)
            .selectExpr(
                "anchor",
                "least(part, facing) AS low",
                "greatest(part, facing) AS high",
                *("earlier_anchors", "part", "clique", "profile", "weight"),
                *("n_shingles", "n_common", "shingles"),
            )
            .repartition(self._task_count(), *CELL_KEYS)
            .sortWithinPartitions(*CELL_KEYS, "part", "profile")
        )

    def _find_anchors(self) -> DataFrame:
        min_overlap = f"({self._percent:d} * n_shingles + 99) DIV 100"
        prefix_expr = (
            f"explode(slice(shingles, 1, int(n_shared - {min_overlap} + 1))) AS shingle"
        )
        postings = self._profiles.selectExpr("profile", "n_shared", prefix_expr)
        stats = postings.groupBy("shingle").agg(
            F.expr("min(profile) anchor"), F.expr("count(*) n")
        )
        return (
            look_up(postings, materialize(stats.filter("n > 1").drop("n")), ["shingle"])
            .groupBy("profile", "n_shared")
            .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
        )

    def _find_cliques(self, homes: DataFrame) -> DataFrame:
        """Assign profiles to cliques by comparing each with the centroid of its largest block.

        The centroid holds the shingles found in a majority of members. Two profiles share at least
        the centroid minus what either is missing, so they match if each stays within half of the
        allowed difference.
        """
        homes = materialize(homes.withColumnRenamed("home", "clique"))
        sizes = materialize(homes.groupBy("clique").agg(F.expr("count(*) AS members")))
        candidates = self._profiles.join(broadcast_if_small(homes), "profile")
        postings = candidates.select("clique", F.explode("shingles").alias("shingle"))
        centroids = (
            look_up(postings, sizes, ["clique"])
            .groupBy("clique", "members", "shingle")
            .count()
            .filter("2 * count > members")
            .groupBy("clique")
            .agg(F.collect_list("shingle").alias("centre"))
        )
        bound = "2L * size(array_intersect(centre, shingles)) - size(centre)"
        return (
            look_up(candidates, materialize(centroids), ["clique"])
            .filter(
                f"{100 + self._percent:d} * ({bound}) >= {2 * self._percent:d} * n_shingles"
            )
            .select("profile", "weight", "clique")
        )

    def _split_blocks(self) -> None:
        """Repeatedly split expensive blocks by signature while that reduces the row count."""
        self._layouts = pending = materialize(
            _layouts(self._entries).filter("load > 1")
        )
        while not (
            expensive := pending.filter(f"outer_parts > {MAX_FACING_PARTS}")
        ).isEmpty():
            entries = materialize(
                look_up(self._entries, expensive.select("anchor"), ["anchor"])
            )
            variation = BlockVariation(self._with_sets(entries), self._percent)
            if self._constants is None:
                self._constants = materialize(
                    variation.constants().toDF("origin", "common")
                )
            earlier_anchors = F.expr("earlier_anchors || slice(signatures, 1, rank)")
            children = materialize(
                variation.signed()
                .withColumnRenamed("anchor", "parent")
                .selectExpr("*", "posexplode(signatures) AS (rank, anchor)")
                .withColumn("earlier_anchors", earlier_anchors)
                .select("parent", *entries.columns)
            )
            layouts = materialize(_layouts(children, "parent"))
            costs = layouts.groupBy(F.expr("parent anchor")).agg(
                F.expr("sum(cost) AS split_cost")
            )
            improved = costs.join(expensive, "anchor").filter("split_cost < cost")
            to_split = materialize(improved.select("anchor"))
            if to_split.isEmpty():
                return
            children, pending = (
                look_up(df, to_split.toDF("parent"), ["parent"]).drop("parent")
                for df in (children, layouts.filter("load > 1"))
            )
            pending, to_split = materialize(pending), broadcast_if_small(to_split)
            self._entries, self._layouts = (
                materialize(
                    df.join(to_split, "anchor", "left_anti").unionByName(new_df)
                )
                for df, new_df in ((self._entries, children), (self._layouts, pending))
            )

    def _with_sets(self, entries: DataFrame) -> DataFrame:
        return self._profiles.join(
            broadcast_if_small(entries.drop("n_shared")), "profile"
        )

    def _task_count(self) -> int:
        (parts,) = _estimate_loads(self._entries).first()
        if self._layouts is not None:
            parts += (
                self._layouts.agg(F.expr("sum(greatest(cost - load, 0))")).first()[0]
                or 0
            )
        spark = self._profiles.sparkSession
        return max(
            task_count(spark), task_count(spark, min(parts / PARTS_PER_TASK, MAX_TASKS))
        )

    def _with_parts(self, members: DataFrame) -> DataFrame:
        """Assign each member a `part`; replicate it for each part it is paired with (`facing`)."""
        if self._layouts is None:
            return members.selectExpr("*", "0 AS part", "0 AS facing")
        part_expr = """if(
            clique = inner_clique,
            outer_parts + pmod(xxhash64(profile), inner_parts),
            pmod(xxhash64(profile), outer_parts)
        )"""
        paired_parts = (
            "sequence(0, outer_parts + if(clique = inner_clique, 0, inner_parts) - 1)"
        )
        return (
            look_up(members, self._layouts, ["anchor"], "left")
            .fillna({"inner_parts": 0, "outer_parts": 1})
            .filter("outer_parts > 0")
            .selectExpr(
                "*", f"{part_expr} AS part", f"explode({paired_parts}) AS facing"
            )
        )


def _entries(anchors: DataFrame) -> DataFrame:
    """Return one row per profile and block. `origin` identifies the block before any splits."""
    return anchors.selectExpr("*", "posexplode(anchors) AS (rank, anchor)").selectExpr(
        *("profile", "n_shared", "anchor", "anchor AS origin"),
        "slice(anchors, 1, rank) AS earlier_anchors",
    )


def _find_oversized_blocks(anchors: DataFrame) -> DataFrame:
    return _estimate_loads(_entries(anchors), "anchor").filter("load > 1")


def _assign_home_blocks(anchors: DataFrame, oversized: DataFrame) -> DataFrame:
    """Return each profile in an oversized block, with its largest block as `home`."""
    entries = look_up(_entries(anchors), oversized, ["anchor"])
    return entries.groupBy("profile").agg(
        F.expr("max(struct(load, anchor)).anchor AS home")
    )


def _merge_oversized_blocks(anchors: DataFrame, oversized: DataFrame) -> DataFrame:
    """Merge each oversized block into its members' dominant home block if that yields fewer pairs.

    The pair count must drop both for each block alone and for all blocks with the same target.
    """
    homes = broadcast_if_small(materialize(_assign_home_blocks(anchors, oversized)))
    df = look_up(_entries(anchors), oversized.select("anchor"), ["anchor"]).join(
        homes, "profile"
    )
    merges = materialize(
        _estimate_loads(df, "anchor", "home")
        .groupBy("anchor")
        .agg(F.expr("max(struct(load, home)) AS most"), F.expr("sum(load) AS own"))
        .join(
            broadcast_if_small(oversized.toDF("home", "other")),
            F.expr("home = most.home"),
        )
        .selectExpr(
            "*", "pow(other + own - most.load, 2) < other * other + own * own AS pays"
        )
        .selectExpr("anchor", "own", "if(pays, home, anchor) AS target")
    )
    merged = look_up(_entries(anchors), merges, ["anchor"]).select(
        "target", "profile", "n_shared"
    )
    before = merges.groupBy("target").agg(F.expr("sum(own * own) AS pairs"))
    after = _estimate_loads(merged.distinct(), "target")
    improved = after.join(before, "target").filter("load * load < pairs")
    merges = materialize(merges.join(improved, "target", "left_semi"))
    return (
        look_up(_entries(anchors), merges, ["anchor"], "left")
        .groupBy("profile", "n_shared")
        .agg(
            F.sort_array(F.collect_set(F.coalesce("target", "anchor"))).alias("anchors")
        )
    )


def _layouts(entries: DataFrame, *keys: str) -> DataFrame:
    """Compute each block's part counts and its `cost`, the total load of its cells.

    A block's largest clique gets dedicated parts, paired only with the parts of other members. A
    cell holds two parts, so a block of at most that size is not divided.
    """
    largest = (
        "max(struct(load, clique)) FILTER (WHERE clique IS NOT NULL AND load > 0.5)"
    )
    outer_load = "(load - coalesce(largest.load, 0))"
    return (
        _estimate_loads(entries, *keys, "anchor", "clique")
        .groupBy(*keys, "anchor")
        .agg(F.expr(f"{largest} AS largest"), F.expr("sum(load) AS load"))
        .selectExpr(
            *(*keys, "anchor", "load"),
            "largest.clique AS inner_clique",
            "ceil(coalesce(largest.load, 0)) AS inner_parts",
            f"ceil({outer_load} / if(load <= 2, 2, 1)) AS outer_parts",
            f"load * outer_parts + {outer_load} * inner_parts AS cost",
        )
    )


def _estimate_loads(entries: DataFrame, *keys: str) -> DataFrame:
    """Estimate each group's `load`: the number of parts its entries would fill."""
    load_expr = f"greatest(count(*) / {PART_PROFILES}, sum(n_shared) / {PART_SHINGLES})"
    return entries.groupBy(*keys).agg(F.expr(load_expr).alias("load"))
