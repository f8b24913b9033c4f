"""An exact self-join of documents on the Jaccard similarity of their word shingles.

No step drops a matching pair (a link) or emits all pairs within a group:

1. Documents with too many shingles that occur nowhere else are pruned early (`shingle_sets`).
2. Identical sets are deduplicated. Sets of equal size that differ only in unshared shingles, such
   as one template with many serial numbers, are also grouped, under the `twins` key. They have the
   same neighbors, so a single *profile* represents the group.
3. Candidate profiles are blocked into cells of bounded size, except that close variants of one text
   are known to be linked without being compared (`blocks`, `pigeonhole`).
4. Within each cell, a T-occurrence search finds every profile's neighbors (`divide_skip`). The cell
   emits only the neighbor counts and a spanning forest.
5. The forests are merged into connected components (`components`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.batches import groups
from pageworth.llm.blocks import CELL_KEYS, Blocks
from pageworth.llm.components import connected_components
from pageworth.llm.corpus import Corpus
from pageworth.llm.divide_skip import InvertedIndex
from pageworth.llm.shingle_sets import build_candidate_shingle_sets
from pageworth.operators.lookups import broadcast_if_small, find_hot_keys, look_up
from pageworth.runtime import materialize, materialize_result

_ROWS_PER_BATCH = 10_000


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `percent` %.

    A shingle is `width` consecutive words, with A-Z lowercased, compared by a 64-bit hash. A
    shorter text forms a single shingle, and long texts are not truncated.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of documents it matches directly).

    The threshold is inclusive. A null or blank text has no shingles and matches nothing. Missing
    and duplicate ids are handled as described in `Corpus`, other columns are ignored, and empty
    input returns no rows.
    """
    corpus = Corpus(docs)
    return materialize_result(
        docs.sparkSession, lambda: _compute_similarity_classes(corpus, width, percent)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `similarity_classes` cluster, unchanged."""
    corpus = Corpus(docs)

    def find_duplicate_ids() -> DataFrame:
        return (
            _compute_similarity_classes(corpus, width, percent)
            .filter("doc_id != component_id")
            .select("doc_id")
        )

    duplicate_ids = broadcast_if_small(
        materialize_result(docs.sparkSession, find_duplicate_ids)
    )
    return corpus.docs.join(
        duplicate_ids, corpus.docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_similarity_classes(corpus: Corpus, width: int, percent: int) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    sets = build_candidate_shingle_sets(corpus, width, percent)
    digest = F.when(F.col("shingles").isNotNull(), _digest("shingles"))
    sets = materialize(sets.withColumn("digest", digest), drop_shuffles=True)
    representatives = materialize(
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    distinct_sets = sets.join(
        broadcast_if_small(representatives.drop("digest")), "doc_id"
    )
    linked = materialize_result(
        sets.sparkSession, lambda: _link_distinct_sets(distinct_sets, percent)
    )
    assignments = materialize(
        representatives.join(broadcast_if_small(linked), "doc_id", "left").selectExpr(
            "digest",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    sizes = sets.select("doc_id", "n_shingles", "digest")
    return look_up(sizes, assignments, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def _link_distinct_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return `doc_id`, component `root` and matching document count `links` for each linked set."""
    shared = materialize(_filter_shared_shingles(sets, percent), drop_shuffles=True)
    profiles = shared.groupBy("twins", "n_shingles", "n_shared").agg(
        F.min("doc_id").alias("profile"),
        F.sum("copies").alias("weight"),
        F.first("shingles").alias("shingles"),
    )
    profiles = materialize(profiles, drop_shuffles=True)

    edges = materialize(_find_links(profiles, percent), drop_shuffles=True)
    totals = edges.groupBy("node").agg(F.sum("links").alias("outside"))
    totals = totals.join(
        broadcast_if_small(connected_components(edges)), "node", "left"
    )
    assignments = profiles.join(
        totals, F.col("profile") == F.col("node"), "left"
    ).selectExpr(
        "twins",
        "weight",
        f"100 * n_shared >= {percent:d} * (2 * n_shingles - n_shared) AS twins_link",
        "coalesce(root, profile) AS root",
        "coalesce(outside, 0) AS outside",
    )
    return (
        look_up(
            shared.select("doc_id", "copies", "twins"),
            materialize(assignments),
            ["twins"],
        )
        .selectExpr(
            "doc_id", "root", "outside + if(twins_link, weight - copies, 0) AS links"
        )
        .filter("links > 0")
    )


def _filter_shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Keep only shingles shared with another set, rarest first, and drop sets with too few left.

    The few posting lists that are too long for one task are salted across tasks, and all sort last.
    """
    postings = sets.select(
        "doc_id", "n_shingles", "copies", F.explode("shingles").alias("shingle")
    )
    length_expr = (
        f"if(salt IS NULL, count(*) OVER (PARTITION BY shingle, salt), {2**63 - 1})"
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("length", "shingle")))["shingle"]
    return (
        postings.join(find_hot_keys(postings, ["shingle"]), "shingle", "left")
        .withColumn("salt", F.pmod(F.xxhash64("doc_id"), "_salts"))
        .withColumn("length", F.expr(length_expr))
        .filter("length > 1")
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(by_rarity.alias("shingles"), F.count("*").alias("n_shared"))
        .filter(f"100 * n_shared >= {percent:d} * n_shingles")
        .withColumn("twins", _digest("n_shingles", "shingles"))
    )


def _find_links(profiles: DataFrame, percent: int) -> DataFrame:
    """Return edges from a profile (`node`) to a connected `other`, with a partial `links` count."""
    blocks = Blocks(profiles, percent)
    search = partial(_search_cells, percent=percent)
    edges = blocks.cells().mapInArrow(search, "node long, other long, links long")
    if blocks.cliques is None:
        return edges
    totals = blocks.cliques.groupBy("clique").agg(
        F.min("profile").alias("other"), F.sum("weight").alias("total")
    )
    members = look_up(blocks.cliques, materialize(totals), ["clique"])
    return edges.union(members.selectExpr("profile", "other", "total - weight"))


def _search_cells(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        _search_cell(cell, percent) for cell in groups(batches, CELL_KEYS)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T.copy()), ["node", "other", "links"]
        )


def _search_cell(cell: pa.RecordBatch, percent: int) -> list[list[int]]:
    """Return each linked profile, its local component's smallest id and its total neighbor weight.

    Two profiles may share several blocks. They are compared only in the first, and are skipped
    entirely if they belong to the same clique.
    """
    profiles, weights, sizes, parts = (
        cell[name].to_numpy() for name in ("profile", "weight", "n_shingles", "part")
    )
    shingles = cell["shingles"]
    anchors = cell["earlier_anchors"]
    index = InvertedIndex(
        shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
    )
    flat_anchors = anchors.flatten().to_numpy()
    anchor_rows = pc.list_parent_indices(anchors).to_numpy()
    cliques = cell["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    low, high, n_common = (
        cell[name][0].as_py() for name in ("low", "high", "n_common")
    )
    first_query = 1 if low == high else np.count_nonzero(parts == low)

    roots = profiles.copy()
    link_counts = np.zeros(len(cell), np.int64)
    for query in range(first_query, len(cell)) if first_query else ():
        candidate_sizes = sizes[: query if low == high else first_query]
        min_overlap = (
            -(-percent * (sizes[query] + candidate_sizes) // (100 + percent)) - n_common
        )
        if cliques[query] >= 0:
            min_overlap[cliques[: len(candidate_sizes)] == cliques[query]] = (
                sizes[query] + 1
            )
        if len(flat_anchors):
            compared_rows = anchor_rows[
                np.isin(flat_anchors, flat_anchors[anchor_rows == query])
            ]
            min_overlap[compared_rows[compared_rows < len(candidate_sizes)]] = (
                sizes[query] + 1
            )
        neighbors = index.search(query, np.maximum(min_overlap, 1))
        if n_common:
            neighbors = np.union1d(neighbors, np.flatnonzero(min_overlap <= 0))
        if len(neighbors):
            link_counts[neighbors] += weights[query]
            link_counts[query] += weights[neighbors].sum()
            roots_to_merge = roots[np.append(neighbors, query)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.column_stack([profiles, roots, link_counts])[link_counts > 0].tolist()


def _digest(*columns: str) -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )
