"""Tests for boosted trees against exhaustive split search, and for held-out classifier accuracy."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageworth.llm import queries
from pageworth.llm.boosted_trees import BoostingParams, fit_forest
from pageworth.llm.corpus import read_table
from pageworth.llm.quality_classifier import (
    STATISTICS,
    document_statistics,
    fit_quality_classifier,
    with_quality_score,
)
from pageworth.sources.literals import literal_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents_from_rows,
    make_documents,
    get_executed_plan,
    make_sentence,
    with_extra_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def plain_statistics(text: str | None) -> list[float]:
    words = split_words(text)
    word_chars = "".join(words)
    bigrams = list(zip(words, words[1:]))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = {
        "chars": len(text or ""),
        "words": len(words),
        "word_chars": len(word_chars),
        "distinct_words": len(set(words)),
        "short_words": sum(len(word) <= 3 for word in words),
        "longest_word": max(map(len, words), default=0),
        "pairs": len(bigrams),
        "distinct_pairs": len(set(bigrams)),
        "lines": len(lines),
        "distinct_lines": len(set(lines)),
        "finished_lines": sum(
            line.rstrip(" \t\r\"')").endswith(tuple(".!?")) for line in lines
        ),
        "capitals": sum(map(str.isupper, word_chars)),
        "digits": sum(map(str.isdecimal, word_chars)),
        "pauses": sum(char in ".,;:" for char in word_chars),
        "exclamations": sum(char in "!?" for char in word_chars),
        "symbols": sum(
            not (char.isalnum() or char in ".,;:!?'’\"()-́") for char in word_chars
        ),
    }
    return [
        counts[numerator] / max(counts.get(denominator, 1), 1)
        for numerator, denominator in STATISTICS
    ]


def fit_reference_boosting(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> np.ndarray:
    """Fit boosted trees by exhaustive split search and return training-set probabilities."""

    def score_node(rows):
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + params.penalty)

    def grow_tree(rows, depth):
        left_masks = [
            column[rows] <= value
            for column in features.T
            for value in np.unique(column)
        ]
        splits = [(rows[mask], rows[~mask]) for mask in left_masks]
        splits = [
            pair for pair in splits if min(map(len, pair)) >= params.min_leaf_rows
        ]
        gains = [
            round(score_node(left) + score_node(right) - score_node(rows), 9)
            for left, right in splits
        ]
        if depth == params.depth or max(gains, default=0) <= 0:
            logits[rows] -= (
                params.rate
                * gradient[rows].sum()
                / (hessian[rows].sum() + params.penalty)
            )
            return
        for child in splits[gains.index(max(gains))]:
            grow_tree(child, depth + 1)

    logits = np.full(
        len(labels), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )
    for _ in range(params.trees):
        probs = 1 / (1 + np.exp(-logits))
        gradient, hessian = probs - labels, probs * (1 - probs)
        grow_tree(np.arange(len(labels)), 0)
    return 1 / (1 + np.exp(-logits))


def make_labeled_texts(count: int) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, quality) rows, corrupting every third text in one of three ways."""
    rng, rows = random.Random(count), []
    for doc_id in range(count):
        text = make_sentence(doc_id, rng.randrange(30, 200))
        corrupted = rng.choice([text.upper(), text.replace(" ", "$$ "), text[:20] * 30])
        rows.append((doc_id, text if doc_id % 3 else corrupted, int(doc_id % 3 > 0)))
    return rows


def test_forest_matches_exhaustive_split_search_with_one_bin_per_value():
    rng = np.random.default_rng(1)
    features = rng.integers(12, size=(300, 4)).astype(float)
    labels = (
        (features[:, 0] > 4) ^ (features[:, 2] > 7) ^ (rng.random(300) < 0.1)
    ).astype(float)
    params = BoostingParams(trees=8, depth=3, feature_share=1)
    expected = fit_reference_boosting(features, labels, params)
    assert fit_forest(features, labels, params).probabilities(
        features
    ) == pytest.approx(expected)


def test_forest_matches_per_row_traversal_and_learns_circular_boundary():
    features = np.random.default_rng(2).normal(size=(6000, 3))
    labels = (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(float)
    forest = fit_forest(features[:3000], labels[:3000], BoostingParams(bins=32))

    def traverse(row, node_id):
        feature, threshold, left, value = forest.nodes[node_id]
        return (
            value
            if left == node_id
            else traverse(row, left + (row[feature] > threshold))
        )

    probs = forest.probabilities(features[3000:])
    logits = [
        forest.base + sum(traverse(row, root) for root in forest.roots)
        for row in features[3000::40]
    ]
    assert probs[::40] == pytest.approx(1 / (1 + np.exp(-np.array(logits))))
    assert np.mean((probs > 0.5) == labels[3000:]) > 0.96
    splits = forest.nodes[np.isfinite(forest.nodes["threshold"])]
    assert len(set(splits["threshold"][splits["feature"] == 0])) < 32


def test_statistics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        'A "b."\nA "b."\n\n12 #x!\r\nend',
        make_sentence(1, 200_000) + " END?",
    ]
    actual = make_documents(spark, texts).select("doc_id", document_statistics())
    assert_same_rows(actual, list(enumerate(map(plain_statistics, texts))))


def test_training_on_bounded_sample_is_independent_of_partitioning(
    spark, stored_tables
):
    rows = make_labeled_texts(300)
    labels = literal_rows(
        spark, [(doc_id, label) for doc_id, _, label in rows[:200]], LABEL_SCHEMA
    )
    results = []
    for partitions in (1, 7):
        docs = make_documents(spark, [text for _, text, _ in rows], partitions)
        forest = fit_quality_classifier(
            docs, labels.repartition(partitions), sample_documents=120
        )
        results.append(
            collect_sorted_rows(with_quality_score(docs, forest).drop("text"))
        )
    assert results[0] == results[1]
    assert [count for _, count in stored_tables] == [120, 120]
    assert {doc_id: predicted for doc_id, _, predicted in results[0]} == {
        doc_id: label for doc_id, _, label in rows
    }


def test_handles_invalid_labels_edge_case_texts_duplicates_column_collisions_and_empty_input(
    spark, large_tables
):
    rows = make_labeled_texts(40)
    docs = documents_from_rows(spark, [row[:2] for row in rows])
    valid_labels = [(doc_id, label) for doc_id, _, label in rows]
    forest = fit_quality_classifier(
        docs, literal_rows(spark, valid_labels, LABEL_SCHEMA)
    )

    invalid_labels = [(None, 1), (1, None), (2, 7), (999, 0)]
    labels = with_extra_columns(
        literal_rows(spark, valid_labels * 2 + invalid_labels, LABEL_SCHEMA),
        "target",
        "text",
    )
    edge_case_docs = documents_from_rows(
        spark, [(None, text) for text in EDGE_CASE_TEXTS]
    )
    dirty_docs = with_extra_columns(
        docs.union(docs).union(edge_case_docs), "score", "predicted", "quality", "row"
    )
    assert (
        fit_quality_classifier(dirty_docs, labels).nodes.tolist()
        == forest.nodes.tolist()
    )

    scored = with_quality_score(dirty_docs, forest)
    assert scored.columns == dirty_docs.columns
    scores = [(row.text or "", row.score) for row in scored.collect()]
    assert len(scores) == 80 + len(EDGE_CASE_TEXTS) and len(set(scores)) == len(
        dict(scores)
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert with_quality_score(dirty_docs.limit(0), forest).collect() == []


def test_scores_fall_back_to_prior_for_empty_or_single_class_training_data(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    labels = literal_rows(spark, [(0, 0), (3, 0)], LABEL_SCHEMA)
    for fit_args in ((docs.limit(0), labels), (docs, labels.limit(0))):
        scored = with_quality_score(docs, fit_quality_classifier(*fit_args), cutoff=0.5)
        assert collect_sorted_rows(scored.select("score", "predicted").distinct()) == [
            (0.5, 1)
        ]
    scored = with_quality_score(docs, fit_quality_classifier(docs, labels))
    assert scored.filter("score > 0.2").isEmpty()


def test_query_is_accurate_without_label_leakage(spark, site, tmp_path):
    result = queries.quality_scores(spark, site)
    labels = read_table(spark, site, "labels")
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    rows = collect_sorted_rows(result)
    assert len(rows) == read_table(spark, site, "documents").count()
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 5 == 0,
            score >= 0.3,
        )
    evaluation = (
        result.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .avg("predicted")
    )
    positive_rates = dict(evaluation.collect())
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.97

    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    texts = read_table(spark, site, "documents").select("doc_id", "text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == rows
