"""Train a quality classifier on labeled documents and use it to score a corpus.

Built-in Spark expressions extract a few numeric features from each full text. The features need no
vocabulary, so they work for any whitespace-delimited language. Only the features are sent to
Python, where boosted trees score them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.boosted_trees import BoostingParams, Forest, fit_forest
from pageworth.llm.columns import (
    bind,
    indices,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    words,
)
from pageworth.llm.corpus import Corpus
from pageworth.operators.lookups import broadcast_if_small
from pageworth.runtime import materialize, scratch_scope

# Features as (numerator, denominator) pairs. The denominator is None for raw counts.
STATISTICS = (
    ("distinct_pairs", "pairs"),
    ("capitals", "word_chars"),
    ("symbols", "words"),
    ("short_words", "words"),
    ("distinct_words", "words"),
    ("distinct_lines", "lines"),
    ("word_chars", "words"),
    ("digits", "word_chars"),
    ("pauses", "words"),
    ("exclamations", "words"),
    ("finished_lines", "lines"),
    ("words", "lines"),
    ("word_chars", "chars"),
    ("longest_word", None),
    ("words", None),
)

_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{Nd}",
    "pauses": "[.,;:]",
    "exclamations": "[!?]",
    "symbols": r"[^\p{L}\p{M}\p{N}.,;:!?'’\"()-]",
}


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_documents: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a binary classifier for `label_col` (0 or 1), joining `labels` to `docs` on `doc_id`.

    Trains on at most `sample_documents` labeled documents, sampled by id hash. Spark extracts
    features from the full texts, and the trees are fitted on the driver. The model is independent
    of row order and partitioning.

    Labels other than 0 or 1, or with no matching document, are ignored. Multiple labels for one
    document are averaged into a single example. With no training data, every score is 0.5.
    See `Corpus` for how null and duplicate document ids are handled. Other columns are ignored.
    """
    if sample_documents < 1:
        raise ValueError("sample_documents must be positive")
    texts = Corpus(docs).texts
    targets = (
        labels.select("doc_id", labels[label_col].cast("double").alias("target"))
        .filter("target IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
        .join(texts.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    with scratch_scope():
        sampled_targets = materialize(
            targets.orderBy(F.xxhash64("doc_id")).limit(sample_documents)
        )
        sample = texts.join(broadcast_if_small(sampled_targets), "doc_id")
        sample = sample.select(
            "doc_id", "target", document_statistics().alias("row")
        ).toArrow()
    sample = sample.sort_by("doc_id")
    features = to_feature_matrix(sample["row"].combine_chunks())
    return fit_forest(features, sample["target"].to_numpy(), boosting_params)


def with_quality_score(
    docs: DataFrame, forest: Forest, cutoff: float = 0.5
) -> DataFrame:
    """Score the full `text` of each row in one pass with no shuffle. No other column is used.

    Adds or overwrites `score`, the probability of label 1, and `predicted`, which is 1 when
    `score >= cutoff` and 0 otherwise.

    Null text is scored as an empty string. Rows are processed independently regardless of id or
    length, so duplicates are preserved and empty input returns no rows.
    """

    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(to_feature_matrix(features)))

    features_col = unique_column_name(docs, "statistics")
    with_features = with_struct_fields(
        docs, F.struct(document_statistics().alias(features_col))
    )
    probability = F.arrow_udf(score, "double")(features_col)
    scored = with_struct_fields(
        with_features, F.struct(probability.alias("score"))
    ).drop(features_col)
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def document_statistics(text: Column | str = "text") -> Column:
    """Compute `STATISTICS` as an array of doubles. A ratio with a zero denominator is 0."""
    text = text_or_empty(text)

    def compute_ratios(counts: Column) -> Column:
        return F.array(
            *(
                counts[numerator]
                / (F.greatest(counts[denominator], F.lit(1)) if denominator else 1)
                for numerator, denominator in STATISTICS
            )
        )

    parts = F.struct(
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Most characters match none of the character classes, so strip them once before counting.
        F.regexp_replace(text, r"[a-z\s]+", "").alias("marks"),
        F.length(text).alias("chars"),
    )
    return bind(bind(parts, _compute_counts), compute_ratios)


def to_feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert a batch of `document_statistics` arrays to a matrix with one row per document."""
    return features.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_counts(parts: Column) -> Column:
    tokens, lines = parts["words"], parts["lines"]
    bigram_hashes = F.transform(
        indices(F.size(tokens) - 1), lambda i: F.xxhash64(tokens[i], tokens[i + 1])
    )
    counts = {
        "chars": parts["chars"],
        "words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "distinct_words": F.size(F.array_distinct(tokens)),
        "short_words": F.size(F.filter(tokens, lambda word: F.length(word) <= 3)),
        "longest_word": F.coalesce(
            F.array_max(F.transform(tokens, F.length)), F.lit(0)
        ),
        "pairs": F.greatest(F.size(tokens) - 1, F.lit(0)),
        "distinct_pairs": F.size(F.array_distinct(bigram_hashes)),
        "lines": F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)),
        "finished_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
    }
    for name, pattern in _CHARACTER_CLASSES.items():
        counts[name] = F.regexp_count(parts["marks"], F.lit(pattern))
    return F.struct(*(count.alias(name) for name, count in counts.items()))


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r\"')")), F.lit(1)).isin(".", "!", "?")
