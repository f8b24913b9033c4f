"""Cutoff evaluation and model persistence for a fitted quality classifier."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.llm.boosted_trees import NODE_DTYPE, Forest
from pageworth.llm.quality_classifier import STATISTICS
from pageworth.operators.lookups import broadcast_if_small
from pageworth.runtime import materialize, union_all
from pageworth.sources.literals import literal_rows

_MODEL_SCHEMA = (
    "statistics string, base double, depth int, roots array<long>, "
    "feature array<int>, threshold array<double>, left array<int>, value array<double>"
)


def evaluate_cutoffs(
    scored: DataFrame, labels: DataFrame, label_col: str = "quality", steps: int = 100
) -> DataFrame:
    """Compute retention, precision and recall for each `cutoff` from 0 to 1 in `steps` increments.

        kept, kept_share: count and fraction of documents with `score >= cutoff`, labeled or not.
        good_kept, bad_kept: counts of retained documents with label 1 and with label 0.
        precision, recall: `good_kept` over retained labeled documents, and over all positives.

    Use held-out `labels`, or the metrics will be optimistic. Labels other than 0 or 1, or with no
    matching document, are ignored. A document with both labels counts as a positive and a negative.
    Every row of `scored` with a non-null score counts as a document, even if its id is null. Other
    columns are ignored, and a ratio with a zero denominator is null. Only the per-step aggregates
    are moved to a single partition.
    """
    if steps < 1:
        raise ValueError("steps must be positive")
    label_flags = [
        F.max(labels[label_col].cast("double").eqNullSafe(value).cast("long"))
        for value in (1, 0)
    ]
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(*label_flags).toDF("doc_id", "good", "bad")
    )
    # Floating-point error can push the product across a cutoff, so compare to the cutoff directly.
    nearest_step = F.round(F.col("score") * steps).cast("long")
    step = nearest_step - (F.col("score") < nearest_step / steps).cast("long")
    binned = (
        scored.filter("score IS NOT NULL")
        .select("doc_id", step.alias("step"), F.lit(1).alias("docs"))
        .join(broadcast_if_small(doc_labels), "doc_id", "left")
    )
    count_cols = ("docs", "good", "bad")
    all_steps = scored.sparkSession.range(steps + 1).toDF("step")
    step_counts = (
        union_all(binned, all_steps)
        .groupBy("step")
        .sum(*count_cols)
        .toDF("step", *count_cols)
    )
    cumulative_window = Window.orderBy(F.desc("step"))
    retained, true_positives, false_positives = (
        F.sum(name).over(cumulative_window) for name in count_cols
    )
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return step_counts.fillna(0).select(
        (F.col("step") / steps).alias("cutoff"),
        retained.alias("kept"),
        F.try_divide(retained, F.sum("docs").over(total_window)).alias("kept_share"),
        true_positives.alias("good_kept"),
        false_positives.alias("bad_kept"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, F.sum("good").over(total_window)).alias("recall"),
    )


def write_classifier(spark: SparkSession, forest: Forest, path: str) -> None:
    """Save the model as a single Parquet row in the new directory `path`, on any filesystem."""
    arrays = (forest.roots, *(forest.nodes[name] for name in NODE_DTYPE.names))
    row = (
        json.dumps(STATISTICS),
        forest.base,
        forest.depth,
        *(array.tolist() for array in arrays),
    )
    literal_rows(spark, [row], _MODEL_SCHEMA).write.parquet(path)


def read_classifier(spark: SparkSession, path: str) -> Forest:
    """Load a saved model with identical scores. Fails if its features don't match `STATISTICS`."""
    model = (
        spark.read.schema(_MODEL_SCHEMA).parquet(filesystem.escape_glob(path)).first()
    )
    if model is None or model.statistics != json.dumps(STATISTICS):
        raise ValueError(
            f"{path} holds no classifier over the present statistics; fit it again"
        )
    nodes = np.array(list(zip(*(model[name] for name in NODE_DTYPE.names))), NODE_DTYPE)
    return Forest(model.base, nodes, np.array(model.roots, np.int64), model.depth)
