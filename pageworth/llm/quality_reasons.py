"""Explain quality classifier scores per document and summarize rejections per corpus subset."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.boosted_trees import Forest
from pageworth.llm.columns import (
    bind,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from pageworth.llm.quality_classifier import (
    STATISTICS,
    to_feature_matrix,
    document_statistics,
)

STATISTIC_NAMES = ["/".join(filter(None, statistic)) for statistic in STATISTICS]


def with_feature_contributions(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add `score` (as in `with_quality_score`) and `reasons` in a single pass with no shuffle.

    `reasons` lists each feature's name (`statistic`), `value` and contribution to the log-odds
    (`effect`), sorted by ascending contribution and then by name. The contributions plus
    `forest.prior` sum to the log-odds of the score.

    Existing columns with the same names are overwritten. Null text is treated as empty. Rows are
    scored independently, regardless of id or length, so duplicates are preserved and empty input
    produces empty output.
    """

    def explain_batch(statistics: pa.Array) -> pa.Array:
        features = to_feature_matrix(statistics)
        contributions = pa.FixedSizeListArray.from_arrays(
            forest.effects(features).ravel(), len(STATISTIC_NAMES)
        )
        fields = pa.array(forest.probabilities(features)), contributions.cast(
            pa.list_(pa.float64())
        )
        return pa.StructArray.from_arrays(fields, ["score", "effects"])

    def build_reason(contribution: Column, index: Column) -> Column:
        statistic = F.lit(STATISTIC_NAMES)[index]
        value = F.col(features_col)[index]
        return F.struct(
            contribution.alias("effect"),
            statistic.alias("statistic"),
            value.alias("value"),
        )

    def rank_reasons(prediction: Column) -> Column:
        reasons = F.sort_array(F.transform(prediction["effects"], build_reason))
        return F.struct(prediction["score"].alias("score"), reasons.alias("reasons"))

    features_col = unique_column_name(docs, "statistics")
    features_df = with_struct_fields(
        docs, F.struct(document_statistics().alias(features_col))
    )
    prediction = F.arrow_udf(explain_batch, "score double, effects array<double>")(
        features_col
    )
    return with_struct_fields(features_df, bind(prediction, rank_reasons)).drop(
        features_col
    )


def rejection_reasons(
    docs: DataFrame, forest: Forest, cutoff: float = 0.5, part: Column | str = "source"
) -> DataFrame:
    """Aggregate documents scoring below `cutoff` by `part` and lowest-contributing `statistic`.

    Each group has a document count (`rejected`), the feature's `mean_value` and `mean_effect`, and
    an `example`: the id of the document with the lowest contribution, ties broken by smallest id.

    A null `part` is treated as an empty string. Duplicate rows and rows with null ids are counted,
    but a null id is never chosen as the example. Text is handled as in
    `with_feature_contributions`. Only partial aggregates are shuffled.
    """
    part = F.col(part) if isinstance(part, str) else part
    docs = docs.select(
        "doc_id", "text", text_or_empty(part.cast("string")).alias("part")
    )
    min_effect_sql = "min(struct(effect, doc_id)) FILTER (WHERE doc_id IS NOT NULL)"
    return (
        with_feature_contributions(docs, forest)
        .filter(F.col("score") < cutoff)
        .selectExpr("doc_id", "part", "inline(slice(reasons, 1, 1))")
        .groupBy("part", "statistic")
        .agg(
            F.expr("count(*) AS rejected"),
            F.expr("avg(value) AS mean_value"),
            F.expr("avg(effect) AS mean_effect"),
            F.expr(f"({min_effect_sql}).doc_id AS example"),
        )
    )
