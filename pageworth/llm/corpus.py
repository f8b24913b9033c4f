"""Read the text tables and deduplicate documents by id."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.llm.columns import unique_column_name


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `name`.parquet under `location`."""
    return spark.read.parquet(filesystem.join(location, f"{name}.parquet"))


class Corpus:
    """Documents with a unique `doc_id`, as required by every cross-document operator.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the one whose
    text sorts first (nulls last). The duplicate check reads only the id column, and texts are
    shuffled only if duplicates exist.

    Attributes:
        docs: one row per document, with all input columns.
        count: the number of documents.
    """

    def __init__(self, docs: DataFrame) -> None:
        docs = docs.filter("doc_id IS NOT NULL")
        row_count, self.count = docs.agg(
            F.count("doc_id"), F.count_distinct("doc_id")
        ).first()
        self.docs = docs if row_count == self.count else _deduplicate_by_id(docs)

    @property
    def texts(self) -> DataFrame:
        """The documents projected to `doc_id` (long) and `text` (string)."""
        return self.docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        )

    @cached_property
    def text_bytes(self) -> int:
        """The total text size in bytes, which operators use to choose their task count."""
        return self.texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    rank = unique_column_name(docs, "rank")
    w = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("text"), F.to_json(F.struct("*"))
    )
    return (
        docs.withColumn(rank, F.row_number().over(w))
        .filter(F.col(rank) == 1)
        .drop(rank)
    )
