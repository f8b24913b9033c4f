"""Queries that run each operator with its production settings on the tables in a folder.

Text and token ids are reduced to checksums here so that runs are cheap to compare. The underlying
operators return the full values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.llm.columns import text_or_empty, words
from pageworth.llm.corpus import read_table
from pageworth.llm.decontamination import find_leaks
from pageworth.llm.fill_in_middle import restore_text, with_infilling
from pageworth.llm.filter_audit import CrossDocumentFilter, audit_filters
from pageworth.llm.jaccard_join import similarity_classes
from pageworth.llm.language_id import fit_language_tagger, with_language
from pageworth.llm.licenses import with_licenses
from pageworth.llm.packing import pack_documents
from pageworth.llm.quality import with_quality
from pageworth.llm.quality_classifier import fit_quality_classifier, with_quality_score
from pageworth.llm.sharding import assign_shards
from pageworth.llm.substring_dedup import remove_repeated_passages
from pageworth.llm.token_files import read_token_files, write_token_files
from pageworth.llm.tokens import ID_TYPE
from pageworth.runtime import output_folder


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Return the benchmark items found in each document and their positions."""
    docs, benchmark_items = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark_items)


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return the licenses declared in each document and the matching sentences."""
    return with_licenses(read_table(spark, location, "documents")).select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return pack_documents(
        read_table(spark, location, "documents"), capacity=2048
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count at 90% 3-word shingle similarity."""
    return similarity_classes(
        read_table(spark, location, "documents"), width=3, percent=90
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, with a third `held_out` of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, location, "documents")
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    tagged_df = with_language(docs, fit_language_tagger(docs.filter("NOT held_out")))
    return tagged_df.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards.

    The sharding strategy (`law`) balances shards by bytes. Adding a shard shifts every boundary,
    so there is no incremental reassignment and `grown_shard` is always null.
    """
    return assign_shards(read_table(spark, location, "documents"), shards=40).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return quality metrics and filter results. `base_failed` means too short or repetitive."""
    return with_quality(read_table(spark, location, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(["words", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def stored_tokens(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write token files to `output`/tokens, then read them back and summarize each document."""
    folder = output_folder(spark, output, "tokens")
    write_token_files(read_table(spark, location, "documents"), folder)
    return read_token_files(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"octet_length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a hash of each remaining text."""
    return remove_repeated_passages(
        read_table(spark, location, "documents"), width=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", words()), 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """Audit every ordering of five filters per source, measuring losses against `labels`.

    The filters reject documents that are short (A), have few distinct words (B), have many
    uppercase letters (C), contain a symbol (D), or duplicate an earlier document (E).
    """
    docs, labels = (
        read_table(spark, location, name) for name in ("documents", "labels")
    )
    text, doc_words = text_or_empty(), words()
    filters = {
        "A": F.size(doc_words) < 200,
        "B": F.size(F.array_distinct(doc_words)) < F.size(doc_words) / 2,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") * 50
        > F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": CrossDocumentFilter.REPEATED_TEXT,
    }
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return audit_filters(docs, filters, "source", labels, losses, separator="").select(
        *(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
        ),
        *(*losses, "shapley"),
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of high quality. A fifth are `held_out` for evaluation."""
    docs, labels = (
        read_table(spark, location, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    forest = fit_quality_classifier(docs, labels.filter(~held_out))
    scored_df = with_quality_score(docs, forest, cutoff=0.3)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def infilled_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return line-level fill-in-the-middle splits with hashes of the output and restored text."""
    return with_infilling(read_table(spark, location, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
