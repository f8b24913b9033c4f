"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the full output of the previous stage, and the input table
directory. Every stage except the last preserves its input columns, including any extra ones.
All stages return an empty result for empty input.

The first stage drops null, empty and very short texts. The second drops rows with a null `doc_id`
and collapses rows that share an id into one document. Nulls in other columns pass through.

Stages never truncate long texts, and they restore any session config that they change.

To run as a resumable job: `spark-submit corpus_pipeline.py TABLES STORE`.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.llm.corpus import read_table
from pageworth.llm.decontamination import MatchConfig, drop_contaminated
from pageworth.llm.jaccard_join import drop_near_duplicates
from pageworth.llm.packing import pack_documents
from pageworth.llm.quality import STOP_WORDS, THRESHOLDS, filter_by_quality
from pageworth.llm.stage_store import StageStore
from pageworth.llm.substring_dedup import keep_first_passages
from pageworth.llm.tokens import tokenizer_path
from pageworth.runtime import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    session_option,
)
from pageworth.session import build_session

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
PASSAGE_WORDS = 20
MATCHING = MatchConfig()
SEQUENCE_LENGTH = 2048

# An executor holds several off-heap copies of each Arrow batch. The limit is just under 4 MiB
# because Arrow doubles its buffers and only closes a batch after it exceeds the limit.
ARROW_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "3900000"


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Drop documents that fail a quality rule. Long texts are evaluated in full.

    A text must contain some `stop_words` to pass, so they must cover every language to be retained.
    """
    return filter_by_quality(docs, THRESHOLDS, stop_words)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Long texts are hashed in chunks."""
    with _limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs, SHINGLE_WORDS, SIMILARITY_PERCENT)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that become empty.

    Long texts are hashed in overlapping chunks, so duplicates at chunk boundaries are not missed.
    """
    with _limit_arrow_batch_size(spark):
        deduped_df = keep_first_passages(docs, PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), MATCHING)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences. Long texts fill multiple sequences."""
    packed_df = pack_documents(docs, SEQUENCE_LENGTH, tokenizer)
    if spark.conf.get(ARROW_BATCH_OPTION) == ARROW_BATCH_BYTES:
        return packed_df
    # When called standalone, materialize now: the limit would be reset before the caller's action.
    with _limit_arrow_batch_size(spark):
        return materialize(packed_df, drop_shuffles=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    stop_words: Collection[str] = STOP_WORDS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table, materializing each as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    with _limit_arrow_batch_size(spark):
        for _, stage in _configure_stages(stop_words, tokenizer):
            docs = checkpointer.advance(stage, spark, docs, sf_dir)
    return docs


def run_with_checkpoints(
    spark: SparkSession,
    sf_dir: str,
    checkpoint_dir: str,
    stop_words: Collection[str] = STOP_WORDS,
    tokenizer: str | None = None,
) -> StageStore:
    """Like `run`, but save each stage to `checkpoint_dir` and resume from the latest checkpoint.

    Only the latest checkpoint is read, so earlier ones can safely be deleted. A directory created
    with different thresholds, stop words or tokenizer is rejected.
    """
    docs, benchmark_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    stage_names = [name for name, _ in STAGES]
    tokenizer_hash = hashlib.sha256(
        Path(tokenizer_path(tokenizer)).read_bytes()
    ).hexdigest()
    params = (
        THRESHOLDS,
        SHINGLE_WORDS,
        SIMILARITY_PERCENT,
        PASSAGE_WORDS,
        MATCHING,
        SEQUENCE_LENGTH,
    )
    settings = [params, sorted(stop_words), tokenizer_hash]
    store = StageStore(
        spark, checkpoint_dir, stage_names, [docs, benchmark_df], settings
    )
    num_completed = max(
        (i for i, name in enumerate(stage_names, 1) if store.path(name)), default=0
    )
    if num_completed:
        docs = store.read(stage_names[num_completed - 1])
    for name, stage in _configure_stages(stop_words, tokenizer)[num_completed:]:
        with scratch_scope(), _limit_arrow_batch_size(spark):
            store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return store


def main(argv: Sequence[str] | None = None) -> None:
    """Run the remaining stages and print each stored stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "store", help="folder for the stages' results; give it again to resume"
    )
    parser.add_argument(
        "--stop-words", type=Path, help="text file with those of more languages"
    )
    parser.add_argument(
        "--tokenizer", help="tokenizer file, at this path on every machine"
    )
    args = parser.parse_args(argv)
    extra_words = (
        args.stop_words.read_text(encoding="utf-8").split() if args.stop_words else ()
    )
    stage_args = STOP_WORDS.union(extra_words), args.tokenizer
    store = run_with_checkpoints(build_session(), args.tables, args.store, *stage_args)
    for name, _ in STAGES:
        if path := store.path(name):
            print(name, store.read(name).count(), path, sep="\t")


def _configure_stages(
    stop_words: Collection[str], tokenizer: str | None
) -> list[tuple[str, Callable]]:
    stage_kwargs = {
        filter_quality: {"stop_words": stop_words},
        pack: {"tokenizer": tokenizer},
    }
    return [
        (name, partial(stage, **stage_kwargs.get(stage, {}))) for name, stage in STAGES
    ]


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    return session_option(spark, ARROW_BATCH_OPTION, ARROW_BATCH_BYTES)


if __name__ == "__main__":
    main()
