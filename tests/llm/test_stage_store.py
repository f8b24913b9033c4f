"""Tests that stored stage results are reused only if complete and built from the same input."""

import pytest

from pageworth.llm.stage_store import StageStore
from tests.compare import collect_sorted_rows
from tests.llm.made_up import make_documents, with_extra_columns

STAGE_NAMES = ["first", "second"]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "documents")
    with_extra_columns(
        make_documents(spark, ["a", None, "b"]), "_metadata", "file_name"
    ).write.parquet(path)
    return path


@pytest.mark.parametrize("kept", ["doc_id > 0", "false"])
def test_resumed_run_reads_completed_stage(spark, table, tmp_path, kept):
    docs = spark.read.parquet(table)
    store_dir = str(tmp_path / "my stäges [1]")
    StageStore(spark, store_dir, STAGE_NAMES, [docs]).write("first", docs.filter(kept))

    resumed_store = StageStore(
        spark, store_dir, STAGE_NAMES, [spark.read.parquet(table)]
    )
    assert resumed_store.read("first").dtypes == docs.dtypes
    assert collect_sorted_rows(resumed_store.read("first")) == collect_sorted_rows(
        docs.filter(kept)
    )
    assert resumed_store.path("second") is None


def test_uncommitted_attempt_is_ignored_but_not_deleted(spark, table, tmp_path):
    docs = spark.read.parquet(table)
    uncommitted_dir = tmp_path / "stages" / "first" / "attempt-0"
    store = StageStore(spark, str(tmp_path / "stages"), STAGE_NAMES, [docs])
    docs.limit(1).write.parquet(str(uncommitted_dir))
    with pytest.raises(ValueError, match="no result"):
        store.read("first")

    store.write("first", docs)
    assert collect_sorted_rows(store.read("first")) == collect_sorted_rows(docs)
    assert uncommitted_dir.exists()


def test_rejects_mismatched_stages_changed_input_and_unrelated_directories(
    spark, table, tmp_path
):
    docs = spark.read.parquet(table)
    store_dir = str(tmp_path / "stages")
    StageStore(spark, store_dir, STAGE_NAMES, [docs])
    for path, stage_names in [(store_dir, STAGE_NAMES[::-1]), (table, STAGE_NAMES)]:
        with pytest.raises(ValueError, match="neither empty nor"):
            StageStore(spark, path, stage_names, [docs])

    docs.limit(1).write.mode("append").parquet(table)
    with pytest.raises(ValueError, match="neither empty nor"):
        StageStore(spark, store_dir, STAGE_NAMES, [spark.read.parquet(table)])
