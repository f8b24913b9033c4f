import pytest

from pageworth import runtime
from pageworth.llm import parcels
from tests.llm.made_up import get_executed_plan


@pytest.fixture
def two_hops(monkeypatch):
    """Force the two-stage shuffle used for very large corpora, with several buckets per task."""
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 1)
    monkeypatch.setattr(parcels, "MAX_TASKS", 5)


@pytest.fixture
def stored_tables(monkeypatch):
    """Record the executed plan and row count of every temporary table written during a test."""
    original_store, writes = runtime._store, []

    def store_and_record(df, directory):
        stored_df = original_store(df, directory)
        writes.append((get_executed_plan(df), stored_df.count()))
        return stored_df

    monkeypatch.setattr(runtime, "_store", store_and_record)
    return writes
