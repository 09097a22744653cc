"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gridlark.llm.tasks import join_small_lookup


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a multi-partition DataFrame of ``doc_id`` and ``text`` from texts."""
    return lambda texts: table(
        enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


@pytest.fixture(scope="session")
def corpus(small_dir):
    """Return the rows of the smallest sample corpus, sorted by ``doc_id``."""
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture
def nothing_broadcast(monkeypatch):
    """Disable broadcasting so that every lookup uses the salted shuffle join meant for large tables."""
    monkeypatch.setitem(join_small_lookup.keywords, "broadcast_bytes", -1)
    monkeypatch.setitem(join_small_lookup.keywords, "rows_per_task", 4)
