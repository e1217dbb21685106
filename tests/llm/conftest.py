import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(medium_data):
    """The medium dataset's documents keyed by ID, read without Spark."""
    documents = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in documents}


@pytest.fixture
def small_salts(monkeypatch):
    """Lower the salting threshold so that a key with a few dozen rows counts as a hot key."""
    monkeypatch.setattr("cowatch.plans.salting.ROWS_PER_SALT", 20)
