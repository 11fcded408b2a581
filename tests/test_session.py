"""Settings that keep tasks and Python batches small on large inputs."""

import pytest

from loomkit import session
from loomkit.plans.basket import queries as basket

FIRST = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def own_session(spark):
    """A session whose settings no other test sees."""
    return spark.newSession()


def test_tasks_grow_in_number_with_the_rows(own_session):
    before = own_session.conf.get(MERGED)
    session.bound_tasks(own_session, 3 * session.ROWS_A_TASK)
    assert own_session.conf.get(FIRST, None) is None and own_session.conf.get(MERGED) == before
    session.bound_tasks(own_session, 30 * session.ROWS_A_TASK)
    session.bound_tasks(own_session, 5 * session.ROWS_A_TASK)
    assert own_session.conf.get(FIRST) == "30"


def test_basket_tables_bound_their_tasks(own_session, sf_tiny, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    rows = own_session.read.parquet(f"{sf_tiny}/prior_lines.parquet").count()
    basket.ingest_order_lines(own_session, sf_tiny)
    assert int(own_session.conf.get(FIRST)) >= rows / 100


def test_arrow_batches_are_limited_for_a_while(own_session):
    usual = own_session.conf.get(BATCH)
    with session.arrow_batches(own_session, 7):
        sizes = own_session.range(0, 40, 1, 1).mapInPandas(
            lambda frames: (f.assign(id=len(f)) for f in frames), "id long").collect()
        assert max(r["id"] for r in sizes) == 7
        with session.arrow_batches(own_session, 9):
            assert own_session.conf.get(BATCH) == "7"
    assert own_session.conf.get(BATCH) == usual
