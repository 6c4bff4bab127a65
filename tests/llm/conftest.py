import pytest

from ordermill.session import create_small_df
from tests.llm.corpus import make_documents_df, generate_low_quality_text, generate_text


@pytest.fixture(scope="session")
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate a large corpus."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    new_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return new_session


@pytest.fixture(scope="session")
def labelled(session):
    """Return synthetic documents and their labels. Every fourth document is low quality."""
    rows = [
        (i, generate_text(i) if i % 4 else generate_low_quality_text(i))
        for i in range(240)
    ]
    label_rows = [(i, int(i % 4 > 0)) for i in range(240)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
    ]
    return make_documents_df(session, rows), create_small_df(
        session, label_rows, "doc_id bigint, quality int"
    )
