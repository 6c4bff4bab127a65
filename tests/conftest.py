import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from ordermill.registry import QUERIES
from ordermill.session import create_session
from ordermill.storage import Table, Warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.landing import Landing
from tests.support.parallel import side_by_side
from tests.support.plans import assert_scalable
from tests.support.rows import make_valid_tables

# On tables this small, the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session that plans as if every table were large, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Landing:
    """Create all tables with nulls, duplicates, ties and skewed keys. Shared, so do not append."""
    return Landing(spark, tmp_path_factory.mktemp("awkward")).add_all(
        make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Landing:
    """Create all tables with no rows."""
    return Landing(spark, tmp_path_factory.mktemp("empty")).add_all(
        {source: [] for source in make_edge_case_tables()}
    )


@pytest.fixture(scope="session")
def checked_writes():
    """Assert that every Parquet write has a scalable plan, since writes trigger job execution."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield


@pytest.fixture(scope="session", autouse=True)
def started_queries(
    request, checked_writes, spark, large_scale, samples, awkward, empty
):
    """Run the queries needed by ``query_result`` in the background while other tests run."""
    datasets = {
        "sample": (spark, str(samples / "sf0.001")),
        "awkward": (large_scale, awkward.folder),
        "empty": (spark, empty.folder),
    }

    def run_query(name, tables):
        session, data_dir = datasets[tables]
        result_df = QUERIES[name](session, data_dir)
        result_df.collect()
        return result_df, data_dir

    with side_by_side(request.session, "query_result", run_query) as get_result:
        yield get_result


@pytest.fixture
def query_result(started_queries):
    """Provide the result and data directory for the test's query ``name`` and ``tables``."""
    return started_queries


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path / "landing")


@pytest.fixture
def clean(landing) -> Landing:
    """Populate the landing zone with a small batch that passes every validation check."""
    return landing.add_all(make_valid_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", namespace=tmp_path.name)


@pytest.fixture
def partitions_used(warehouse, monkeypatch) -> SimpleNamespace:
    """Track which warehouse tables and partitions are ``read`` and ``written``."""
    accessed = SimpleNamespace(read=set(), written=set())
    original_read = Table.read
    original_write = Table._write

    def spy_read(table, commit=None, partitions=None):
        stored_partitions = (commit or table.current).partitions.keys()
        if table.path.startswith(warehouse.root):
            accessed.read.update(
                (table.path, name)
                for name in stored_partitions
                if partitions is None or name in partitions
            )
        return original_read(table, commit, partitions)

    def spy_write(table, df, target):
        written_partitions = original_write(table, df, target)
        if table.path.startswith(warehouse.root):
            accessed.written.update((table.path, name) for name in written_partitions)
        return written_partitions

    monkeypatch.setattr(Table, "read", spy_read)
    monkeypatch.setattr(Table, "_write", spy_write)
    return accessed
