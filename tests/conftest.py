import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from framelake.session import build_session
from framelake.sources.ledger import Ledger
from framelake.sources.table import DetectionTable
from tests.support import datasets
from tests.support.plans import QUERIES, QueryResult


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "framelake tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Lets the sessions of concurrent queries share their generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset in which nearly every row is an edge case."""
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def pending_answers(request, spark):
    """Run a test module's queries concurrently, since a single query cannot use all cores."""

    def run_query(name, dataset_dir):
        result_df = QUERIES[name](spark.newSession(), dataset_dir)
        return QueryResult(result_df.dtypes, result_df.collect())

    items = (item for item in request.session.items if item.parent is request.node)
    cases = [item.callspec.params for item in items if "answer" in item.fixturenames]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in ((case["name"], case["dataset"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(pending_answers, name, dataset):
    """A query's result, which must have the columns and types listed in result_columns.txt."""
    result = pending_answers[name, dataset].result()
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    assert (
        ", ".join(map(" ".join, result.dtypes))
        == dict(line.split(": ") for line in lines)[name]
    )
    return result


@pytest.fixture
def folder(request, dataset):
    return request.getfixturevalue(dataset)


@pytest.fixture
def table(spark, tmp_path):
    return DetectionTable(spark, str(tmp_path / "the table"))


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"))
