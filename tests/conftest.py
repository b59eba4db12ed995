import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapeworks import session
from tapeworks.sources.folders import Folder
from tapeworks.sources.inputs import read_registry
from tests import desk

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A half-hour UTC offset and a DST change in the logs' month expose any time zone dependence.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale}")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return desk.write(
        tmp_path_factory.mktemp("awkward"),
        files=2,
        **desk.generate_edge_case_tables(seed=1),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return desk.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def registry(spark, empty_data):
    return read_registry(spark, empty_data)


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run ``check(job)`` concurrently for a test parametrized by ``job``.

    Jobs on such small inputs are mostly idle, so the first case runs the checks for all selected
    cases in a thread pool. Each case then reports its own result.
    """

    def run(check):
        test = request.function
        if test not in outcomes:
            cases = [item for item in request.session.items if item.function is test]
            with ThreadPoolExecutor(6) as pool:
                outcomes[test] = {
                    case: pool.submit(check, case.callspec.params["job"])
                    for case in cases
                }
        outcomes[test][request.node].result()

    return run


@pytest.fixture
def home(spark, tmp_path):
    return Folder(spark, tmp_path / "home")


@pytest.fixture
def file_by_file(spark):
    """Limit the batch size so that each batch holds at most one file of the edge-case tables."""
    with session.session_defaults(spark, {session.BATCH_BYTES.key: "6000"}):
        yield


@pytest.fixture
def as_if_large(spark, file_by_file):
    """Force small inputs through the large-log code paths: slicing, small batches and compaction."""
    limits = {
        session.HOT_KEY_ROWS.key: "4",
        session.SLICE_ROWS.key: "4",
        session.SMALL_INPUT_BYTES.key: "1",
        session.COMPACT_AFTER.key: "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session.session_defaults(spark, limits):
        yield


@pytest.fixture
def no_broadcast(spark):
    with session.session_defaults(spark, {session.BROADCAST_BYTES.key: "-1"}):
        yield
