import os

import pytest

from starstream.session import build_session
from starstream.sources.warehouse import Warehouse
from tests import awkward_data
from tests.brute_force.reading import InputFolder

# On the local filesystem, Hadoop spawns subprocesses for every file and its checksum file.
LOCAL_DISK_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="awkward",
        help="comma-separated folders to run every query on: awkward, awkward-SEED, empty,"
        " or the name of a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        names = metafunc.config.getoption("--data", "awkward").split(",")
        metafunc.parametrize("folder", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST; results must not depend on the time zone."""
    session = build_session(
        {
            **LOCAL_DISK_SETTINGS,
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder(request, spark, tmp_path_factory):
    kind, _, seed = request.param.partition("-")
    if kind not in ("awkward", "empty"):
        return InputFolder(os.path.join(os.environ["TEST_DATA_DIR"], request.param))
    path = str(tmp_path_factory.mktemp(kind))
    if kind == "empty":
        awkward_data.write_empty_folder(path)
    else:
        awkward_data.write_edge_case_folder(path, int(seed or 1))
    return InputFolder(path)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
