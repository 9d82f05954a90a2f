import os
from pathlib import Path

import pytest

from matchlake.session import build_session
from tests import datasets
from tests.tangle import EdgeCaseGenerator

GENERATED_DATASETS = ["rough", "tangled"]
SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Cluster nodes often have no locale set, and non-ASCII text must still be handled correctly.
    "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    originals = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            originals.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in originals.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    """The small dataset with injected nulls, duplicates, skewed keys and constraint violations."""
    return datasets.write_folder(
        tmp_path_factory.mktemp("rough"),
        datasets.inject_dirty_data(datasets.read_folder(small_dir)),
    )


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return datasets.write_folder(
        tmp_path_factory.mktemp("tangled"), EdgeCaseGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_folder(tmp_path_factory.mktemp("empty"), {})


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        default=[],
        help="a folder of tables to run the comparisons on",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--tables") or GENERATED_DATASETS,
            indirect=True,
        )


@pytest.fixture
def data_dir(request, settings):
    """Each dataset directory to compare results on. "rough" runs with large-input query plans, in another time zone."""
    if request.param == "rough":
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.session.timeZone": "Pacific/Chatham",
            }
        )
    return (
        request.getfixturevalue(f"{request.param}_dir")
        if request.param in GENERATED_DATASETS
        else request.param
    )
