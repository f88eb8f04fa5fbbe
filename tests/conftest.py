import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest

from linemine.session import get_session
from tests import odd_rows


def pytest_addoption(parser):
    parser.addoption(
        "--collection",
        action="append",
        help="compare the queries on this folder of tables instead of the usual ones",
    )
    parser.addoption(
        "--spark-conf", action="append", help="a Spark setting, as name=value"
    )


def pytest_generate_tests(metafunc):
    if "collection" in metafunc.fixturenames:
        names = metafunc.config.getoption("--collection", None) or [
            "sf0.01",
            "odd rows",
        ]
        metafunc.parametrize("collection", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    conf = {
        # Allow two attempts per task so tests can exercise retries.
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    for override in request.config.getoption("--spark-conf", None) or []:
        key, _, value = override.partition("=")
        conf[key] = value
    session = get_session("linemine-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def remote(spark, tmp_path) -> Iterator[str]:
    """Mount ``tmp_path`` at a ViewFS URI that resolves only with this session's configuration."""
    mount_table = uuid.uuid4().hex
    conf_key = f"fs.viewfs.mounttable.{mount_table}.link./files"
    spark.conf.set(conf_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/files"
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    directory = os.environ.get("TEST_DATA_DIR")
    if not directory:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(directory)


@pytest.fixture(scope="session")
def collection(request, data_dir, tmp_path_factory) -> str:
    """Return the requested dataset directory, or a copy of the smallest with edge-case rows added."""
    if request.param != "odd rows":
        return str(data_dir / request.param)
    output_dir = tmp_path_factory.mktemp("odd-rows")
    odd_rows.write_collection(data_dir / "sf0.001", output_dir)
    return str(output_dir)
