import os
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.sources.warehouse import Warehouse
from tests import marketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_extract(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def clean_extract(spark, tmp_path_factory) -> str:
    return marketplace.write_extract(
        marketplace.generate_clean_tables(), tmp_path_factory.mktemp("clean")
    )


@pytest.fixture(scope="session")
def rough_extract(spark, tmp_path_factory) -> str:
    return marketplace.write_extract(
        marketplace.generate_dirty_tables(), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def empty_extract(spark, tmp_path_factory) -> str:
    return marketplace.write_extract({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "rough", "empty"])
def extract(request) -> str:
    """Parametrize a test over the sample, dirty (``rough``) and empty extracts."""
    return request.getfixturevalue(f"{request.param}_extract")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
