"""Shared fixtures for the Spark session, test data directories and temporary store."""

import os

import hypothesis
import pytest

from fitgrade import Store, build_session
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.helpers")

# Keep max_examples low: each example is a whole list of values and triggers a Spark job.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


def data_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(small_data, data_dir)
    return data_dir


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
