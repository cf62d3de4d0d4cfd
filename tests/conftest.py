import functools
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from kerbflow.session import build_session
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a non-UTC time zone, to expose any dependence on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many plans once each, so the JVM's optimising compiler would not pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("kerbflow tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city_data() -> str:
    """Path to a dataset with four hours of city traffic."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_city_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["city_data", "awkward_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def with_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="module")
def started_cases(spark, request):
    @functools.cache
    def submit_cases(test_func, param_name, run_case, *args):
        cases = (item for item in request.session.items if item.function is test_func)
        param_values = dict.fromkeys(case.callspec.params[param_name] for case in cases)
        return {
            value: pool.submit(run_case, spark, value, *args) for value in param_values
        }

    pool = ThreadPoolExecutor(5)
    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(started_cases, request):
    """Provide the result of ``run_case(spark, value, *args)`` for this case's ``param_name`` value.

    One small job leaves most cores idle, so a test's first case starts all selected cases in parallel.
    """

    def get_result(param_name, run_case, *args):
        futures = started_cases(request.function, param_name, run_case, *args)
        return futures[request.node.callspec.params[param_name]].result()

    return get_result
