"""Shared pytest fixtures, including the Spark session and input datasets."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from keepline.session import build_session
from keepline.sources.files import Location
from tests.awkward_shop import write_edge_case_inputs
from tests.helpers import CLUSTER_PLAN_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny queries, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(test_data) -> str:
    """Input directory with about 400 customers."""
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(test_data) -> str:
    """Input directory with about 4,000 customers, enough to evaluate a model."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward_shop"))


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(set_conf):
    for name, value in CLUSTER_PLAN_CONF.items():
        set_conf(name, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a failure just before (or ``after``) the nth call to a function and expect the job to raise it."""

    @contextmanager
    def inject_failure(target: object, name: str, call: int, after: bool = False):
        original = getattr(target, name)
        call_counter = count(1)

        def failing_wrapper(*args, **kwargs):
            should_fail = next(call_counter) == call
            result = None if should_fail and not after else original(*args, **kwargs)
            if should_fail:
                raise RuntimeError("stopped for the test")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(target, name, failing_wrapper)
            yield

    return inject_failure
