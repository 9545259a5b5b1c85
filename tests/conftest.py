import os
import random
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.awkward import (
    generate_edge_case_tables,
    generate_registry_tables,
    write_tables,
)
from txnrisk.operators.skew import HOT_KEY_ROWS_SETTING
from txnrisk.plans.datasets import SplitExamples, filter_labelled
from txnrisk.plans.features import build_history_features
from txnrisk.runtime import build_session
from txnrisk.sources.tables import Namespace, Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Data directory where all tables are empty except the model registry, which has no challenger alias."""
    registry = generate_registry_tables(random.Random(0))
    registry["model_aliases"] = [
        change
        for change in registry["model_aliases"]
        if change["alias_name"] == "champion"
    ]
    return write_tables(tmp_path_factory.mktemp("empty"), registry)


@pytest.fixture(scope="session")
def examples(spark, awkward_dir) -> SplitExamples:
    return SplitExamples.of(filter_labelled(build_history_features(spark, awkward_dir)))


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path / "tables"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@pytest.fixture
def every_key_busy(spark) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with setting(spark, HOT_KEY_ROWS_SETTING, "25"):
        yield


@pytest.fixture
def zone_with_daylight_saving(spark) -> Iterator[None]:
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        yield


@contextmanager
def _inject_commit_failure(table_name: str, after_write: bool) -> Iterator[None]:
    original_commit = Table._commit

    def failing_commit(table, pointer):
        if after_write or table.spec.name != table_name:
            original_commit(table, pointer)
        if table.spec.name == table_name:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_commit", failing_commit)
        yield


@pytest.fixture
def stopping_before():
    """Context manager that fails the job after a table's files are written but before they are committed."""
    return partial(_inject_commit_failure, after_write=False)


@pytest.fixture
def stopping_after():
    """Context manager that fails the job immediately after a write to a table is committed."""
    return partial(_inject_commit_failure, after_write=True)
