from __future__ import annotations

import os
from pathlib import Path

import pytest

from matflow import PlantTables, TableFolder, build_session
from matflow.session import cleanup_scratch
from matflow.sources.table_folder import Transaction
from tests import example_plant


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("matflow-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    cleanup_scratch(session)
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test, and restore the original values afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table."""
    plans = {}
    original_write_files = Transaction.write_files

    def spy_write_files(txn, name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_write_files(txn, name, df)

    monkeypatch.setattr(Transaction, "write_files", spy_write_files)
    return plans


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return example_plant.write(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="session")
def example(spark, example_dir) -> PlantTables:
    return PlantTables(spark, example_dir)


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, tmp_path / "tables")
