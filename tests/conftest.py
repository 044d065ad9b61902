import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rubricate.session import build_session
from rubricate.storage.scratch import ScratchDirectory
from tests.builders import write_tables
from tests.odd_rows import make_edge_case_tables

# The tests run thousands of tiny queries, too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stored(monkeypatch) -> list[DataFrame]:
    """Capture the source DataFrame of each intermediate table materialized during the test."""
    captured_dfs = []
    original_keep = ScratchDirectory.keep

    def spy_keep(
        scratch: ScratchDirectory, df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        captured_dfs.append(df)
        return original_keep(scratch, df, *partition_cols)

    monkeypatch.setattr(ScratchDirectory, "keep", spy_keep)
    return captured_dfs


@pytest.fixture(scope="session")
def sample_exports() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_exports) -> str:
    return str(sample_exports / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_exports) -> str:
    return str(sample_exports / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture
def make_dir(spark, tmp_path_factory) -> Callable[..., str]:
    """Write tables, given as lists of rows, to a new directory. Omitted tables are left empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)
