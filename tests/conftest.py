import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spendline.session import open_session
from spendline.sources.files import Folder
from spendline.sources.inputs import SCHEMAS
from spendline.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session that retries a failed task once.

    Its time zone has a half-hour offset and daylight saving time, to expose time-zone-dependent results.
    """
    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = open_session("spendline tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    """Provide a function that writes input tables to a new directory and returns its path. Omitted tables are empty."""

    def write(**tables: list[tuple]) -> str:
        input_dir = tmp_path_factory.mktemp("inputs")
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(tables.get(name, []), name),
                input_dir / f"{name}.parquet",
            )
        return str(input_dir)

    return write


@pytest.fixture(scope="session")
def odd_dir(write_tables) -> str:
    return write_tables(**generate_edge_case_tables())


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "saved tables"))


@pytest.fixture
def crash(monkeypatch):
    """Provide a context manager that crashes a job just before it commits, or just after if ``after`` is set."""
    original_publish = Folder.publish_text

    @contextmanager
    def crash_on_commit(after: bool = False) -> Iterator[None]:
        def failing_publish(folder: Folder, name: str, text: str) -> None:
            if after:
                original_publish(folder, name, text)
            raise OSError("the job was stopped")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job was stopped"
        ):
            patch.setattr(Folder, "publish_text", failing_publish)
            yield

    return crash_on_commit


@pytest.fixture
def unreliable(tmp_path):
    """Provide a DataFrame wrapper that fails each task's first attempt after it emits its first batch."""
    marker_dir = tmp_path / "deaths"
    marker_dir.mkdir()
    marker_dir_str = str(marker_dir)

    def fail_first_attempt(batches):
        task = TaskContext.get()
        for batch in batches:
            yield batch
            if task.attemptNumber() == 0:
                Path(marker_dir_str, str(task.taskAttemptId())).touch()
                raise ConnectionError("the executor was lost")

    def inject_failures(df: DataFrame) -> DataFrame:
        return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)

    yield inject_failures
    assert any(marker_dir.iterdir())
