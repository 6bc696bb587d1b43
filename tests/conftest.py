from __future__ import annotations

import os
from threading import Event, Thread

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import build_session
from tablewright.sources.database import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # The jobs make thousands of small writes, and Hadoop spawns a process per file it creates.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from tuples, or from dicts in which omitted columns are null."""

    def create_df(rows, schema_ddl: str):
        schema = StructType.fromDDL(schema_ddl)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture
def settings(spark):
    """Override the session configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def unreliable_spark(spark):
    """Yield the session while dropping all shuffle output every 0.5s to simulate executor loss."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(30):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield spark
    stop_event.set()
    fault_injector.join()
