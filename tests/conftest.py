from collections.abc import Callable, Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kinfold.session import build_session
from kinfold.sources.commits import CommitLog


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="dataset for the query tests: a folder below TEST_DATA_DIR, 'awkward[:SEED]' or 'empty'; may be repeated",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="make the query tests take the paths meant for large data on every dataset, not only on an awkward one",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "kinfold-tests",
        {
            # Allow two attempts per task so that tests can inject a task failure.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to catch dates that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs do not benefit from the C2 JIT compiler or a large young generation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crash_before_every_commit(monkeypatch) -> Callable:
    """Make each commit fail once after its work is done, and return a function that retries a job until it succeeds.

    Failures are injected into both table commits and Spark's own micro-batch commits.
    """
    original_append = CommitLog.append
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_commits = set()

    def fail_once(*commit_key):
        if commit_key not in failed_commits:
            failed_commits.add(commit_key)
            raise OSError("simulated crash")

    def failing_append(log, record):
        fail_once(log.path, len(log))
        original_append(log, record)

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            fail_once("batch", batch_id)

        return original_foreach_batch(writer, process_then_fail)

    def run_with_retries(job):
        while True:
            try:
                return job()
            except (OSError, StreamingQueryException) as error:
                if "simulated crash" not in str(error):
                    raise

    monkeypatch.setattr(CommitLog, "append", failing_append)
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
    return run_with_retries
