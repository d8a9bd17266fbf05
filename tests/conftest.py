"""Fixtures shared by all tests."""

from collections import defaultdict
from functools import partial

import pytest
from tests.support import collect_records, run_concurrently, get_sample_dir
from tillsight import build_session
from tillsight.plans import catalog

# Disable the JVM's optimizing compiler: thousands of tiny jobs run faster without it.
DRIVER_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
    "-XX:+UseParallelGC -Xms3g"
)
TEST_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": DRIVER_JVM_OPTIONS,
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", TEST_CONF)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    """Return the directory of the smallest sample dataset (scale factor 0.001)."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Return the directory of the medium sample dataset (scale factor 0.01)."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def job_results(spark):
    """Return a function that runs jobs concurrently and caches their rows per data directory."""
    cache = defaultdict(dict)
    jobs = catalog.discover_jobs()

    def run_job(name, data_dir):
        return collect_records(jobs[name](spark, data_dir))

    def get_results(data_dir, job_names):
        missing = (name for name in job_names if name not in cache[data_dir])
        cache[data_dir] |= run_concurrently(
            {name: partial(run_job, name, data_dir) for name in missing}
        )
        return cache[data_dir]

    return get_results
