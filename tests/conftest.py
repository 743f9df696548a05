"""Shared pytest fixtures for Spark sessions and test tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from callweave import session
from tests.bruteforce.common import InMemoryTables
from tests.builders import Platform
from tests.roughen import write_fuzzed_tables

# Pickle test-defined models by value, like the library's task functions, so Python workers can load them.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny stages, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            " -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        # Hadoop spawns a process for every local file it writes, including each checksum file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    spark_session = session.start("tests", settings)
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


@pytest.fixture
def cluster_like(spark):
    """Return a session that simulates large tables: no automatic broadcast joins, and partitions of a few KB."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.shuffle.partitions", "16")
    for config_key in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        new_session.conf.set(f"spark.sql.adaptive.{config_key}", "2KB")
    return session.configure(new_session)


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough(samples, tmp_path_factory):
    """Return sample tables fuzzed with edge-case values."""
    fuzzed_dir = tmp_path_factory.mktemp("rough")
    write_fuzzed_tables(samples / "sf0.01", fuzzed_dir)
    return InMemoryTables(fuzzed_dir)


@pytest.fixture
def platform(spark, tmp_path):
    """Return a factory that builds a ``Platform`` from a test's rows."""
    return partial(Platform, spark, tmp_path)


@pytest.fixture(scope="module")
def in_parallel(request, spark):
    """Yield a function that submits ``task(name)`` for each selected ``name`` parameter in the module.

    The function returns futures keyed by name. Small jobs spend most of their time in
    single-threaded query planning, so several run concurrently.
    """
    module_items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in module_items
        if "name" in item.callspec.params
    )
    pool = ThreadPoolExecutor(6)
    yield lambda task: {name: pool.submit(task, name) for name in names}
    pool.shutdown(cancel_futures=True)
