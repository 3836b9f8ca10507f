import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowtide.streaming.progress import Progress
from tests import odd_capture
from tests.shop import StreamInputDir
from tests.support import STRESS_SPARK_CONF, settings

# These settings only reduce Spark's per-action overhead, which dominates the test runtime.
SMALL_DATA_SPARK_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    # Retry a failed task once to mimic task retries on a cluster.
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={scratch} -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=SMALL_DATA_SPARK_CONF)
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    capture_dir = tmp_path_factory.mktemp("odd")
    odd_capture.write(capture_dir, seed=1)
    return str(capture_dir)


@pytest.fixture
def strained(spark):
    with settings(spark, STRESS_SPARK_CONF):
        yield


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    """Provide the sample capture with default settings, then the edge-case capture with stress settings.

    The stress settings force the rarely used code paths.
    """
    if request.param == "odd":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def progress(spark, tmp_path):
    return Progress(spark, str(tmp_path / "progress"), drain=True)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox")
