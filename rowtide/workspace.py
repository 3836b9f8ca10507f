"""Cluster utilities for jobs: shared scratch space, reliable checkpoints and parallel writes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtide.filesystem import escape_glob

Result = TypeVar("Result")

_MAX_PARALLEL_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and f"{urlparse(configured_dir).path.rstrip('/')}/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    root = spark.conf.get("spark.checkpoint.dir", None) or get_shared_dir(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory and read it back.

    Iterative jobs use this instead of a checkpoint so the next iteration is planned from the table's actual
    size rather than an estimate inflated by every earlier join.
    """
    path = scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``checkpointed`` or ``written``, computing aggregate metrics in the same pass."""
    observation = Observation()
    metrics = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame, *, fill: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly so concurrent actions do not each try to compute it. Pass ``fill=False`` if
    the block starts with a single action that scans all rows.
    """
    rows.persist()
    try:
        if fill:
            rows.selectExpr("1").write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
