"""Performance tuning settings, read from the Spark session config. None of them affects results."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks, if it also exceeds an average shuffle partition."""
    return int(spark.conf.get("spark.rowtide.hotKeyRows", "50000"))


def broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys to broadcast."""
    return int(spark.conf.get("spark.rowtide.broadcastKeys", "500000"))


def parts_before_compaction(spark: SparkSession) -> int:
    """Return the part count at which a table compacts its newest parts before the next write."""
    return int(spark.conf.get("spark.rowtide.partsBeforeCompaction", "16"))


def retention_seconds(spark: SparkSession) -> int:
    """Return how long parts superseded by compaction are retained on disk for in-flight readers."""
    return int(spark.conf.get("spark.rowtide.retentionSeconds", "21600"))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the limit on input file bytes per micro-batch. Defaults to 128 MB per shuffle partition."""
    return int(
        spark.conf.get("spark.rowtide.bytesPerBatch", None)
        or 2**27 * shuffle_partitions(spark)
    )
