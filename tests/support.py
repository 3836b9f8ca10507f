"""Shared test helpers."""

import io
import json
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Low thresholds make small inputs trigger multiple batches, salting, splitting and compaction.
# The session time zone observes DST to check that results do not depend on the time zone.
STRESS_SPARK_CONF = {
    "spark.rowtide.bytesPerBatch": "1",
    "spark.rowtide.hotKeyRows": "25",
    "spark.rowtide.broadcastKeys": "20",
    "spark.rowtide.partsBeforeCompaction": "2",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@cache
def duck(folder):
    """Return a DuckDB connection with a view for each table in a capture folder."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query(folder, sql):
    return duck(folder).sql(sql).to_arrow_table().to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def parse_json_exact(text):
    """Parse JSON without losing numeric precision."""
    return None if text is None else json.loads(text, parse_float=Decimal)


def assert_matches_sql(result, folder, sql):
    """Assert that a DataFrame or Arrow table matches a DuckDB query result, comparing rows as multisets."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    connection = duck(folder)
    connection.register("actual", actual)
    connection.execute(f"CREATE OR REPLACE TEMP TABLE wanted AS {sql}")
    assert actual.column_names == connection.table("wanted").columns
    assert query(folder, "FROM actual EXCEPT ALL FROM wanted") == []
    assert query(folder, "FROM wanted EXCEPT ALL FROM actual") == []
    assert query(folder, "FROM wanted LIMIT 1"), "an empty result proves nothing"


def simulate_crash_before_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint.path, "stream", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
