"""A minimal synthetic database for tests with handwritten change events."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.catalog import Catalog, SnapshotPosition, SourceColumn, SourceTable
from rowtide.sources.files import FEED_SCHEMA, read_parquet_stream

START = datetime(2024, 1, 1, tzinfo=UTC)


def table(name, /, **column_types):
    columns = (
        SourceColumn(column, type_name, is_primary=column == "id")
        for column, type_name in column_types.items()
    )
    return SourceTable("shop", name, tuple(columns))


ORDERS = table("orders", id="BIGINT", name="TEXT", note="TEXT")
ITEMS = table("items", id="BIGINT", order_id="BIGINT", note="TEXT")


def at(second):
    return START + timedelta(seconds=second)


def make_event(seq, table_name, op, before=None, after=None, *, second=0, ddl=None):
    before, after = (
        json.dumps(image) if isinstance(image, dict) else image
        for image in (before, after)
    )
    return (
        seq,
        seq,
        "shop",
        table_name,
        op,
        None,
        before,
        after,
        ddl,
        at(second),
        at(second),
    )


class RecordingSnapshotSource:
    """A snapshot source that records which tables were read."""

    def __init__(self, spark, rows_by_table, seq=0):
        self.catalog = Catalog(rows_by_table)
        self.seq = seq
        self.reads = []
        self._spark = spark
        self._rows = {table.name: rows for table, rows in rows_by_table.items()}

    def mark(self, table):
        return SnapshotPosition(self.seq, int(START.timestamp()) * 1_000_000)

    def snapshot(self, table):
        self.reads.append(table.name)
        return make_df(
            self._spark,
            self._rows[table.name],
            ", ".join(
                f"`{name}` {type_mapping.lake_type}"
                for name, type_mapping in table.forms().items()
            ),
        )


class StreamInputDir:
    """An input directory for a Parquet streaming source."""

    def __init__(self, spark, path, schema=FEED_SCHEMA):
        path.mkdir()
        self.path, self._schema = path, schema
        self.stream = read_parquet_stream(spark, str(path), schema)

    def deliver(self, *rows):
        pq.write_table(
            _make_arrow_table(rows, self._schema),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )


def make_df(spark, rows, schema=FEED_SCHEMA):
    return spark.createDataFrame(
        _make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def _make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
