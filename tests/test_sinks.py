import random
from datetime import date
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rowtide.sinks.append_table import AppendTable, DedupJournal
from rowtide.sinks.batch_table import BatchTable
from rowtide.sinks.catalog_table import CatalogTable
from rowtide.sinks.daily_table import DailyTable
from rowtide.sinks.exports import export_parquet
from rowtide.sinks.keyed_table import KeyedTable, prepare_upserts
from tests.shop import make_df
from tests.support import physical_plan, settings, collect_sorted_tuples


def changes(spark, *rows):
    """Build an upsert batch from (id, value, seq) tuples. A null value marks a delete."""
    return prepare_upserts(
        make_df(spark, rows, "id bigint, value string, seq bigint"),
        ["id", "value"],
        {"seq": "seq"},
        "value IS NULL",
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a [table], {odd}"))


def test_shuffled_and_duplicated_upsert_batches_match_ordered_replay(spark, table):
    rng = random.Random(0)
    changelog = [
        (rng.randrange(30), rng.choice([None, f"v{seq}"]), seq) for seq in range(200)
    ]
    latest_by_key = {key: value for key, value, _ in changelog}
    shuffled_changes = rng.sample(changelog * 2, 2 * len(changelog))
    with settings(spark, {"spark.rowtide.partsBeforeCompaction": "3"}):
        for start in range(7):
            table.upsert(changes(spark, *shuffled_changes[start::7]))
    expected = sorted(row for row in latest_by_key.items() if row[1])
    assert len(table.parts()) <= 3
    assert collect_sorted_tuples(table.read()) == expected
    table.compact()
    assert len(table.parts()) == 1
    assert (
        collect_sorted_tuples(KeyedTable.open(spark, table.folder.path).read())
        == expected
    )


def test_reading_large_table_with_few_changes_uses_broadcast_anti_join(spark, table):
    base_df = spark.range(50_000).selectExpr("id", "string(id) AS value", "5L AS seq")
    table.upsert(prepare_upserts(base_df, ["id", "value"], {"seq": "seq"}), unique=True)
    table.upsert(
        changes(spark, (-1, "new", 6), (0, "newer", 6), (1, "older", 4), (2, None, 6))
    )
    assert "BroadcastHashJoin LeftAnti" in physical_plan(table.read())
    assert table.read().count() == 50_000
    assert collect_sorted_tuples(table.read().filter("id < 4")) == [
        (-1, "new"),
        (0, "newer"),
        (1, "1"),
        (3, "3"),
    ]


def test_key_column_is_non_nullable_in_parquet_schema(spark, table):
    table.upsert(changes(spark, (1, "a", 1)))
    schema = pq.read_schema(next(Path(table.folder.path).glob("*/*.parquet")))
    assert (schema.field("id").nullable, schema.field("value").nullable) == (
        False,
        True,
    )


def test_labelled_batch_append_is_idempotent(spark, tmp_path):
    for _ in range(2):
        written_df = BatchTable(spark, str(tmp_path)).append(spark.range(3), "batch-0")
        assert (
            written_df.count() == BatchTable(spark, str(tmp_path)).read().count() == 3
        )


def test_partially_written_batch_is_not_visible(spark, table):
    table.upsert(changes(spark, (1, "a", 1)))
    with pytest.raises(Exception, match="key column id is null"):
        table.upsert(
            changes(spark, (1, "b", 2), (None, "c", 3)).repartition(2),
            "batch-1",
            unique=True,
        )
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    table.upsert(changes(spark, (1, "b", 2)), "batch-1")
    assert collect_sorted_tuples(table.read()) == [(1, "b")]


def test_compaction_skips_large_part_and_deletes_only_parts_from_same_writer(
    spark, tmp_path
):
    BatchTable(spark, str(tmp_path)).append(spark.range(200_000))
    BatchTable(spark, str(tmp_path)).append(spark.range(1))
    table = BatchTable(spark, str(tmp_path))
    large_part, other_writer_part = table.parts()
    with settings(
        spark,
        {
            "spark.rowtide.partsBeforeCompaction": "3",
            "spark.rowtide.retentionSeconds": "0",
        },
    ):
        for _ in range(5):
            table.append(spark.range(1))
    assert table.parts()[0] == large_part
    assert table.read().count() == 200_006
    assert len(table.superseded()) == 3
    assert table.superseded()[0].endswith(other_writer_part.name)


def test_schema_evolution_adds_columns_and_preserves_types_and_keys(spark, table):
    table.create("id bigint, price decimal(9,2)")
    table.upsert(spark.sql("SELECT 1 AS id, 5 AS price"))
    table.upsert(spark.sql("SELECT 2 AS id, 'x' AS note"))
    assert (
        table.schema.simpleString()
        == "struct<id:bigint,price:decimal(9,2),note:string>"
    )
    assert collect_sorted_tuples(table.read()) == [(1, 5, None), (2, None, "x")]
    with pytest.raises(ValueError, match="is keyed on"):
        KeyedTable(spark, table.folder.path, ["note"]).upsert(
            spark.sql("SELECT 'y' AS note")
        )


def test_repair_writes_only_differences_and_is_overridden_by_newer_changes(
    spark, table
):
    table.upsert(
        changes(spark, (1, "same", 5), (2, "stale", 5), (3, "extra", 5), (4, None, 5))
    )
    expected = [(1, "same"), (2, "fresh"), (4, "back"), (5, "new")]
    assert (
        table.make_equal_to(make_df(spark, expected, "id bigint, value string")).count()
        == 4
    )
    assert (
        table.make_equal_to(make_df(spark, expected, "id bigint, value string")).count()
        == 0
    )
    table.upsert(changes(spark, (2, "older", 4), (4, "newer", 6)))
    assert collect_sorted_tuples(table.read()) == [
        (1, "same"),
        (2, "fresh"),
        (4, "newer"),
        (5, "new"),
    ]


def test_append_table_deduplicates_by_key(spark, tmp_path):
    for keys in ([1, 1, 5], [], [5, 3, 9]):
        AppendTable(spark, str(tmp_path / "log"), ["id"]).insert(
            make_df(spark, [(key,) for key in keys], "id bigint")
        )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "log"))) == [
        (1,),
        (3,),
        (5,),
        (9,),
    ]


def test_dedup_journal_returns_same_rows_for_replayed_batch(spark, tmp_path):
    journal = DedupJournal(spark, str(tmp_path), ["id"], "id")
    journal.record(spark.range(0, 4), "first")
    for _ in range(2):
        assert collect_sorted_tuples(journal.record(spark.range(2, 6), "second")) == [
            (4,),
            (5,),
        ]
        assert collect_sorted_tuples(journal.unseen(spark.range(2, 6), "second")) == [
            (4,),
            (5,),
        ]


def test_dedup_journal_retains_keys_after_compaction(spark, progress):
    journal = progress.journal("seen", ["micros"], "micros")
    for micros in (0, 10**15):
        journal.record(spark.sql(f"SELECT {micros}L AS micros"), f"batch-{micros}")
    journal.compact()
    assert journal.unseen(spark.sql("SELECT 0L AS micros"), "late").isEmpty()


def test_insert_scans_only_matching_period_partitions(spark, tmp_path):
    def insert(*keys):
        df = make_df(spark, [(key, "a b") for key in keys], "id bigint, route string")
        AppendTable(
            spark,
            str(tmp_path / "log"),
            ["id"],
            partition_by=["route"],
            stamps_per_folder=10,
        ).insert(df)

    insert(1, 11)
    (old_file,) = tmp_path.glob("log/*/period=0/*.parquet")
    original_bytes = old_file.read_bytes()
    # Deliberately corrupt the file so that the insert fails if it scans this partition.
    old_file.write_bytes(b"damaged")
    insert(11, 12, 25)
    old_file.write_bytes(original_bytes)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "log")).select("id")
    ) == [(1,), (11,), (12,), (25,)]


def test_backfill_uses_single_partition_scanned_only_for_late_rows(spark, tmp_path):
    def insert(*keys):
        df = make_df(spark, [(key,) for key in keys], "id bigint")
        AppendTable(spark, str(tmp_path / "log"), ["id"], stamps_per_folder=10).insert(
            df
        )

    insert(-15, 1, 21, 31)
    assert sorted(path.name for path in tmp_path.glob("log/period=*")) == [
        "period=-1..2",
        "period=3",
    ]
    (backfill_file,) = tmp_path.glob("log/period=-1..2/*.parquet")
    original_bytes = backfill_file.read_bytes()
    # Deliberately corrupt the file so that the insert fails if it scans this partition.
    backfill_file.write_bytes(b"damaged")
    insert(31, 32)
    backfill_file.write_bytes(original_bytes)
    insert(1, 11)
    insert()
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "log")).select("id")
    ) == [*zip((-15, 1, 11, 21, 31, 32))]


def test_republishing_overwrites_only_partitions_in_date_range(spark, tmp_path):
    day1, day2, day3 = days = [date(2024, 3, day) for day in (1, 2, 3)]
    make_daily_table = partial(DailyTable, spark, str(tmp_path), "day")
    make_daily_table().publish(
        make_df(spark, [(day, "old") for day in days], "day date, value string"),
        day1,
        day3,
    )
    day1_files = sorted((tmp_path / f"day={day1}").rglob("*"))
    make_daily_table().publish(
        make_df(spark, [(day2, "new")], "day date, value string"), day2, day3
    )
    assert collect_sorted_tuples(make_daily_table().read()) == [
        (day1, "old"),
        (day2, "new"),
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / f"day={day2}"))) == [
        ("new",)
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [
        ("new", day2),
        ("old", day1),
    ]
    assert len(list(tmp_path.glob("_replaced/*/day=*"))) == 2
    assert collect_sorted_tuples(make_daily_table().read(day2, day3)) == [(day2, "new")]
    assert sorted((tmp_path / f"day={day1}").rglob("*")) == day1_files


def test_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        export_parquet(spark.range(1), str(tmp_path))


def test_catalog_table_upsert_creates_table_then_uses_merge(spark):
    table = CatalogTable(spark, "default.merge_target", provider="parquet")
    with pytest.raises(FileNotFoundError):
        assert table.schema
    table.upsert(changes(spark, (1, "a", 1), (1, "b", 2), (2, None, 3)))
    assert collect_sorted_tuples(table.read()) == [(1, "b")]
    # Plain Parquet does not support MERGE, so this only verifies that Spark parses and resolves the statement.
    with pytest.raises(Exception, match="does not support MERGE INTO TABLE"):
        table.upsert(changes(spark, (1, "c", 4)))


def test_merge_statement_applies_only_newer_versions(spark):
    statement = CatalogTable(spark, "mirror").merge_statement(
        "batch", ["id", "value", "_position"]
    )
    connection = duckdb.connect()
    for table_name, values_sql in (
        ("mirror", "(1, 'held', 5), (2, 'held', 5), (3, 'held', NULL)"),
        ("batch", "(1, 'new', 4), (2, 'new', 6), (3, 'new', 0), (4, 'new', 0)"),
    ):
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM (VALUES {values_sql}) AS t(id, value, _position)"
        )
    connection.execute(statement.replace("`", '"'))
    assert connection.sql("SELECT list(value ORDER BY id) FROM mirror").fetchall() == [
        (["held", "new", "new", "new"],)
    ]
