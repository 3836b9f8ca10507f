import json

import pytest

from rowtide.cli import main
from rowtide.plans import mirrors_sql, wide_tables_sql
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.files import MESSAGES_SCHEMA
from tests.shop import StreamInputDir, at
from tests.support import assert_matches_sql, collect_sorted_tuples


def run(*args, **options):
    main([*map(str, args), *(f"--{name}={value}" for name, value in options.items())])


def capture_options(capture_dir, tmp_path):
    return {
        "database": "billing",
        "capture": capture_dir,
        "feed": f"{capture_dir}/change_log.parquet",
        "progress": tmp_path / "progress",
    }


def test_sync_and_export(spark, sample_folder, tmp_path):
    run(
        "sync",
        "--drain",
        "--skip",
        tables="billing.data",
        target=tmp_path,
        **capture_options(sample_folder, tmp_path),
    )
    run("export-table", tmp_path / "ods_sync_data", tmp_path / "plain")
    expected = f"SELECT * EXCLUDE last_seq FROM ({mirrors_sql.CHANGELOG_UPSERT})"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "plain")), sample_folder, expected
    )


def test_load_and_maintain_wide_table(spark, sample_folder, tmp_path):
    run("load-table", f"{sample_folder}/dwd_contract_bills.parquet", tmp_path / "wide")
    run(
        "wide-table",
        "--drain",
        target=tmp_path / "wide",
        **capture_options(sample_folder, tmp_path),
    )
    assert_matches_sql(
        KeyedTable.open(spark, str(tmp_path / "wide")).read(),
        sample_folder,
        wide_tables_sql.MASTER_DETAIL_WIDE_TABLE,
    )


def test_session_reports_from_plain_text_files(spark, tmp_path, capsys):
    dirs = {name: tmp_path / name for name in ("left", "right", "output", "progress")}
    for side in ("left", "right"):
        dirs[side].mkdir()
    for side, text in (("right", "k,1\nk,2\n"), ("left", "k,3\nk\n")):
        (dirs[side] / "lines.txt").write_text(text)
        run(
            "session-reports",
            "--drain",
            "--echo",
            "--gap-seconds=3600",
            format="text",
            **dirs,
        )
    reports = (
        KeyedTable.open(spark, str(dirs["output"])).read().orderBy("line_no").collect()
    )
    assert [row.report.count("=>") for row in reports] == [1, 2, 3]
    assert (
        reports[-1].report == "data stream first:\nk=>3\ndata stream second:\nk=>1k=>2"
    )
    assert "k=>1k=>2" in capsys.readouterr().out


def test_echo_prints_every_report_in_large_batch(spark, tmp_path, capsys):
    dirs = {name: tmp_path / name for name in ("left", "right", "output", "progress")}
    for side in ("left", "right"):
        dirs[side].mkdir()
    (dirs["left"] / "lines.txt").write_text("".join(f"k{i},v\n" for i in range(50)))
    run("session-reports", "--drain", "--echo", format="text", **dirs)
    assert capsys.readouterr().out.count("=>v") == 50


def test_text_input_requires_trigger_interval_well_below_session_gap(
    spark, tmp_path, monkeypatch
):
    intervals = []
    dirs = dict.fromkeys(("left", "right", "output", "progress"), tmp_path)
    monkeypatch.setattr(
        "rowtide.cli.report_arrivals",
        lambda *args, **options: intervals.append(args[3].interval),
    )
    run("session-reports", format="text", **dirs)
    assert intervals == ["1000 milliseconds"]
    with pytest.raises(SystemExit, match="at most a fifth"):
        run("session-reports", format="text", interval="20 seconds", **dirs)


def test_sync_from_messages_quarantines_every_rejected_message(
    spark, sample_folder, tmp_path
):
    def make_read_payload(**image):
        source = {"db": "billing", "table": "data", "pos": 2**60}
        return json.dumps({"source": source, "op": "r", "ts_ms": 0, "after": image})

    # Synthetic messages; the last four are intentionally malformed.
    payloads = [make_read_payload(id=-1, status=status) for status in "badc"] + [
        make_read_payload(),
        make_read_payload(id="2"),
        make_read_payload(id=3, status=3),
        '{"sou',
    ]
    messages = StreamInputDir(spark, tmp_path / "messages", MESSAGES_SCHEMA)
    messages.deliver(
        *reversed([(msg_no, at(0), payload) for msg_no, payload in enumerate(payloads)])
    )
    options = capture_options(sample_folder, tmp_path) | {
        "feed": messages.path,
        "feed-format": "messages",
    }
    run("sync", "--drain", tables="data", target=tmp_path, **options)
    mirror = KeyedTable(spark, str(tmp_path / "ods_sync_data"))
    assert collect_sorted_tuples(mirror.read().filter("id = -1").select("status")) == [
        ("c",)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "progress" / "quarantine")).select(
        "msg_no", "reason", "payload"
    )
    assert collect_sorted_tuples(rejected_df) == list(
        zip(
            range(4, 8),
            ["bad_key", "bad_key", "bad_value", "no_envelope"],
            payloads[4:],
        )
    )


def test_runs_plan_by_name(spark, sample_folder, capsys):
    run("plan", "hot_row_keys", sample_folder)
    assert "approx_changes" in capsys.readouterr().out
