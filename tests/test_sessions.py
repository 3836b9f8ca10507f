import pytest
from pyspark.errors import SparkRuntimeException

from rowtide.operators.cogroup import LineCogroup, ValueBalance
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.files import LINES_SCHEMA
from rowtide.sources.lines import union_sides, parse_lines
from rowtide.streaming.sessions import (
    SessionTable,
    report_arrivals,
    track_line_sessions,
)
from tests.shop import StreamInputDir, at, make_df
from tests.support import (
    simulate_crash_before_commit,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture
def sides(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "left", LINES_SCHEMA), StreamInputDir(
        spark, tmp_path / "right", LINES_SCHEMA
    )


def make_line(second, text):
    return int(second), at(second), text


def test_parse_lines_requires_content_after_first_comma(spark):
    texts = ["a,b,c", "a,,c", ",b", "a, ", "", "a", "a,", "a,,"]
    lines_df = union_sides(
        make_df(spark, [make_line(*item) for item in enumerate(texts)], LINES_SCHEMA),
        make_df(spark, [], LINES_SCHEMA),
    )
    parsed_df, malformed_df = parse_lines(lines_df)
    assert collect_sorted_tuples(
        parsed_df.select("line_no", "line_key", "line_value")
    ) == [(0, "a", "b"), (1, "a", ""), (2, "", "b"), (3, "a", " ")]
    assert [
        text for (text,) in collect_sorted_tuples(malformed_df.select("line_text"))
    ] == texts[4:]
    with pytest.raises(SparkRuntimeException, match="malformed left line"):
        parse_lines(lines_df, strict=True).accepted.collect()


def test_each_line_emits_cumulative_session_report(spark, sides, progress, tmp_path):
    left, right = sides
    left.deliver(
        make_line(0, "k,one"), make_line(50, "j,four"), make_line(51, "no comma")
    )
    right.deliver(
        make_line(5, "j,two"),
        make_line(10, "k,three"),
        make_line(55, "j,five"),
        make_line(56, "j,six"),
    )
    report_arrivals(left.stream, right.stream, str(tmp_path / "reports"), progress)
    assert collect_sorted_tuples(
        KeyedTable.open(spark, str(tmp_path / "reports"))
        .read()
        .select("line_no", "report")
    ) == [
        (0, "data stream first:\nk=>one\ndata stream second:\n"),
        (5, "data stream first:\ndata stream second:\nj=>two"),
        (10, "data stream first:\nk=>one\ndata stream second:\nk=>three"),
        (50, "data stream first:\nj=>four\ndata stream second:\n"),
        (55, "data stream first:\nj=>four\ndata stream second:\nj=>five"),
        (56, "data stream first:\nj=>four\ndata stream second:\nj=>fivej=>six"),
    ]
    assert collect_sorted_tuples(
        progress.quarantine().read().select("side", "line_text")
    ) == [("left", "no comma")]


def test_late_line_merges_only_adjacent_sessions_idempotently(sides, progress):
    left, right = sides
    cogroup = LineCogroup()
    sessions = SessionTable(progress, cogroup.summary)
    left.deliver(
        make_line(0, "k,a"),
        make_line(60, "k,c"),
        make_line(90.000001, "k,d"),
        make_line(30, "other,e"),
    )
    track_line_sessions(left.stream, right.stream, cogroup, progress)
    right.deliver(make_line(30, "k,b"))
    track_line_sessions(left.stream, right.stream, cogroup, progress)
    simulate_crash_before_commit(progress)
    track_line_sessions(left.stream, right.stream, cogroup, progress)
    assert sorted(
        tuple(row.values())
        for row in collect_dicts(cogroup.final(cogroup.gathered(sessions.read())))
    ) == [
        ("k", at(0), at(90), ["a", "c"], ["b"]),
        ("k", at(90.000001), at(120.000001), ["d"], []),
        ("other", at(30), at(60), ["e"], []),
    ]
    last_batch_df = sessions.batch(sessions.parts()[-1].label).select(
        "line_key", "line_no", "_deleted"
    )
    assert collect_sorted_tuples(last_batch_df) == [
        ("k", 30, False),
        ("k", 60, False),
        ("k", 60, True),
    ]


def test_new_line_upserts_only_its_own_and_later_reports(
    spark, sides, progress, tmp_path
):
    left, right = sides
    reports = KeyedTable(spark, str(tmp_path / "reports"), ["side", "line_no"])
    sessions = SessionTable(progress, LineCogroup().summary)

    def process_and_count_report_entries(side, *lines):
        side.deliver(*lines)
        report_arrivals(left.stream, right.stream, reports.folder.path, progress)
        assert sessions.batch(sessions.parts()[-1].label).count() == len(lines)
        return {
            row.line_no: row.report.count("=>")
            for row in reports.batch(reports.parts()[-1].label).collect()
        }

    assert (
        len(
            process_and_count_report_entries(
                left, *(make_line(2 * n, "k,v") for n in range(300))
            )
        )
        == 300
    )
    assert process_and_count_report_entries(left, make_line(600, "k,next")) == {
        600: 301
    }
    assert process_and_count_report_entries(right, make_line(597, "k,late")) == {
        597: 300,
        598: 301,
        600: 302,
    }


def test_extending_session_rewrites_only_repeated_values(sides, progress):
    left, right = sides
    balance = ValueBalance()
    for side, lines in (
        (left, [make_line(0, "k,a"), make_line(20, "k,b"), make_line(40, "k,c")]),
        (right, [make_line(60, "k,a")]),
    ):
        side.deliver(*lines)
        track_line_sessions(left.stream, right.stream, balance, progress)
    sessions = SessionTable(progress, balance.summary)
    assert collect_sorted_tuples(
        balance.unmatched(sessions.read()).select("line_value")
    ) == [("b",), ("c",)]
    assert collect_sorted_tuples(
        sessions.batch(sessions.parts()[-1].label).select(
            "line_value", "n_left", "n_right"
        )
    ) == [("a", 1, 1)]


def test_running_results_for_session_spanning_multiple_chunks(spark):
    sides = ["left" if line_no % 3 else "right" for line_no in range(700)]
    rows = [
        (side, line_no, at(line_no), "k", str(line_no))
        for line_no, side in enumerate(sides)
    ]
    lines_df = make_df(
        spark,
        rows,
        "side string, line_no bigint, arrived_at timestamp, line_key string, line_value string",
    )
    running_results = collect_dicts(
        LineCogroup().running(LineCogroup().sessions(lines_df))
    )
    assert sorted(row["line_no"] for row in running_results) == list(range(700))
    for row in running_results:
        for side in ("left", "right"):
            assert row[f"{side}_values"] == [
                str(line_no)
                for line_no in range(row["line_no"] + 1)
                if sides[line_no] == side
            ]
