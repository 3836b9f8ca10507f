"""Join the changes of a master table and its detail table in tumbling windows of arrival time.

Windows are epoch-aligned and half-open, and no state is kept between them: a detail whose
master did not change in the same window is never joined. ``misses`` and ``sweep`` measure that loss.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowtide.catalog import SourceTable
from rowtide.functions.images import parsed
from rowtide.functions.sql import array, ident
from rowtide.functions.temporal import MICROS_PER_SECOND, floor_to, window_start_micros
from rowtide.operators.capture import filter_by_tables
from rowtide.operators.changelog import IS_AFTER, to_upsert_changelog, to_changelog
from rowtide.operators.ordered import KeyedWindow, highest, running_min
from rowtide.operators.rows import aggregate, extend, select_columns, union, unpack

WINDOW_JOIN_KEYS = ("_window", "_join_key")
MASTER_ORDER = ("_master_seq", "_master_sub_seq")
DETAIL_ORDER = ("_detail_seq", "_detail_sub_seq")


@dataclass(frozen=True)
class MasterDetail:
    """A master table and a detail table that references it through ``foreign_key``."""

    master: SourceTable
    detail: SourceTable
    foreign_key: str = "data_id"
    window_seconds: int = 10

    def __post_init__(self):
        if len(self.master.keys) != 1:
            raise ValueError(
                f"master table {self.master.path} needs a key of one column"
            )

    @property
    def tables(self) -> tuple[SourceTable, SourceTable]:
        return self.master, self.detail

    @property
    def master_key(self) -> str:
        return self.master.keys[0]

    def join_column(self, table: SourceTable) -> str:
        return self.foreign_key if table == self.detail else self.master_key

    def split(self, valid_df: DataFrame) -> DataFrame:
        """Return the changelog of both tables with ``side`` and ``join_key``, dropping rows with a null join key."""

        def join_key_expr(table: SourceTable) -> str:
            name = self.join_column(table)
            return self._as_key(f"{parsed('image', table.forms([name]))}.{ident(name)}")

        master_expr = (
            f"struct('master' AS side, {join_key_expr(self.master)} AS join_key)"
        )
        detail_expr = (
            f"struct('detail' AS side, {join_key_expr(self.detail)} AS join_key)"
        )
        images = to_changelog(filter_by_tables(valid_df, self.tables))
        return unpack(
            images, f"if({self.master.condition}, {master_expr}, {detail_expr})"
        ).filter("join_key IS NOT NULL")

    def columns_for(
        self, table: SourceTable, output_columns: Collection[str]
    ) -> list[str]:
        """Return the columns to read from ``table`` so that joined rows contain ``output_columns``.

        Detail columns take precedence on name conflicts, even when null, so the master's are not needed.
        """
        if table == self.detail:
            return [
                name
                for name in table.column_names
                if name in output_columns or name == self.foreign_key
            ]
        master_columns = set(output_columns) - set(self.detail.column_names)
        return [
            name
            for name in table.column_names
            if name in master_columns or name == self.master_key
        ]

    def in_cells(
        self, images: DataFrame, table: SourceTable, output_columns: Collection[str]
    ) -> DataFrame:
        """Key one table's typed images by ``WINDOW_JOIN_KEYS``. Joining both sides on these yields merged rows."""
        side = "detail" if table == self.detail else "master"
        key = self.join_column(table)
        shadowed_columns = self.detail.column_names if side == "master" else ()
        return select_columns(
            images.filter(f"{ident(key)} IS NOT NULL"),
            *(
                name
                for name in table.column_names
                if name in output_columns and name not in shadowed_columns
            ),
            _join_key=self._as_key(ident(key)),
            _window=window_start_micros("_arrived_at", self.window_seconds),
            **{
                f"_{side}_seq": "_seq",
                f"_{side}_sub_seq": "_sub_seq",
                f"_{side}_deleted": "_op = 'd'",
            },
        )

    def misses(self, valid_df: DataFrame) -> DataFrame:
        """Return unmatched detail changes with ``nearest_micros``, the time to their master's closest change."""
        columns = list(dict.fromkeys([*self.detail.keys, self.foreign_key]))
        masters = select_columns(
            to_upsert_changelog(valid_df, self.master, [self.master_key]),
            _join_key=self._as_key(ident(self.master_key)),
            _at="unix_micros(_arrived_at)",
        )
        details = select_columns(
            to_upsert_changelog(valid_df, self.detail, columns).filter(
                f"{IS_AFTER} AND {ident(self.foreign_key)} IS NOT NULL"
            ),
            "_seq",
            *columns,
            _join_key=self._as_key(ident(self.foreign_key)),
            _at="unix_micros(_arrived_at)",
        )
        master_arrival = "if(_seq IS NULL, _at, NULL)"
        timeline = KeyedWindow.of(
            union([masters, details]),
            ["_join_key"],
            ["_at", "_seq"],
            once_per=["_at", "_seq"],
        )
        with_master_times = (
            timeline.earlier(_previous=highest(master_arrival))
            .later(_next=running_min(master_arrival))
            .rows
        )
        detail_window, previous_window, next_window = (
            floor_to(column, self.window_seconds * MICROS_PER_SECOND)
            for column in ("_at", "_previous", "_next")
        )
        return select_columns(
            with_master_times.filter(
                f"_seq IS NOT NULL AND NOT {detail_window} <=> {previous_window} AND NOT {detail_window} <=> {next_window}"
            ),
            seq="_seq",
            **{name: ident(name) for name in columns},
            window_start=f"timestamp_micros({detail_window})",
            nearest_micros="least(_at - _previous, _next - _at)",
        )

    def sweep(self, valid_df: DataFrame, window_seconds: Sequence[int]) -> DataFrame:
        """Count the matched detail images and the resulting join pairs for each window size.

        Pair counts are derived from each side's row count per key and window, without running the join.
        """
        sizes_expr = f"explode({array(dict.fromkeys(window_seconds))})"
        base_window_start = window_start_micros("arrived_at", math.gcd(*window_seconds))
        images = select_columns(
            self.split(valid_df),
            "seq",
            "sub_seq",
            "join_key",
            is_master="side = 'master'",
            at=base_window_start,
        )
        images_by_size = extend(images.distinct(), window_seconds=sizes_expr)
        window_counts = aggregate(
            extend(
                images_by_size,
                start=floor_to("at", f"window_seconds * {MICROS_PER_SECOND}L"),
            ),
            ["window_seconds", "join_key", "start"],
            m="count_if(is_master)",
            n="count_if(NOT is_master)",
        )
        # Add a zero-count row per window size so that every size is reported even when the log has no images.
        zero_counts = select_columns(
            valid_df.sparkSession.range(1, numPartitions=1),
            window_seconds=sizes_expr,
            m="0L",
            n="0L",
        )
        return aggregate(
            union([window_counts, zero_counts]),
            ["window_seconds"],
            n_details="sum(n)",
            n_matched="sum(if(m > 0, n, 0))",
            n_pairs="sum(m * n)",
            max_pairs="max(m * n)",
        )

    def _as_key(self, expr: str) -> str:
        """Cast an expression to the master key's type so that both sides' join keys are comparable."""
        return f"try_cast({expr} AS {self.master.forms()[self.master_key].json_type})"
