"""Billing database sources and output locations shared by the plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame

from rowtide.catalog import DEFAULT_KEYS, SourceTable
from rowtide.functions.sql import literal
from rowtide.operators.master_detail import MasterDetail
from rowtide.operators.replay import filter_committed_by, current_rows
from rowtide.operators.rows import repartition_scan, union
from rowtide.operators.validation import valid_changes
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.envelopes import parse_envelopes
from rowtide.sources.files import CaptureFolder
from rowtide.sources.snapshots import history
from rowtide.streaming.mirror import get_mirror_name, get_mirror_path
from rowtide.streaming.progress import Progress
from rowtide.workspace import run_in_parallel, scratch_path

DATABASE = "billing"
CONTRACTS = "data"
BILLS = "data_detail"
ACCOUNTS = "account"
SERVER_ZONE = "Asia/Shanghai"


class BillingRun(CaptureFolder):
    """A single run over a capture folder, with its own output directory."""

    @cached_property
    def log(self) -> DataFrame:
        return self.read("change_log")

    @property
    def log_stream(self) -> DataFrame:
        return self.stream("change_log")

    @property
    def tables(self) -> list[SourceTable]:
        """All billing tables in the catalog, with contracts and bills first."""
        return sorted(
            self.catalog.tables(DATABASE),
            key=lambda table: table.name not in (CONTRACTS, BILLS),
        )

    @property
    def payments(self) -> SourceTable:
        """The payments table on the second server, whose feed is raw text."""
        return self.catalog.table("pay", "payment")

    @property
    def envelopes(self) -> DataFrame:
        """Parsed change envelopes from the second server's feed."""
        return parse_envelopes(repartition_scan(self.read("wire_messages")))

    @property
    def contracts_and_bills(self) -> MasterDetail:
        return MasterDetail(self.table(CONTRACTS), self.table(BILLS))

    def table(self, name: str) -> SourceTable:
        return self.catalog.table(DATABASE, name)

    def valid_changes(self, *names: str) -> DataFrame:
        return valid_changes(self.log, *map(self.table, names))

    def history(
        self, name: str, columns: Sequence[str] | None = None, *, distinct: bool = False
    ) -> DataFrame:
        return history(self.log, self, self.table(name), columns, distinct=distinct)

    def history_until(self, name: str, cutoff: datetime) -> DataFrame:
        """Return the table's ``history`` without reading changes committed after ``cutoff``."""
        return history(filter_committed_by(self.log, cutoff), self, self.table(name))

    def current_rows(
        self, name: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        return current_rows(self.history(name, columns)).drop("_seq")

    def output(self, name: str) -> str:
        return f"{self._output_folder}/{name}"

    def keyed_table(self, name: str, keys: Sequence[str] = DEFAULT_KEYS) -> KeyedTable:
        return KeyedTable(self.spark, self.output(name), keys)

    @property
    def lake(self) -> str:
        """The root directory of the mirror tables."""
        return self.output("lake")

    def mirror(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, get_mirror_path(self.lake, self.table(name)))

    def read_mirrors(
        self,
        names: Sequence[str] | None = None,
        reader: Callable[[KeyedTable], DataFrame] = KeyedTable.read,
    ) -> DataFrame:
        """Union the written mirrors, adding each one's name as a ``mirror`` column. Missing columns are null."""

        def read_with_mirror_name(name: str) -> DataFrame:
            return reader(self.mirror(name)).selectExpr(
                f"{literal(get_mirror_name(self.table(name)))} AS mirror", "*"
            )

        tables = self.tables if names is None else map(self.table, names)
        return union(
            run_in_parallel(
                self.spark,
                (partial(read_with_mirror_name, table.name) for table in tables),
            )
        )

    def quarantine(self, keys: Sequence[str] = ("seq",)) -> AppendTable:
        return self.progress().quarantine(keys)

    def progress(self, name: str = "progress") -> Progress:
        return Progress(
            self.spark,
            self.output(name),
            drain=True,
            quarantine_path=self.output("quarantine"),
        )

    @cached_property
    def _output_folder(self) -> str:
        return scratch_path(self.spark, "run")
