"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.sql import ident, quote_identifiers


class ValidationResult(NamedTuple):
    """An input split into rows that passed validation and rows to quarantine."""

    accepted: DataFrame
    rejected: DataFrame


def select_columns(df: DataFrame, /, *names: str, **exprs: str) -> DataFrame:
    """Select the named columns, followed by the columns computed from ``exprs``."""
    return df.selectExpr(*map(ident, names), *_alias_exprs(exprs))


def extend(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add new columns."""
    return df.selectExpr("*", *_alias_exprs(exprs))


def update(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Replace existing columns, preserving column order."""
    replacements = {
        name: F.expr(expr) for name, expr in exprs.items() if expr != ident(name)
    }
    return df.withColumns(replacements) if replacements else df


def unpack(df: DataFrame, struct_expr: str) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    Passing the struct through a generator blocks predicate pushdown on its fields. With a plain
    projection, each pushed-down filter would re-evaluate the struct.
    """
    return df.selectExpr("*", f"inline(array({struct_expr}))")


def aggregate(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the given aggregates."""
    return df.groupBy(*map(ident, keys)).agg(*map(F.expr, _alias_exprs(agg_exprs)))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Map-side partial aggregation avoids skew from hot keys."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = aggregate(
        df,
        keys,
        _latest=f"max_by(struct({quote_identifiers(value_columns)}), struct({quote_identifiers(order)}))",
    )
    return latest.selectExpr(
        *(
            ident(name) if name in keys else f"_latest.{ident(name)}"
            for name in df.columns
        )
    )


def repartition_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan by size before expensive parsing if it has far fewer partitions than there are cores."""
    is_underpartitioned = (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if is_underpartitioned else df


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {ident(name)}" for name, expr in exprs.items()]
