"""Column profiling to detect when a sync has silently nulled out a column or collapsed its cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowtide.functions.sql import ident, literal
from rowtide.operators.rows import select_columns
from rowtide.operators.traffic import HLL_PRECISION


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact ``n_rows`` and ``n_nulls``, plus ``approx_distinct``, for each column in a single pass."""
    agg_exprs = {"n_rows": "count(*)"}
    profile_exprs = []
    for index, name in enumerate(columns):
        # Hash the values because the HLL sketch supports few types and would skip empty strings.
        hash_expr = f"if({ident(name)} IS NULL, NULL, xxhash64({ident(name)}))"
        agg_exprs[f"filled_{index}"] = f"count({ident(name)})"
        agg_exprs[f"distinct_{index}"] = (
            f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {HLL_PRECISION}))"
        )
        profile_exprs.append(
            f"struct({literal(name)} AS col_name, n_rows, n_rows - filled_{index} AS n_nulls, "
            f"least(distinct_{index}, filled_{index}) AS approx_distinct)"
        )
    return select_columns(df, **agg_exprs).selectExpr(
        f"inline(array({', '.join(profile_exprs)}))"
    )
