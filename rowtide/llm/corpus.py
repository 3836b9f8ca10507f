"""DataFrame helpers shared by the corpus operators: selecting texts, joining labels and applying filter decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.sql import ident, quote_identifiers
from rowtide.operators.rows import aggregate, extend, select_columns
from rowtide.settings import broadcast_keys
from rowtide.workspace import materialize_with_metrics, written

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
TEXT_KEY = "xxhash64(text)"
"""Secondary join key that keeps a filter decision from applying to a different text with the same id."""


def select_texts(documents: DataFrame, **extra_columns: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra column expressions."""
    return select_columns(documents, doc_id=DOC_ID, text=TEXT, **extra_columns)


def join_labels(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join texts to their ``label`` of 0 or 1. Null or conflicting labels are treated as missing."""
    valid_df = select_columns(
        labels, doc_id=DOC_ID, label=f"CAST({ident(label_col)} AS INT)"
    ).filter("label IN (0, 1)")
    consistent_df = aggregate(
        valid_df, ["doc_id"], label="min(label)", highest="max(label)"
    ).filter("label = highest")
    consistent_df, metrics = materialize_with_metrics(
        written, consistent_df.drop("highest"), n="count(*)"
    )
    return select_texts(documents).join(
        broadcast_if_small(consistent_df, metrics["n"]), "doc_id"
    )


def assign_balanced_groups(
    documents: DataFrame, group_bytes: int
) -> tuple[DataFrame, int]:
    """Return the texts assigned to a ``group`` of about ``group_bytes``, and the group count (at least one per core).

    Assignment uses a row hash, so it is deterministic across passes and retries. If duplicates of one row would
    exceed the group size, all rows are first materialised with a unique id that salts the hash to avoid skew.
    """
    df = select_texts(documents)
    sizes_df = select_columns(
        df, key="xxhash64(doc_id, text)", n_bytes="octet_length(text) + 16L"
    )
    key_stats_df = aggregate(sizes_df, ["key"], total="sum(n_bytes)", n_rows="count(*)")
    n_bytes, is_skewed = key_stats_df.selectExpr(
        "sum(total)", f"bool_or(n_rows > 1 AND total > {group_bytes})"
    ).first()
    if is_skewed:
        df = written(extend(df, serial="monotonically_increasing_id()"))
    n_groups = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((n_bytes or 0) / group_bytes),
    )
    return (
        select_columns(
            df,
            "doc_id",
            "text",
            group=f"pmod(xxhash64({quote_identifiers(df.columns)}), {n_groups})",
        ),
        n_groups,
    )


def filter_kept_documents(
    documents: DataFrame, decisions: DataFrame, *, once: bool = False
) -> DataFrame:
    """Drop documents rejected by a ``(doc_id, text_key, kept)`` decision, preserving all input columns.

    With ``once``, also deduplicate on ``doc_id`` and ``text``.
    """
    per_doc_df = aggregate(
        decisions, ["doc_id", "text_key"], kept="bool_and(kept)", n="count(*)"
    )
    flagged_df = select_columns(
        per_doc_df.filter(f"NOT kept OR ({once} AND n > 1)"),
        "doc_id",
        "text_key",
        "kept",
    )
    flagged_df, metrics = materialize_with_metrics(
        written, flagged_df, n="count(*)", n_repeated="count_if(kept)"
    )

    def join_keys(keys_df: DataFrame, how: str) -> DataFrame:
        same_id = documents["doc_id"].cast("long").eqNullSafe(keys_df["doc_id"])
        same_text = F.xxhash64(documents["text"]) == keys_df["text_key"]
        return documents.join(
            broadcast_if_small(keys_df, metrics["n"]), same_id & same_text, how
        )

    if not metrics["n_repeated"]:
        return join_keys(flagged_df, "anti")
    return join_keys(flagged_df, "anti").union(
        join_keys(flagged_df.filter("kept"), "semi").dropDuplicates(["doc_id", "text"])
    )


def broadcast_if_small(keys_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count is within the configured threshold. Assumes narrow rows."""
    return (
        F.broadcast(keys_df)
        if n_rows <= broadcast_keys(keys_df.sparkSession)
        else keys_df
    )
