"""Exact deduplication by Golomb-coded fingerprint exchange (Sanders, Schlag and Müller, IEEE Big Data 2013).

Most documents are unique, and a short fingerprint is enough to prove it. Each partition sends its sorted,
compressed fingerprints to the tasks that own their hash ranges and receives a bitmap marking those that occur more
than once. Only these candidate duplicates have their text shuffled and compared byte for byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rowtide.llm import golomb
from rowtide.llm.arrays import sort_and_cap_duplicates
from rowtide.llm.corpus import DOC_ID, TEXT, TEXT_KEY, filter_kept_documents
from rowtide.llm.storage import resolve_filesystem, resolve_new_output_path
from rowtide.llm.tasks import map_groups, map_partitions
from rowtide.operators.rows import aggregate, extend, select_columns
from rowtide.operators.skew import lookup_join
from rowtide.workspace import scratch_path, written

# Match only whitespace that needs replacing, so the regex engine can skip single spaces.
_NORMALISED = rf"regexp_replace({TEXT}, r'[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++', ' ')"
_FINGERPRINTS_PER_OWNER = 2_000_000


def find_exact_duplicates(
    documents: DataFrame, *, false_suspect_rate: float = 0.001
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept``, ``text_sha256`` of the normalised text, and ``text_key``. Null and empty texts form one group.
    Duplicate input rows each count towards ``group_size`` and get the same result.

    ``false_suspect_rate`` is the false positive rate: the fraction of unique texts that may be shuffled
    unnecessarily. Halving it costs one bit per fingerprint, and it never affects the result.
    """
    if not 1e-9 <= false_suspect_rate <= 1:
        raise ValueError("the false suspect rate must lie between 1e-9 and 1")
    spark = documents.sparkSession
    n_rows = documents.count()
    n_owners = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / _FINGERPRINTS_PER_OWNER),
    )
    bits = math.ceil(n_rows / n_owners / false_suspect_rate).bit_length()
    rows = select_columns(documents, doc_id=DOC_ID, text_key=TEXT_KEY, text=_NORMALISED)
    rows = extend(
        rows,
        text_sha256="sha2(text, 256)",
        fingerprint=f"pmod(xxhash64(text), {n_owners << bits}L)",
    )

    bitmaps_path = resolve_new_output_path(spark, scratch_path(spark, "bitmaps"))
    _exchange_fingerprints(rows.select("fingerprint"), bits).repartition(
        "sender"
    ).write.partitionBy("sender").parquet(bitmaps_path)
    screened_df = written(_with_suspect_texts(rows, bitmaps_path, bits))

    candidates_df = screened_df.filter("text IS NOT NULL")
    dedup_keys = ["text_sha256", "text"]
    groups_df = written(
        aggregate(
            candidates_df, dedup_keys, keep_id="min(doc_id)", group_size="count(*)"
        )
    )
    verified_df = lookup_join(
        candidates_df, groups_df, dedup_keys, "inner", stored=True
    )
    unique_df = extend(
        screened_df.filter("text IS NULL"), keep_id="doc_id", group_size="1L"
    )
    return unique_df.unionByName(verified_df).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns."""
    return filter_kept_documents(
        documents, find_exact_duplicates(documents, **options), once=True
    )


def _exchange_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Shuffle fingerprint packets to their range owners and return each with a bitmap marking global duplicates."""

    def encode_partition(batches):
        keys = np.concatenate(
            [np.zeros(0, np.int64), *(batch["fingerprint"] for batch in batches)]
        )
        owners, packets = golomb.encode_packets(sort_and_cap_duplicates(keys), bits)
        yield np.full(len(owners), TaskContext.get().partitionId()), owners, packets

    def flag_duplicates(group):
        keys, offsets = golomb.decode(group["packet"])
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return *(column.combine_chunks() for column in group.columns), golomb.bitmaps(
            counts[inverse] > 1, offsets
        )

    schema = "sender int, owner long, packet binary"
    return map_groups(
        map_partitions(fingerprints, encode_partition, schema),
        "owner",
        flag_duplicates,
        f"{schema}, bitmap binary",
    )


def _with_suspect_texts(rows: DataFrame, mailboxes: str, bits: int) -> DataFrame:
    """Rescan the rows and null out the texts that each partition's bitmaps under ``mailboxes`` prove unique.

    Each bitmap is stored with its packet, so it is valid for any task that reads it. If the rows are partitioned
    differently on this scan, more of them remain candidates, but the final result is unchanged.
    """

    def nullify_unique_texts(batches):
        unique_keys = _globally_unique_fingerprints(
            f"{mailboxes}/sender={TaskContext.get().partitionId()}", bits
        )
        for batch in batches:
            keys = batch["fingerprint"].to_numpy()
            is_unique = unique_keys[np.searchsorted(unique_keys, keys)] == keys
            yield batch["doc_id"], batch["text_key"], batch["text_sha256"], pc.if_else(
                is_unique, None, batch["text"]
            )

    return map_partitions(
        rows,
        nullify_unique_texts,
        "doc_id long, text_key long, text_sha256 string, text string",
    )


def _globally_unique_fingerprints(partition_path: str, bits: int) -> np.ndarray:
    """Return a partition's globally unique fingerprints in ascending order, followed by a max-int64 sentinel."""
    file_system, path = resolve_filesystem(partition_path)
    unique_keys = [np.array([np.iinfo(np.int64).max])]
    if file_system.get_file_info(path).type != FileType.NotFound:
        bitmap_table = pq.read_table(path, filesystem=file_system, use_threads=False)
        low_bits, offsets = golomb.decode(bitmap_table["packet"])
        keys = (
            np.repeat(bitmap_table["owner"].to_numpy(), np.diff(offsets)) << bits
            | low_bits
        )
        unique_keys.append(
            keys[~golomb.unpack_bitmaps(bitmap_table["bitmap"], offsets)]
        )
    return np.sort(np.concatenate(unique_keys))
