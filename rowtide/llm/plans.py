"""Predefined pipelines over a corpus directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Each pipeline takes a SparkSession and the corpus directory, and returns one row per document. Large outputs are
reported as digests, which are sufficient to compare two runs. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowtide.filesystem import escape_glob
from rowtide.llm import bpe
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.exact_dedup import find_exact_duplicates
from rowtide.llm.quality import QualityModel, score_quality, train_quality
from rowtide.llm.sharding import assign_shards, write_shards
from rowtide.llm.simhash import find_near_duplicates
from rowtide.llm.substrings import remove_duplicate_substrings
from rowtide.llm.token_files import TextEncoder, read_token_files, write_token_files
from rowtide.llm.toxicity import score_toxicity, train_toxicity
from rowtide.workspace import scratch_path

N_SHARDS = 64
_QUALITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"
_TOXICITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 5 <=> 0"


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{corpus_dir}/{name}.parquet"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition the DataFrame if it has fewer partitions than the default parallelism."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def load_multilingual_vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_rank_file(_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def train_quality_model(documents: DataFrame, corpus_dir: str) -> QualityModel:
    """Train a quality model on two thirds of the labels, holding out the rest for evaluation."""
    return train_quality(
        documents,
        table(documents.sparkSession, corpus_dir, "labels").filter(
            f"NOT ({_QUALITY_HOLDOUT_FILTER})"
        ),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document to count its tokens and show that tokenization is lossless."""
    vocabulary = load_multilingual_vocabulary()
    decoded_df = bpe.decode(
        bpe.encode(_read_documents(spark, corpus_dir), vocabulary, packed=True),
        vocabulary,
    )
    return decoded_df.selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for quality and flag those in the holdout set."""
    documents = _read_documents(spark, corpus_dir)
    scored_df = score_quality(documents, train_quality_model(documents, corpus_dir))
    return scored_df.selectExpr(
        "doc_id", f"{_QUALITY_HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping them only in the first document that contains them."""
    deduplicated_df = remove_duplicate_substrings(table(spark, corpus_dir, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the documents to balanced shards, then read them back to report each document's shard."""
    sharded_df = assign_shards(table(spark, corpus_dir, "documents"), N_SHARDS)
    path = scratch_path(spark, "shards")
    write_shards(sharded_df, path)
    stored_df = spark.read.schema(sharded_df.schema).parquet(escape_glob(path))
    return stored_df.selectExpr(
        "doc_id", "shard", "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes"
    )


def exact_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(_read_documents(spark, corpus_dir)).drop("text_key")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag those with at least 5% overlap."""
    return find_contamination(
        _read_documents(spark, corpus_dir), table(spark, corpus_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by transitively linking fingerprints within Hamming distance 4."""
    clusters_df = find_near_duplicates(_read_documents(spark, corpus_dir))
    return clusters_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def token_file_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, then read them back to report each document's offset."""
    path = scratch_path(spark, "tokens")
    encoder = TextEncoder(_tokenizer_path("byte_bpe_50k.json"))
    write_token_files(table(spark, corpus_dir, "documents"), path, encoder)
    stored_df = read_token_files(spark, path, packed=True)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity with a lexicon trained on 80% of the labels, and flag the holdout set."""
    documents = _read_documents(spark, corpus_dir)
    model = train_toxicity(
        documents,
        table(spark, corpus_dir, "labels").filter(f"NOT ({_TOXICITY_HOLDOUT_FILTER})"),
    )
    return score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{_TOXICITY_HOLDOUT_FILTER} AS held_out",
        "score",
        "predicted",
        "n_matches",
        "n_quoted",
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return ensure_min_partitions(table(spark, corpus_dir, "documents"))


def _tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
