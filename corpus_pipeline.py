"""Convert raw documents to token ids: quality filtering, exact and near deduplication, decontamination, BPE encoding.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory, which also contains
``labels`` and ``benchmark``. Every stage except the last preserves the input schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import bpe, plans
from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.exact_dedup import drop_exact_duplicates
from rowtide.llm.quality import drop_low_quality
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.llm.storage import read_or_materialize
from rowtide.workspace import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Keep all if there are no labels."""
    corpus = plans.ensure_min_partitions(plans.table(spark, sf_dir, "documents"))
    return drop_low_quality(
        plans.ensure_min_partitions(docs), plans.train_quality_model(corpus, sf_dir)
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null text is treated as empty. Identical rows are also deduplicated.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each SimHash cluster.

    Texts with no words form a single cluster. Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, plans.table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids``. Null and empty texts produce no tokens."""
    return bpe.encode(docs, plans.load_multilingual_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet on shared storage for the next stage.

    Each stage writes to a subdirectory of ``output``, which defaults to a new shared scratch directory. Reusing an
    earlier run's ``output`` resumes after its last completed stage, so use a separate ``output`` for each corpus.
    """
    docs = plans.table(spark, sf_dir, "documents")
    output = output or scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        docs = read_or_materialize(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
