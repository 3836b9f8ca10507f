from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from rowtide.llm.plans import table
from rowtide.workspace import written
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, stored


def deduplicate_rows(rows, key_fn):
    return set(
        {
            key_fn(text): (doc_id, text) for doc_id, text in sorted(rows, reverse=True)
        }.values()
    )


def test_each_stage_correctly_transforms_previous_output(
    spark, sample_folder, tiktoken_ids
):
    stage_dfs = [table(spark, sample_folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(written(stage(spark, stage_dfs[-1], sample_folder)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, high_quality, exact_deduped, near_deduped, decontaminated = (
        set(collect_multiset(df, "doc_id", "text")) for df in stage_dfs[:-1]
    )
    assert raw > high_quality > exact_deduped > near_deduped > decontaminated

    high_quality_ids = {doc_id for doc_id, _ in high_quality}
    true_labels = stored(sample_folder, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in high_quality_ids) == label for doc_id, label in true_labels
    ) > 0.98 * len(true_labels)
    assert exact_deduped == deduplicate_rows(high_quality, brute_force.normalised)
    fingerprints = {text: brute_force.simhash(text) for _, text in exact_deduped}
    components = brute_force.hamming_groups(fingerprints.values(), 4)
    assert near_deduped == deduplicate_rows(
        exact_deduped, lambda text: components[fingerprints[text]]
    )
    benchmark_items = stored(sample_folder, "benchmark", "item_id", "text")
    matches = {
        row: brute_force.contamination(row[1], benchmark_items) for row in near_deduped
    }
    assert decontaminated == {
        row
        for row, (n_words, hits, _) in matches.items()
        if not hits or 20 * len(hits) < n_words
    }
    assert collect_multiset(stage_dfs[-1], "doc_id", "ids") == Counter(
        (doc_id, tuple(tiktoken_ids(text))) for doc_id, text in decontaminated
    )


def test_all_stages_handle_edge_cases(spark, odd, sample_folder):
    docs_df = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = written(stage(spark, docs_df, sample_folder))
        assert docs_df.columns == odd.columns and collect_multiset(
            docs_df, "doc_id", "text"
        ) <= Counter(EDGE_CASE_ROWS)
    assert (
        collect_multiset(
            corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_folder), "doc_id"
        )
        == collect_multiset(docs_df, "doc_id")
        != {}
    )


def test_rerun_resumes_after_last_completed_stage(
    spark, sample_folder, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "stages [1]")
    started_stages = []

    def run_pipeline(**conditions):
        def make_stage(name):
            return lambda _, df, __: started_stages.append(name) or df.filter(
                conditions[name]
            )

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )
        return corpus_pipeline.run(spark, sample_folder, output=output_dir)

    with pytest.raises(PySparkException, match="made up"):
        run_pipeline(
            long="n_chars > 500",
            short="raise_error('a failure that is made up for the test') IS NULL",
        )
    result_df = run_pipeline(long="n_chars > 500", short="n_chars < 900")
    assert started_stages == ["long", "short", "short"]
    sizes = stored(sample_folder, "documents", "doc_id", "n_chars")
    assert (
        collect_multiset(result_df, "doc_id", "n_chars")
        == Counter(row for row in sizes if 500 < row[1] < 900)
        != {}
    )


def test_empty_corpus_returns_no_rows(spark, sample_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == ["doc_id", "n_tokens", "ids"] and not collect_multiset(
        encoded_df
    )
