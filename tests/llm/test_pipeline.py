"""End-to-end pipeline tests on the sample corpus."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from screentally.llm import rows
from screentally.llm.corpus import load_table
from screentally.session import settings
from tests.llm.test_near_duplicates import brute_force
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import NO_AUTOMATIC_BROADCAST, arrow_table, assert_rows, to_tuples


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sources, monkeypatch
):
    source, stage_inputs = sources["sample"], []

    def record_inputs(stage):
        def wrapper(spark, docs_df, *args):
            assert docs_df.dtypes == load_table(spark, source, "documents").dtypes
            stage_inputs.append(to_tuples(docs_df.toArrow()))
            return stage(spark, docs_df, *args)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_rows = corpus_pipeline.run(spark, source).orderBy("start").collect()
    raw, quality_filtered, deduplicated, decontaminated, mixed = stage_inputs

    labels = to_tuples(pq.read_table(f"{source}/labels.parquet"))
    retained_ids = {row[0] for row in quality_filtered}
    confusion_matrix = Counter(
        (quality, doc_id in retained_ids) for doc_id, quality, _ in labels
    )
    assert set(quality_filtered) < set(raw)
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )
    assert sorted(row[0] for row in deduplicated) == sorted(
        {row[1] for row in brute_force(quality_filtered)}
    )
    benchmark_items = [
        text.lower()
        for _, text in to_tuples(pq.read_table(f"{source}/benchmark.parquet"))
    ]
    contaminated = {
        row
        for row in deduplicated
        if any(item in row[1].lower() for item in benchmark_items)
    }
    assert contaminated and set(decontaminated) == set(deduplicated) - contaminated
    assert set(mixed) < set(decontaminated) and len(set(mixed)) < len(mixed)
    assert [row.doc_id for row in output_rows] == sorted(row[0] for row in mixed)


def test_shuffle_joins_and_task_retries_produce_same_token_files(
    spark, sources, monkeypatch
):
    expected = corpus_pipeline.run(spark, sources["sample"]).collect()
    original_slices = rows._slices

    def fail_first_attempt(batches, size):
        yield from original_slices(batches, size)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the task is lost after it has done its work")

    monkeypatch.setattr(rows, "_slices", fail_first_attempt)
    monkeypatch.setattr(rows, "fits_broadcast", lambda stored: False)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert_rows(corpus_pipeline.run(spark, sources["sample"]), expected)


def test_handles_edge_case_documents_with_empty_labels_and_benchmark(spark, tmp_path):
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS),
        tmp_path / "documents.parquet",
    )
    for table in ("labels", "benchmark"):
        (tmp_path / f"{table}.parquet").mkdir()
    output_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "tokens")
    ).collect()
    assert output_rows and {row.doc_id for row in output_rows} <= {
        row[0] for row in EDGE_CASE_DOCUMENTS
    } - {9002, 9003}
