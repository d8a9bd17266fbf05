"""Test the CLI and resuming interrupted pipeline runs."""

import pyarrow.parquet as pq
import pytest
from tests.llm.support import rows_to_arrow, make_document, make_edge_case_rows
from tillsight.llm.__main__ import main
from tillsight.llm.stages import run_stages


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def stop(spark, docs, data_dir):
    raise RuntimeError("stopped")


def write_corpus(data_dir, n_docs):
    rows = [make_document(n, "kalo") for n in range(n_docs)]
    pq.write_table(rows_to_arrow(rows), data_dir / "documents.parquet")
    return str(data_dir), str(data_dir / "out")


def test_resume_skips_completed_stages_and_ignores_stale_output(spark, tmp_path):
    even_stage = ("even", make_filter_stage("doc_id % 2 = 0"))
    large_stage = ("large", make_filter_stage("doc_id > 2"))
    assert run_stages(spark, [even_stage, large_stage], *write_corpus(tmp_path, 0)) == [
        ("even", 0, 0),
        ("large", 0, 0),
    ]
    corpus_dirs = write_corpus(tmp_path, 10)
    with pytest.raises(RuntimeError, match="stopped"):
        run_stages(spark, [even_stage, ("large", stop)], *corpus_dirs)
    assert not (tmp_path / "out" / "large.parquet").exists()
    resumed_counts = run_stages(
        spark, [("even", stop), large_stage], *corpus_dirs, resume=True
    )
    assert resumed_counts == [("even", 10, 5), ("large", 5, 3)]


def test_job_command_writes_one_output_row_per_input_row(spark, tmp_path):
    pq.write_table(rows_to_arrow(make_edge_case_rows()), tmp_path / "documents.parquet")
    main(["licence_scan", str(tmp_path), "--output", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out" / "licence_scan.parquet").num_rows == len(
        make_edge_case_rows()
    )
