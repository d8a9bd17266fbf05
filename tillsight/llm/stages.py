"""Run a pipeline of corpus stages, checkpointing each so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.documents import read_corpus_table
from tillsight.sources.storage import (
    is_complete,
    commit_staged,
    retire_entry,
    staging_folder,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageMetrics(NamedTuple):
    """Input and output document counts for a stage."""

    stage: str
    n_read: int
    n_kept: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> list[StageMetrics]:
    """Run the stages on the ``documents`` table, writing each to ``<output_dir>/<name>.parquet``.

    Each output is committed only once complete. Outputs due to be recomputed are invalidated
    first, so a stale downstream output is never paired with a new upstream one. With ``resume``,
    stages completed by the previous run are skipped; use it only if the input is unchanged.
    """

    def should_skip(output_name: str) -> bool:
        return resume and is_complete(spark, f"{output_dir}/{output_name}")

    output_names = [f"{name}.parquet" for name, _ in stages]
    docs = read_corpus_table(spark, data_dir, "documents")
    pending = list(dropwhile(should_skip, output_names))
    for output_name in pending:
        retire_entry(spark, output_dir, output_name)
    metrics, n_read = [], docs.count()
    for output_name, (name, stage) in zip(output_names, stages):
        if output_name in pending:
            with staging_folder(spark, output_dir) as staging_dir:
                stage(spark, docs, data_dir).write.parquet(
                    f"{staging_dir}/{output_name}"
                )
                commit_staged(spark, staging_dir, output_dir, output_name)
        docs = spark.read.parquet(f"{output_dir}/{output_name}")
        metrics.append(StageMetrics(name, n_read, docs.count()))
        n_read = metrics[-1].n_kept
    return metrics
