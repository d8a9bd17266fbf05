"""Test benchmark overlap detection against a brute-force implementation and the reference SQL."""

import random
import re
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_document,
    documents,
    frame,
    make_edge_case_rows,
    no_broadcast_session,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_records
from tillsight.llm import decontamination, queries
from tillsight.llm.decontamination import OverlapSettings, compute_benchmark_overlap


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lowercased))


def make_benchmark_df(spark, items):
    return frame(spark, items, item_id="int64", text="string")


def reference_overlap(rows, items, window_size):
    windows = {}
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - window_size + 1, bool(words))):
            windows.setdefault(words[i : i + window_size], set()).add(item_id)
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for length in {len(window) for window in windows}:
            for i in range(len(words) - length + 1):
                if item_ids := windows.get(words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
        ends = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
            "item_ids": sorted(matched_ids - {None}),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(words),
        }


@pytest.mark.parametrize(
    "settings",
    [
        OverlapSettings(),
        OverlapSettings(window_words=6, shingle_words=2, block_rows=25),
    ],
    ids=["defaults", "several blocks"],
)
def test_overlap_matches_brute_force(spark, settings):
    rng = random.Random(settings.window_words)

    def random_text(size):
        return " ".join(
            rng.choices(["a", "A,", "b", "c.", "É", "é", "7", "d_e"], k=size)
        )

    texts = [random_text(size) for size in (5, 12, 13, 14, 40, 600)] + [
        "solo",
        "Two words",
        "",
        None,
    ]
    items = [
        *enumerate(texts),
        (10, texts[4]),
        (4, texts[4]),
        (None, "no id here"),
        (4, "q r s"),
    ]
    injected_texts = [
        f"{random_text(i % 9)} {rng.choice(items)[1]} {random_text(4)}"
        for i in range(60)
    ]
    chunk_boundary_texts = [
        f"{'x ' * offset}{texts[3]} solo" for offset in range(496, 516)
    ]
    other_texts = [
        random_text(3000),
        *texts,
        texts[4][2:],
        "two",
        "solo " * 1100,
        "two words " * 3,
    ]
    rows = [
        make_document(100 + i, text)
        for i, text in enumerate(injected_texts + chunk_boundary_texts + other_texts)
    ]
    rows += [
        *make_edge_case_rows(),
        make_document(100, "a second text with a used id: solo"),
    ]
    session = no_broadcast_session(spark)
    docs = add_conflicting_columns(documents(session, rows))
    benchmark = add_conflicting_columns(make_benchmark_df(session, items))
    expected = reference_overlap(rows, items, settings.window_words)
    assert_same_rows(compute_benchmark_overlap(docs, benchmark, settings), expected)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    rows = [
        "secret " + "x " * 19,
        "secret " + "x " * 20,
        None,
        make_document(None, "secret"),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, make_document(0, "clean, under a used id")])
    )
    clean_df = decontamination.drop_contaminated(
        docs, make_benchmark_df(spark, [(1, "SECRET!")])
    )
    assert clean_df.columns == docs.columns
    assert collect_by_key(
        clean_df.select("doc_id", "n_chars"), "doc_id", "n_chars"
    ) == {0: 22, 1: 47, 2: None}


def test_joins_only_on_rarest_shingle_per_window(spark, monkeypatch):
    candidate_dfs = []
    original_candidates = decontamination._candidates
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[-1],
    )
    docs = documents(spark, ["one of the many " * 200, "one of the rare birds"])
    compute_benchmark_overlap(
        docs, make_benchmark_df(spark, [(1, "one of the rare birds")])
    )
    assert candidate_dfs[0].filter(F.col("passage").isNotNull()).count() == 1


def test_each_scan_broadcasts_at_most_one_benchmark_block(spark, monkeypatch):
    plans = []
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    session = no_broadcast_session(spark)
    text = " ".join(f"w{i}" for i in range(20))
    docs = documents(session, [text])
    benchmark = make_benchmark_df(session, [(1, text)])
    assert (
        compute_benchmark_overlap(docs, benchmark, OverlapSettings(block_rows=6))
        .first()
        .n_hit
        == 20
    )
    broadcast_join_counts = [plan.count("BroadcastHashJoin [shingle") for plan in plans]
    assert max(broadcast_join_counts) == 1 and sum(broadcast_join_counts) > 3


def test_handles_empty_tables(spark):
    empty_benchmark = make_benchmark_df(spark, [])
    docs = documents(spark, ["a b"])
    assert compute_benchmark_overlap(docs, empty_benchmark).collect() == [
        (0, 2, 0, [], [], False)
    ]
    assert compute_benchmark_overlap(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()


def test_job_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
        query = (files("tillsight.llm") / "benchmark_contamination.sql").read_text()
        expected = conn.sql(query).to_arrow_table().to_pylist()
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_records(queries.benchmark_contamination(spark, medium_data)), expected
    )
