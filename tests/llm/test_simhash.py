"""Tests for SimHash fingerprints, edges and duplicate groups against a brute-force reference."""

import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    make_document,
    documents,
    frame,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
    no_broadcast_session,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records
from tillsight.llm import pigeonhole, queries, simhash
from tillsight.llm.text import BLOCK_BYTES
from tillsight.sources.storage import materialize


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def group_fingerprints(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], "u8")
    close_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return find_connected_components(
        fingerprints, ((fingerprints[a], fingerprints[b]) for a, b in close_pairs)
    )


def reference_duplicate_groups(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = group_fingerprints(list(set(fingerprints)), 4)
    docs_with_id = [
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            fp,
            min(
                (doc_id for doc_id, other_fp in docs_with_id if other_fp in groups[fp]),
                default=None,
            ),
        )
        for row, fp in zip(rows, fingerprints)
    ]


def make_corpus():
    """Build a corpus with chains of small edits, many exact duplicates and edge-case rows."""
    rng, texts = random.Random(1), []
    for _ in range(12):
        words = generate_text(rng, 300).split()
        for _ in range(15):
            words[rng.randrange(len(words))] = rng.choice(["X", "x", "É", "é"])
            texts.append(rng.choice(" \t\x0b\n").join(words))
    texts += [texts[0]] * 600 + ["one two three", "ONE\ttwo  three", "one two\xa0three"]
    rng.shuffle(texts)
    return [
        make_document(100 + i, text) for i, text in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize("n_words", [0, 1, 3, 4, 5, 12])
def test_shingles_span_block_boundaries(n_words):
    separators = [" " * BLOCK_BYTES, "\n", "\t" * 3 * BLOCK_BYTES]
    text = (
        separators[0]
        + "".join(f"Wörd{i}{separators[i % 3]}" for i in range(n_words))
        + separators[2]
    )
    assert np.frombuffer(simhash._compute_fingerprint(text.encode(), 4), "u8")[
        0
    ] == fingerprint(text)


def test_fingerprint_memory_is_bounded_for_long_text():
    text = b"kalomi nuta " * 250_000
    assert measure_peak_memory(lambda: simhash._compute_fingerprint(text, 4)) < 4 * len(
        text
    )


def test_groups_match_brute_force(spark):
    rows = make_corpus()
    groups_df = simhash.find_near_duplicate_groups(
        add_conflicting_columns(documents(no_broadcast_session(spark), rows))
    )
    unsigned_rows = [
        (r["doc_id"], r["fingerprint"] % 2**64, r["component_id"])
        for r in collect_records(groups_df)
    ]
    assert sorted(unsigned_rows, key=repr) == sorted(
        reference_duplicate_groups(rows), key=repr
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        *make_corpus(),
        make_document(100, "another text under a used id"),
        make_document(4, "x", "other"),
    ]
    docs = add_conflicting_columns(documents(no_broadcast_session(spark), rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # One shuffle for the rows, plus two to find each group's first row and join it back.
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 3
    )
    actual = collect_records(deduplicated_df.select("doc_id", "text"))
    groups = group_fingerprints(list({fingerprint(row[1]) for row in rows}), 4)
    expected = {
        (min(groups[fp]), component_id)
        for _, fp, component_id in reference_duplicate_groups(rows)
    }
    assert len(actual) == len(expected)
    assert {
        (min(groups[fingerprint(row["text"])]), row["doc_id"]) for row in actual
    } == expected


@pytest.mark.parametrize(("distance", "n_groups"), [(4, 3), (3, 2), (6, 8)])
def test_spanning_edges_preserve_components_and_stay_sparse_for_dense_clusters(
    spark, distance, n_groups
):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    borderline = [
        flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(centres[2], rng.randint(1, 5), width=14) for _ in range(3000)
    ]
    fingerprints = [value - 2**63 for value in {*centres, *borderline, *dense_cluster}]
    fingerprints_df = materialize(
        frame(no_broadcast_session(spark), zip(fingerprints), fingerprint="int64")
    )
    edges = pigeonhole.find_spanning_edges(
        fingerprints_df, distance, n_groups
    ).collect()
    assert all(high > low for high, low in edges)
    assert len(edges) < 10 * len(fingerprints)
    actual = find_connected_components(fingerprints, edges)
    expected = group_fingerprints(fingerprints, distance)
    assert all(min(actual[value]) == min(expected[value]) for value in fingerprints)


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(2).random((3, 50, 6)).cumsum(axis=2) ** 3)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        cheapest = min(
            valid_allocations,
            key=lambda allocation: sum(c[row, n] for c, n in zip(costs, allocation)),
        )
        assert tuple(thresholds + 1) == cheapest


def test_correlated_bits_are_grouped_together_and_skipped(spark):
    rng = random.Random(3)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    values = [
        rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(20_000)
    ]
    fingerprints = np.array(values, "u8").view("i8")
    groups, total = pigeonhole.profile_bit_groups(
        frame(spark, zip(fingerprints), fingerprint="int64"), 4, 3
    )
    assert (total, groups[0].mask % 2**64) == (len(fingerprints), correlated_mask)
    costs = [
        group.costs(pigeonhole._unpack_bits(fingerprints[:50]), total)
        for group in groups
    ]
    assert (pigeonhole.allocate_thresholds(costs)[0] == -1).all()


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, medium_data):
    records = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{fp:016x}", "component_id": component_id}
        for doc_id, fp, component_id in reference_duplicate_groups(
            [tuple(row.values()) for row in records]
        )
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_data), expected)
