"""Test the Merkle manifest against a pure-Python reference tree."""

import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_rows,
    sha256_hex,
    no_broadcast_session,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_records
from tillsight.llm import merkle, queries


def reference_leaf_digest(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_tree(nodes, fan_out):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fan_out) for position in positions)
        ):
            proof.append(
                {
                    "left": sibling_groups[group_index][:offset],
                    "right": sibling_groups[group_index][offset + 1 :],
                }
            )
        nodes, positions = [sha256_hex(*group) for group in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=16):
    def sort_key(row):
        doc_id, source = row[0], row[3]
        source_key = (source is not None, (source or "").encode())
        return source_key, doc_id is not None, doc_id or 0, reference_leaf_digest(*row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[3])
    ]
    subtrees = [
        reference_tree([reference_leaf_digest(*row) for row in group], fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = (
        reference_tree([subroot for subroot, _ in subtrees], fan_out)
        if rows
        else (None, [])
    )
    return [
        dict(
            doc_id=row[0],
            source=row[3],
            leaf=reference_leaf_digest(*row),
            subroot=subroot,
            root=root,
        )
        | {"proof": leaf_proof + subroot_proof}
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def make_corpus(source_sizes):
    rng = random.Random(1)
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = rng.sample(range(-(10**6), 10**6), len(sources))
    return [
        make_document(n, f"text é {n}", source=source)
        for n, source in zip(ids, sources)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        make_corpus({"alone": 1}),
        make_corpus({"one source": 17}),
        make_edge_case_rows()
        + make_corpus({"": 1, "a": 16, "B": 256, "\uffee": 257, "🎁": 4097}),
    ],
    ids=["empty", "one row", "one source", "odd rows and full runs"],
)
def test_manifest_matches_python_reference(spark, rows):
    manifest_df = merkle.build_manifest(add_conflicting_columns(documents(spark, rows)))
    assert_same_rows(manifest_df, reference_manifest(rows))


@pytest.mark.parametrize("shape", [merkle.TreeShape(3, 1), merkle.TreeShape(2, 3)])
def test_tree_is_independent_of_block_size_and_partitioning(spark, shape):
    rows = make_corpus({f"s{size}": size for size in (*range(1, 11), 27, 28, 64, 65)})
    manifest_df = merkle.build_manifest(
        documents(no_broadcast_session(spark), rows).repartition(5), shape
    )
    assert_same_rows(manifest_df, reference_manifest(rows, shape.fan_out))


def test_only_modified_rows_fail_verification(spark, small_data):
    sample = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    rows = [tuple(row.values()) for row in sample]
    revised_text_expr = "if(doc_id % 7 = 0, text || '!', text) AS revised_text"
    report = collect_records(
        queries.revision_report(
            documents(spark, rows).selectExpr("*", revised_text_expr)
        )
    )
    expected = {
        row["doc_id"]: (
            row["root"],
            sha256_hex(
                *(
                    digest
                    for step in row["proof"]
                    for digest in step["left"] + step["right"]
                )
            ),
            row["doc_id"] % 7 != 0,
        )
        for row in reference_manifest(rows)
    }
    assert (
        collect_by_key(report, "doc_id", "root", "proof_sha256", "verified") == expected
    )


def test_saved_manifest_verifies_only_original_rows_against_trusted_root(
    spark, tmp_path
):
    rows = make_corpus({"a": 20, "b": 3})
    merkle.build_manifest(documents(spark, rows)).write.parquet(f"{tmp_path}/manifest")
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    root = reference_manifest(rows)[0]["root"]
    tampered_row = make_document(rows[1][0], "forged for this test", source="a")
    forged_manifest_df = manifest_df.withColumn(
        "leaf", F.lit(reference_leaf_digest(*tampered_row))
    )
    docs = documents(spark, [rows[0], rows[0], tampered_row, make_document(None, None)])
    results = collect_records(
        merkle.verify_documents(docs, manifest_df.union(forged_manifest_df), root)
    )
    assert len(results) == 4
    assert collect_by_key(results, "doc_id", "verified") == {
        rows[0][0]: True,
        tampered_row[0]: False,
        None: False,
    }


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="fan-out"):
        merkle.TreeShape(fan_out=1)
