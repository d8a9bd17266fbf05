"""A Merkle manifest of a corpus: one root, a subroot per source, and a proof for every document.

A node's rank, written in base ``fan_out``, encodes its path to the root. Successive aggregations
drop the low digits one at a time and nest the children in their parent, leaving one row per block
of bounded size. The block digests become the nodes of the next tier. Proofs are built by exploding
the nested rows again. The path above each block is unioned in as an extra row of its group, so
siblings and proofs are never joined to the documents, and completed proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import rank, rank_within
from tillsight.operators.reports import union_by_name
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.session import get_fixed_partition_count
from tillsight.sources.storage import materialize, release_materialized

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"
# A tier has one row per node: its ``tree``, ``rank``, ``digest`` and the tree's ``size`` in that tier.
_BLOCK_KEYS = ("tree", "size", "block")
_PATH_COLUMNS = ("subroot", "root", "proof")


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout, in which each group of ``fan_out`` consecutive nodes shares a parent.

    ``block_levels`` is the number of levels nested in one row. It bounds the row size and does not
    affect any digest.
    """

    fan_out: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fan-out of 2 or more, and a block at least one level"
            )

    @property
    def block_size(self) -> int:
        """Maximum number of nodes in one block."""
        return self.fan_out**self.block_levels


def leaf_digest(overrides: Mapping[str, Column] | None = None) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte count>:<value>``.

    Nulls are encoded as ``-``. ``overrides`` maps field names to replacement values.
    """
    values = (
        (overrides or {}).get(name, F.col(name)).cast("string") for name in LEAF_FIELDS
    )
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _sha256_concat(step["left"], node, step["right"]),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered bottom-up and left to right."""
    return _sha256_concat(
        F.transform(proof, lambda step: F.concat_ws("", step["left"], step["right"]))
    )


def build_manifest(
    docs: DataFrame, shape: TreeShape = TreeShape(), **extra_columns: Column
) -> DataFrame:
    """Build a Merkle manifest with one row per input row.

    The output has ``doc_id``, ``source``, any ``extra_columns``, ``leaf``, ``subroot``, ``root``
    and ``proof``, which lists the ``left`` and ``right`` siblings at each level from the leaf up.

    Each source's leaves are sorted by id. Each group of ``fan_out`` nodes, including a trailing
    group of one, is replaced by the hash of its concatenated hex digests until only the subroot
    remains. The subroots, sorted by source, are combined into the root in the same way. Null
    sources and ids sort first, and leaf digests break ties, so the root does not depend on row
    order or partitioning. Duplicate rows each get a leaf, null and empty texts hash differently,
    and texts of any length are hashed before the shuffle. Other input columns are ignored, and
    empty input gives an empty manifest.
    """
    item = F.struct(
        "doc_id",
        "source",
        *(value.alias(name) for name, value in extra_columns.items()),
    )
    leaves_df = materialize(
        docs.select("source", item.alias("item"), leaf_digest().alias("digest"))
    )
    tier_df = rank_within(leaves_df, "source", ["item.doc_id", "digest"]).selectExpr(
        "group_start AS tree",
        "group_size AS size",
        "position - 1 AS rank",
        "digest",
        "item",
    )
    release_materialized(leaves_df)
    source_tiers, subroots_df = _build_tiers(
        tier_df, tier_df.agg(F.max("size")).first()[0] or 0, shape
    )
    ranked = rank(subroots_df, ["tree"])
    subroot_tier_df = ranked.rows.withColumns(
        {"tree": F.lit(0), "size": F.lit(ranked.size), "rank": F.col("position") - 1}
    )
    corpus_tiers, root_df = _build_tiers(subroot_tier_df, ranked.size, shape)
    paths_df = root_df.selectExpr(
        "item", "digest AS root", f"CAST(array() AS {_PROOF_SCHEMA}) AS proof"
    )
    paths_df = _propagate_paths(corpus_tiers, paths_df, shape).withColumn(
        "subroot", F.col("digest")
    )
    return _propagate_paths(source_tiers, paths_df, shape).selectExpr(
        "item.*", "digest AS leaf", *_PATH_COLUMNS
    )


def audit_revisions(
    docs: DataFrame, overrides: Mapping[str, Column], shape: TreeShape = TreeShape()
) -> DataFrame:
    """Build the manifest and flag whether each row is still ``verified`` after ``overrides``.

    ``folded_root`` is the root recomputed from the revised row and its original proof.
    """
    manifest = build_manifest(docs, shape, revised_leaf=leaf_digest(overrides))
    audit_df = manifest.withColumn(
        "folded_root", compute_root_from_proof(F.col("revised_leaf"), F.col("proof"))
    )
    return audit_df.withColumn("verified", F.col("folded_root") == F.col("root")).drop(
        "revised_leaf"
    )


def verify_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify each row against a saved manifest, returning ``doc_id``, ``leaf`` and ``verified``.

    Only ``root`` has to be trusted. The rows may be any subset of the corpus, in any order.
    """
    valid_proofs_df = manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    )
    verified_df = materialize(
        valid_proofs_df.select("leaf", F.lit(True).alias("verified")).distinct()
    )
    leaves_df = materialize(
        docs.select(
            "doc_id",
            leaf_digest().alias("leaf"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    hot_keys = find_hot_keys(leaves_df.groupBy("leaf").count(), ["leaf"])
    joined_df = salted_join(
        leaves_df, verified_df, ["leaf"], hot_keys, ["serial"], "left"
    )
    return joined_df.select("doc_id", "leaf", "verified").fillna({"verified": False})


def _sha256_concat(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def _build_tiers(
    tier_df: DataFrame, max_tree_size: int, shape: TreeShape
) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees bottom-up, returning the tiers below their roots and the roots themselves.

    Above the first tier, a node's ``item`` holds the keys of the block it was computed from.
    """
    tiers = []
    while not tiers or max_tree_size > shape.block_size ** len(tiers):
        tiers.append(tier_df)
        blocks_df = _nest_blocks(
            _add_block_digits(tier_df, F.struct("rank", "digest"), shape), shape
        )
        tier_df = materialize(
            blocks_df.selectExpr(
                "tree",
                f"(size - 1) div {shape.block_size} + 1 AS size",
                "block AS rank",
                "node.digest",
                f"struct({', '.join(_BLOCK_KEYS)}) AS item",
            )
        )
    return tiers, tier_df


def _propagate_paths(
    tiers: list[DataFrame], paths_df: DataFrame, shape: TreeShape
) -> DataFrame:
    """Extend the proof paths from the top tier's blocks down to the bottom tier's nodes."""
    path_columns = [name for name in _PATH_COLUMNS if name in paths_df.columns]
    for tier_df in reversed(tiers):
        nodes_df = _add_block_digits(tier_df, F.struct("rank", "digest", "item"), shape)
        parents_df = paths_df.select(
            "item.*",
            *(F.lit(0).alias(name) for name in _digit_columns(shape)),
            *path_columns,
        )
        df = _nest_blocks(union_by_name(nodes_df, parents_df), shape, *path_columns)
        for level in reversed(range(shape.block_levels)):
            df = _explode_children(df, _has_parents(level, shape))
        paths_df = df.select("node.item", "node.digest", *path_columns)
    return paths_df


def _digit_columns(shape: TreeShape) -> list[str]:
    return [f"digit_{level}" for level in range(1, shape.block_levels)]


def _add_block_digits(tier_df: DataFrame, node: Column, shape: TreeShape) -> DataFrame:
    """Select each ``node`` with its block and the rank digits that locate its parent there."""
    digits = (
        F.expr(f"rank div {shape.fan_out**level} % {shape.fan_out} AS {name}")
        for level, name in enumerate(_digit_columns(shape), start=1)
    )
    block = F.expr(f"rank div {shape.block_size} AS block")
    return tier_df.select("tree", "size", block, *digits, node.alias("node"))


def _has_parents(level: int, shape: TreeShape) -> Column:
    """Return whether a tree still has multiple nodes at this level of the tier."""
    return F.col("size") > shape.fan_out**level


def _nest_blocks(df: DataFrame, shape: TreeShape, *path_columns: str) -> DataFrame:
    """Aggregate to one row per block, with its subtree nested in ``node``, in a single shuffle."""
    # Use a fixed partition count: a size-based one would ignore how much the later explode adds.
    df = df.repartition(get_fixed_partition_count(df.sparkSession), *_BLOCK_KEYS)
    children = F.col("children")
    first_child = F.col("children")[0]
    for level in range(shape.block_levels):
        keys = (*_BLOCK_KEYS, *_digit_columns(shape)[level:])
        grouped_df = df.groupBy(*keys).agg(
            F.sort_array(F.collect_list("node")).alias("children"),
            *(F.first(name, ignorenulls=True).alias(name) for name in path_columns),
        )
        digest = F.when(_has_parents(level, shape), _sha256_concat(children["digest"]))
        parent = F.struct(
            first_child["rank"].alias("rank"),
            digest.otherwise(first_child["digest"]).alias("digest"),
            children,
        )
        df = grouped_df.select(*keys, parent.alias("node"), *path_columns)
    return df


def _explode_children(df: DataFrame, was_hashed: Column) -> DataFrame:
    """Explode each ``node`` into one row per child, prepending its siblings to the ``proof``."""
    child_digests = F.col("node.children.digest")
    proof = F.col("proof")

    def with_proof(child: Column, index: Column) -> Column:
        left = F.slice(child_digests, 1, index)
        right = F.slice(child_digests, index + 2, F.size(child_digests))
        step = F.struct(left.alias("left"), right.alias("right"))
        extended_proof = F.when(was_hashed, F.concat(F.array(step), proof)).otherwise(
            proof
        )
        return F.struct(child.alias("node"), extended_proof.alias("proof"))

    other_columns = df.drop("node", "proof").columns
    return df.select(*other_columns, F.inline(F.transform("node.children", with_proof)))
