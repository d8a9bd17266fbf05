"""Near-duplicate detection with SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillsight.llm.documents import document_key
from tillsight.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from tillsight.llm.text import split_at_whitespace, text_udf, to_utf8
from tillsight.operators.components import connected_components
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Fingerprints match if they differ in at most ``max_distance`` bits.

    ``bit_groups`` only affects performance. Fewer groups mean more probes but fewer false-positive
    candidates: use three for up to about a billion distinct fingerprints, and two beyond that.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bit_groups: int = 3


def simhash(text: Column, shingle_words: int = SimHashSettings.shingle_words) -> Column:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time, and a tied bit is 0. A text shorter than ``shingle_words`` words is a single shingle;
    a null text or one with no words gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in to_utf8(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return text_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's smallest id.

    Every input row is returned, including duplicates. Texts without words share fingerprint 0 and
    are matched like any other. Null ids sort last, so ``component_id`` is null only if all ids in
    the group are null. Only the ``doc_id`` and ``text`` columns are read, and empty input gives
    no rows.
    """
    rows, fingerprints = _cluster_fingerprints(docs, settings)
    groups = materialize(
        fingerprints.groupBy("root").agg(
            F.min("first.doc_id").alias("component_id"), F.count("*").alias("count")
        )
    )
    with_component_id = salted_join(
        fingerprints,
        groups,
        ["root"],
        find_hot_keys(groups, ["root"]),
        by=["fingerprint"],
    )
    hot_fingerprints = find_hot_keys(fingerprints, ["fingerprint"], "copies")
    members = salted_join(
        rows, with_component_id, ["fingerprint"], hot_fingerprints, by=["serial"]
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Ties are broken by content, never by row order. The retained keys and the component roots grow
    with the corpus, so they are never broadcast: that would build their hash tables on the driver,
    at many times their stored size.
    """
    _, fingerprints = _cluster_fingerprints(docs, settings)
    canonical_keys = fingerprints.groupBy("root").agg(
        F.min("first").dropFields("no_id").alias("key")
    )
    # Match the join key types up front, so the join needs no cast and reuses the window's partitioning.
    key = document_key().cast(canonical_keys.schema["key"].dataType)
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        keyed.withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .join(canonical_keys.hint("merge"), "key")
        .select("row.*")
    )


def _cluster_fingerprints(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows, and each fingerprint's ``root``, ``first`` row and ``copies``."""
    rows = materialize(
        docs.select(
            document_key().alias("key"),
            simhash(F.col("text"), settings.shingle_words).alias("fingerprint"),
        ).select(
            "key.*", "fingerprint", F.monotonically_increasing_id().alias("serial")
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    edges = find_spanning_edges(
        fingerprints, settings.max_distance, settings.bit_groups
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots.hint("merge"), "fingerprint", "left")
    return rows, materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash in chunks, carrying over trailing words so shingles span chunk boundaries."""
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    words = []
    n_words = 0
    for chunk in split_at_whitespace(text):
        chunk_words = chunk.lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        n_words += len(chunk_words)
        votes += _count_bit_votes(words, shingle_words)
    if n_words < shingle_words:
        votes = _count_bit_votes(words, n_words)
    return np.packbits(votes > 0).tobytes()


def _count_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """For each bit, return the number of shingle hashes with it set minus the number with it unset."""
    shingles = zip(*(words[offset:] for offset in range(shingle_words)))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
        -1, FINGERPRINT_BITS
    )
    return 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
