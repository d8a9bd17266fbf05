"""Boilerplate removal: drop the lines that a site repeats on many of its pages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import decimal_lit
from tillsight.llm.text import to_list_array
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize, release_materialized

_TRIM_CHARS = " \t\r"


@dataclass(frozen=True)
class BoilerplateSettings:
    """Thresholds for boilerplate detection.

    A line is boilerplate on a site if it appears on more than ``max_share`` of the site's pages.
    It must also appear on at least ``min_pages`` pages, or a small site would lose all its lines.

    Near-duplicate pages also repeat lines, so together they count as one page towards
    ``min_pages``, whatever their share of the site. A page is a near-duplicate if repeated lines
    make up more than ``max_repeated`` of the characters in its distinct lines, or if repeated lines
    of at least ``prose_chars`` characters make up more than half. The length threshold separates
    article text from menus and footers, which have short lines.

    Up to ``max_broadcast_lines`` boilerplate lines across all sites are broadcast, at eight bytes
    each. Above that, a join is used, which shuffles the texts once and gives the same result.
    """

    max_share: float = 0.005
    min_pages: int = 3
    max_repeated: float = 0.8
    prose_chars: int = 60
    max_broadcast_lines: int = 2_000_000


def strip_boilerplate(
    docs: DataFrame, host: Column, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text``, preserving all rows and columns.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Blank lines and lines at exactly ``max_share`` are always kept. A line counts once per
    page, but every occurrence is removed. Identical texts on a host count as one page, so a heavily
    duplicated article is not mistaken for boilerplate.

    Rows with a null host form one site. A null text does not count as a page and stays null; a text
    containing only boilerplate becomes empty. Texts are never truncated, and empty input gives
    empty output.
    """
    updated_row = F.col("row").withField("text", F.col("text"))
    return (
        _strip_lines(docs, host, settings)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def boilerplate_report(
    docs: DataFrame, host: Column, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text`` as cleaned by :func:`strip_boilerplate`, ``n_lines`` and ``n_dropped``."""
    return _strip_lines(docs, host, settings).select(
        "row.doc_id", "text", "n_lines", "n_dropped"
    )


def _strip_lines(
    docs: DataFrame, host: Column, settings: BoilerplateSettings
) -> DataFrame:
    def hash_line(line: Column) -> Column:
        return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))

    pages = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(host).alias("site"),
        F.xxhash64("text").alias("page"),
        F.transform(F.split("text", "\n"), hash_line).alias("lines"),
    )
    trimmed_lines = F.transform(
        F.split("row.text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    non_blank_lines = F.transform(
        F.array_remove(F.array_distinct(trimmed_lines), ""),
        lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.length(line).alias("n_chars")
        ),
    )
    distinct_pages = materialize(
        pages.filter(F.col("row.text").isNotNull())
        .select("site", "page", non_blank_lines.alias("lines"))
        .distinct()
    )
    site_counts = materialize(
        distinct_pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    )
    repeated_lines = materialize(
        _find_repeated_lines(distinct_pages, site_counts, settings)
    )
    boilerplate = materialize(
        _find_boilerplate_lines(distinct_pages, repeated_lines, settings)
    )
    if boilerplate.count() <= settings.max_broadcast_lines:
        flagged = _flag_lines_by_lookup(pages, boilerplate)
    else:
        flagged = _flag_lines_by_join(pages, distinct_pages, boilerplate)
    release_materialized(distinct_pages, site_counts, repeated_lines, boilerplate)
    retained_lines = F.filter(F.split("row.text", "\n"), lambda _, i: F.col("stays")[i])
    n_dropped = F.array_size(F.array_remove("stays", True))
    return flagged.select(
        "row",
        F.when(n_dropped > 0, F.array_join(retained_lines, "\n"))
        .otherwise(F.col("row.text"))
        .alias("text"),
        F.coalesce(F.array_size("stays"), F.lit(0)).alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).alias("n_dropped"),
    )


def _find_repeated_lines(
    pages: DataFrame, site_counts: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    """Return each site's repeated lines.

    Their number per site is bounded by its average lines per page divided by ``max_share``.
    """
    line_counts = (
        pages.select("site", F.explode("lines.line").alias("line"))
        .groupBy("site", "line")
        .count()
        .filter(F.col("count") >= settings.min_pages)
    )
    return (
        salted_join(
            line_counts,
            site_counts,
            ["site"],
            find_hot_keys(site_counts, ["site"], "n_pages"),
            by=["line"],
        )
        .select(
            "site", "line", "count", (F.col("count") / F.col("n_pages")).alias("share")
        )
        .filter(F.col("share") > settings.max_share)
    )


def _find_boilerplate_lines(
    pages: DataFrame, repeated_lines: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    """Return the repeated lines that still reach ``min_pages`` when near-duplicates count as one page."""
    keys = ["site", "line"]
    page_chars = F.aggregate("lines.n_chars", F.lit(0), lambda acc, n: acc + n)
    lines = pages.select(
        "site", "page", page_chars.alias("page_chars"), "lines"
    ).select("site", "page", "page_chars", F.inline("lines"))
    prose_length = F.when(
        F.col("n_chars") >= settings.prose_chars, F.col("n_chars")
    ).otherwise(0)
    is_mostly_repeated = F.sum("n_chars") > F.col("page_chars") * decimal_lit(
        settings.max_repeated
    )
    is_near_duplicate = is_mostly_repeated | (
        2 * F.sum(prose_length) > F.col("page_chars")
    )
    n_pages = F.count_if(~F.col("is_copy")) + F.max("is_copy").cast("int")
    return (
        salted_join(
            lines,
            repeated_lines.select(*keys),
            keys,
            find_hot_keys(repeated_lines, keys),
            by=["page"],
        )
        .groupBy("site", "page", "page_chars")
        .agg(is_near_duplicate.alias("is_copy"), F.collect_list("line").alias("lines"))
        .select("site", "is_copy", F.explode("lines").alias("line"))
        .groupBy(*keys)
        .agg(n_pages.alias("n_pages"), F.count("*").alias("count"))
        .filter(F.col("n_pages") >= settings.min_pages)
        .drop("n_pages")
    )


def _flag_lines_by_lookup(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return each ``row`` with its per-line keep mask, ``stays``, using a map-side broadcast lookup."""
    # Rehash the site so that a line equal to the host name does not cancel it out in the XOR.
    site_hash = F.xxhash64("site")
    keys = boilerplate.select(site_hash.bitwiseXOR(F.col("line"))).toArrow().column(0)
    broadcast_keys = pages.sparkSession.sparkContext.broadcast(np.sort(keys.to_numpy()))

    def build_keep_mask(sites: pa.Array, lines: pa.Array) -> pa.Array:
        boilerplate_keys = broadcast_keys.value
        lengths = lines.value_lengths().fill_null(0).to_numpy()
        lookup_keys = np.repeat(sites.to_numpy(), lengths) ^ lines.flatten().to_numpy()
        lower, upper = (
            np.searchsorted(boilerplate_keys, lookup_keys, side)
            for side in ("left", "right")
        )
        return to_list_array(lower == upper, lengths)

    return pages.select(
        "row",
        F.arrow_udf(build_keep_mask, "array<boolean>")(site_hash, "lines").alias(
            "stays"
        ),
    )


def _flag_lines_by_join(
    pages: DataFrame, distinct_pages: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Return the same result as :func:`_flag_lines_by_lookup`, using joins.

    Boilerplate is collected once per distinct page, then joined back to all of its duplicates.
    """
    line_keys = ["site", "line"]
    page_keys = ["site", "page"]
    lines = distinct_pages.select(*page_keys, F.explode("lines.line").alias("line"))
    hot_lines = find_hot_keys(boilerplate, line_keys)
    page_boilerplate = materialize(
        salted_join(
            lines,
            boilerplate.select(*line_keys),
            line_keys,
            hot_lines,
            ["page"],
            "left_semi",
        )
        .groupBy(*page_keys)
        .agg(F.collect_list("line").alias("unwanted"))
    )
    hot_pages = find_hot_keys(pages.groupBy(*page_keys).count(), page_keys)
    joined = salted_join(
        pages, page_boilerplate, page_keys, hot_pages, ["row.doc_id"], "left"
    )
    keep_mask = F.arrow_udf(_not_in_mask, "array<boolean>")("lines", "unwanted")
    return joined.select("row", keep_mask.alias("stays"))


def _not_in_mask(lines: pa.Array, unwanted: pa.Array) -> pa.Array:
    """Return a mask of the hashes in ``lines`` that are not in the same row's ``unwanted`` list.

    Spark's built-in array lookups are linear, which would take quadratic time on long pages.
    """

    def to_row_scoped_keys(hashes: pa.ListArray) -> pa.Array:
        lengths = hashes.value_lengths().fill_null(0).to_numpy()
        return pa.array(
            hashes.flatten().to_numpy() + np.repeat(np.arange(len(hashes)), lengths)
        )

    is_boilerplate = pc.is_in(to_row_scoped_keys(lines), to_row_scoped_keys(unwanted))
    return to_list_array(
        pc.invert(is_boilerplate), lines.value_lengths().fill_null(0).to_numpy()
    )
