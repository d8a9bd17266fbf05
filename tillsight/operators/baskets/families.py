"""Product families: connected components of stock codes linked by association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import sum_money
from tillsight.operators.components import connected_components, neighbour_stats
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize


def product_families(pair_rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each linked code with its family (identified by its smallest code) and family revenue."""
    endpoint_cols = ("antecedent", "consequent")
    high = F.greatest(*endpoint_cols).alias("high")
    low = F.least(*endpoint_cols).alias("low")
    edges = pair_rules.select(high, low).distinct()
    degrees = neighbour_stats(edges).select("node", F.col("degree").alias("n_links"))
    lines_by_product = lines.groupBy(F.col("stock_code").alias("node"))
    revenue = lines_by_product.agg(sum_money("revenue").alias("revenue"))
    members = materialize(
        connected_components(edges).join(degrees, "node").join(revenue, "node")
    )
    families = members.groupBy("root").agg(
        F.count("*").alias("family_size"), sum_money("revenue").alias("family_revenue")
    )
    hot_keys = find_hot_keys(families, ["root"], "family_size")
    return salted_join(members, families, ["root"], hot_keys, by=["node"]).select(
        F.col("node").alias("stock_code"),
        F.col("root").alias("family"),
        "family_size",
        "n_links",
        "family_revenue",
    )
