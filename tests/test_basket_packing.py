"""Tests that invoice lines are aggregated into complete baskets with low shuffle volume."""

from pyspark.sql import functions as F

from tests.support import assert_same_rows, measure_shuffle_bytes
from tillsight.operators import parcels
from tillsight.operators.baskets import packing
from tillsight.plans import inputs
from tillsight.settings import Settings
from tillsight.sources.storage import materialize


def test_pack_baskets_shuffles_less_than_half_of_group_by(
    spark, medium_data, monkeypatch
):
    def materialize_spy(df, **options):
        if "items" in df.columns:
            shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df, **options)

    shuffle_bytes = []
    lines_df = inputs.load_valid_lines(spark, medium_data, Settings())
    monkeypatch.setattr(packing, "materialize", materialize_spy)
    baskets = packing.pack_baskets(lines_df)
    baseline_df = lines_df.groupBy("invoice").agg(
        F.sort_array(F.collect_set("stock_code")).alias("items")
    )
    assert sum(shuffle_bytes) < measure_shuffle_bytes(baseline_df) / 2
    assert_same_rows(
        baskets.packed.select(*baseline_df.columns),
        baseline_df.filter(F.size("items") >= 2),
    )


def test_distinct_values_keeps_groups_intact_and_drops_nulls_and_duplicates(spark):
    df = spark.range(3000, numPartitions=3).selectExpr(
        "nullif(id % 2, 0) AS market",
        "nullif(id % 7, 0) AS invoice",
        "nullif(id % 31, 0) AS item",
    )
    expected_df = df.groupBy(*packing.BASKET_KEYS).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    assert_same_rows(parcels.distinct_values(df, lambda _: 5, "items"), expected_df)
