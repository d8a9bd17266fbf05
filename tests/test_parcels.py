"""Shuffling rows as compressed columnar batches preserves values and order in fewer bytes."""

from datetime import datetime

import pytest

from tests.support import assert_same_rows, line, raw, measure_shuffle_bytes
from tillsight.operators import cleaning, layout, parcels
from tillsight.plans import inputs
from tillsight.settings import Settings
from tillsight.sources.storage import materialize


def test_store_by_product_halves_shuffle_bytes(spark, medium_data, monkeypatch):
    def materialize_spy(df, **options):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df, **options)

    shuffle_bytes = []
    valid_df = inputs.load_valid_lines(spark, medium_data, Settings())
    monkeypatch.setattr(layout, "materialize", materialize_spy)
    stored_df = layout.store_by_product(valid_df)
    partitioned_df = layout.range_partition(valid_df, layout.CODE_INVOICE_KEYS)
    baseline_df = layout.with_first_line_flags(
        cleaning.deduplicate_with_counts(partitioned_df)
    )
    assert sum(shuffle_bytes) < measure_shuffle_bytes(baseline_df) / 2
    assert stored_df.dtypes == baseline_df.dtypes
    stored_df, baseline_df = (
        df.drop("first_of_code", "first_of_product") for df in (stored_df, baseline_df)
    )
    assert (
        stored_df.exceptAll(baseline_df).isEmpty()
        and baseline_df.exceptAll(stored_df).isEmpty()
    )


@pytest.mark.parametrize("most_parcels", [1024, 3])
def test_hot_keys_are_split_across_partitions_and_flagged_once(
    spark, monkeypatch, most_parcels
):
    monkeypatch.setattr(parcels, "MAX_PARCELS", most_parcels)
    df = spark.range(12_000, numPartitions=3).selectExpr(
        "if(id % 5 = 0, NULL, 'A') AS code", "if(id % 2 = 0, NULL, id div 4) AS value"
    )
    actual = parcels.distinct_rows(df, lambda _: 11, first=1)
    actual = actual.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = df.groupBy(*df.columns).count().orderBy(*df.columns).collect()
    assert [row[:3] for row in actual] == expected
    assert [row[:2] for row in actual if row.first] == [(None, None), ("A", None)]
    partition_ids = [row.task for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(actual) / 3


def test_duplicate_counts_are_summed_across_blocks_in_a_partition(spark, monkeypatch):
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 100_000)
    df = spark.range(35_000, numPartitions=1).selectExpr("id % 7 AS key")
    assert parcels.distinct_rows(df, lambda _: 2).collect() == [
        (key, 5000) for key in range(7)
    ]


@pytest.mark.parametrize("n_lines", [0, 1, 8])
def test_extreme_values_round_trip_unchanged(spark, n_lines):
    lines = [
        line(quantity=2**63 - 1, price="99999999999999.9999", at=datetime.max),
        line(at=datetime.min, customer=""),
        line(at=datetime.min, customer=None),
        line(code="É\x00", description=None),
    ]
    df = raw(spark, (lines * 2)[:n_lines])
    assert_same_rows(
        parcels.distinct_rows(df, lambda _: 3), cleaning.deduplicate_with_counts(df)
    )
