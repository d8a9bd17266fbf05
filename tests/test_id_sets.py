"""Test ID sets against Python's built-in sets."""

from datetime import date
from itertools import product

from tests.support import clean, line
from tillsight.operators import summaries
from tillsight.operators.id_sets import id_sets, merge_sets, set_sizes

CHARACTERS = [
    "",
    "0",
    "4",
    "5",
    "9",
    "/",
    ":",
    "<",
    ">",
    "=",
    " ",
    "\0",
    "é",
    "٣",
    "🎁",
]
IDS = sorted({"".join(parts) for parts in product(CHARACTERS, repeat=3)})


def test_ids_do_not_collide_and_merged_sets_are_deduplicated(spark):
    groups = {
        "all": IDS * 2,
        "some": IDS[::3],
        "numbers": map(str, range(3000)),
        None: [None],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    sets_df = id_sets(spark.createDataFrame(rows, "g string, id string"), ["g"], "id")
    expected_sizes = {"all": len(IDS), "some": len(IDS[::3]), "numbers": 3000, None: 0}
    assert dict(set_sizes(sets_df, "n").collect()) == expected_sizes
    assert set_sizes(merge_sets(sets_df), "n").first().n == len(
        {row[1] for row in rows} - {None}
    )


def test_sequential_ids_are_packed_fifty_per_row(spark):
    invoices = spark.range(100_000, 110_000).selectExpr("concat('INV-', id) AS invoice")
    assert id_sets(invoices, [], "invoice").count() == 200


def test_daily_sets_give_exact_kpis_for_any_date_range(spark):
    lines = [
        line("100", "A", at="2023-01-10 23:59"),
        line("100", "B", at="2023-01-11 00:00"),
        line("101", "A", at="2023-01-11 10:00", customer=None),
        line("102", "C", at="2023-01-12 10:00", customer="c2"),
    ]
    daily_df = summaries.exact_daily_summaries(clean(spark, lines))
    kpis_df = summaries.compute_exact_kpis_between(
        daily_df, date(2023, 1, 10), date(2023, 1, 11)
    )
    assert kpis_df.collect() == [(3, 3, 2, 1, 2)]
    no_sales_date = date(2023, 1, 1)
    assert summaries.compute_exact_kpis_between(
        daily_df, no_sales_date, no_sales_date
    ).collect() == [(0, 0, 0, 0, 0)]
