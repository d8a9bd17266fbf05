"""Test exact rounding, calendar arithmetic and ranking."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import moment
from tillsight.functions.dates import subtract_months, full_days_between
from tillsight.functions.exact import as_doubles, is_finite, round_double, round_ratio
from tillsight.functions.sets import proper_subsets
from tillsight.operators.ranking import rank


@pytest.mark.parametrize("digits", [0, 2, 4])
def test_round_ratio_matches_exact_fractions(spark, digits):
    rng = random.Random(digits)
    pairs = [
        (rng.randint(-4000, 4000), rng.choice([2, 8, 160, 200, 777]))
        for _ in range(500)
    ]
    pairs += [(99 * 10**16 + offset, 8 * 10**16) for offset in (-1, 0, 1)] + [
        (10**19 + 1, 3)
    ]
    rows = [(Decimal(a).scaleb(-4), Decimal(b).scaleb(-4)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(26,4), b decimal(26,4)")
    for a, b, rounded in df.select("*", round_ratio(df.a, df.b, digits)).collect():
        assert Fraction(rounded) == round(Fraction(a) / Fraction(b), digits)


def test_round_ratio_is_null_without_positive_denominator(spark):
    ratios = (
        round_ratio(F.lit(1), F.lit(value).cast("int"), 2) for value in (0, -1, None)
    )
    assert tuple(spark.range(1).select(*ratios).first()) == (None, None, None)


def test_round_double_ignores_floating_point_error_at_ties(spark):
    values = (
        round_double(F.lit(value), 0)
        for value in (52.50000000000001, 53.49999999999999)
    )
    assert tuple(spark.range(1).select(*values).first()) == (52, 54)


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = (1.0, None, float("nan"), float("inf"), float("-inf"))
    result = (
        spark.range(1)
        .select(*(is_finite(F.lit(v).cast("double")) for v in values))
        .first()
    )
    assert tuple(result) == (True, False, False, False, False)


def test_as_doubles_casts_decimals_except_in_kept_columns(spark):
    df = spark.sql(
        "SELECT 1.5 AS a, array(named_struct('b', 2.5)) AS nested, 3.5 AS kept"
    )
    schema = as_doubles(df, keep=["kept"]).schema.simpleString()
    assert schema == "struct<a:double,nested:array<struct<b:double>>,kept:decimal(2,1)>"


def test_calendar_arithmetic_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    timestamps = [
        "2021-03-28 02:30",
        "2021-03-29 02:45",
        "2021-03-30 02:29",
        "2023-05-31 17:45",
    ]
    df = session.createDataFrame(
        [tuple(map(moment, timestamps))],
        ", ".join(f"{name} timestamp_ntz" for name in "abcd"),
    )
    result_df = df.select(
        full_days_between(df.a, df.b),
        full_days_between(df.a, df.c),
        subtract_months(df.d, 3),
    )
    assert tuple(result_df.first()) == (1, 1, moment("2023-02-28 17:45"))


def test_three_items_have_six_non_empty_proper_subsets(spark):
    subsets = spark.range(1).select(proper_subsets(F.lit(["a", "b", "c"]))).first()[0]
    assert sorted(map("".join, subsets)) == ["a", "ab", "ac", "b", "bc", "c"]


def test_ranking_is_exact_and_balanced_on_skewed_data(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).withColumn("value", F.expr("if(id % 3 > 0, 7, id % 101)"))
    ranking = rank(df, [F.desc("value"), "id"])
    rows = sorted(ranking.rows.collect(), key=lambda row: (-row.value, row.id))
    assert [row.position for row in rows] == list(range(1, 3001))
    assert ranking.at([3000, 1, 1]) == [rows[-1], rows[0], rows[0]]
    max_rows_per_file = (
        ranking.rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows_per_file < 1000
