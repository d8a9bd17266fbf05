"""Test the output of planning reports, ranked exports and recommendation refreshes."""

import csv
import gzip
import json

import pytest
from tillsight.operators import recommendations
from tillsight.plans.reports import queries
from tillsight.plans.reports.queries import planning_reports_run, ranked_table_exports


def documents(folder):
    lines = (
        text
        for file in folder.glob("part-*")
        for text in file.read_bytes().splitlines()
    )
    return [json.loads(text, parse_constant=pytest.fail) for text in lines]


def test_diff_feeds_ignores_position_changes_and_later_duplicates(spark):
    def make_feed_df(*entries):
        rows = [
            (pos, "T", subject, 1.0, profit, 0.5, 9.0)
            for pos, (subject, profit) in enumerate(entries, 1)
        ]
        columns = ["position", "type", "subject", *recommendations.ESTIMATE_COLUMNS]
        return spark.createDataFrame(rows, columns)

    old_df = make_feed_df(
        ("moved", 1.0), ("gone", 1.0), ("better", 1.0), ("moved", 7.0)
    )
    new_df = make_feed_df(("better", 2.0), ("fresh", 1.0), ("moved", 1.0))
    assert sorted(
        tuple(row[1:5]) for row in recommendations.diff_feeds(old_df, new_df).collect()
    ) == [
        ("better", "changed", 3, 1),
        ("fresh", "added", None, 2),
        ("gone", "dropped", 2, None),
        ("moved", "unchanged", 1, 3),
    ]
