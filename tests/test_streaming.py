"""Tests for streaming jobs across file arrivals, restarts and replayed micro-batches."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    clean,
    collect_by_key,
    line,
    moment,
    collect_records,
)
from tillsight.operators.inventory import daily_demand
from tillsight.plans import catalog
from tillsight.sources.keyed_table import KeyedTable
from tillsight.streaming import jobs, sinks
from tillsight.streaming.deliveries import read_landing_stream, replay_table

STREAMING_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if name.startswith("stream_")
}

SENT_AT = moment("2024-03-02 10:00")
FIRST_BATCH = [
    (1, SENT_AT, *line("1", "A", 2, 5, "2024-03-01 10:00")),
    (
        2,
        SENT_AT,
        *line("2", "A", 1, 5, "2024-03-02 09:00", customer=None, country=None),
    ),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    (3, SENT_AT, *FIRST_BATCH[1][2:]),
    (4, SENT_AT, *line("1", "B", 1, 3, "2024-03-01 10:00")),
    (5, SENT_AT, *line("0", "B", 1, 3, "2023-06-01 10:00")),
    (6, SENT_AT, *line("C3", "B", -1, 3, None)),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the landing directory and restarts a job.

    By default it simulates a crash just before the previous micro-batch was committed.
    """
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()

    def run(job, rows, *inputs, table="invoice_feed", crashed=True):
        batch_id = len(list(landing_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table, rows), landing_dir / f"{batch_id}.parquet"
        )
        for name in (f"{batch_id - 1}", f".{batch_id - 1}.crc") if crashed else ():
            (job_dir / "progress" / "commits" / name).unlink(missing_ok=True)
        stream = read_landing_stream(spark, str(landing_dir), table)
        return collect_records(job(stream, *inputs, str(job_dir)).catch_up())

    return run


def test_clean_lines_are_appended_exactly_once(spark, deliver):
    deliver(jobs.clean_transactions, FIRST_BATCH)
    expected = clean(spark, [message[2:] for message in FIRST_BATCH + SECOND_BATCH])
    assert_same_rows(deliver(jobs.clean_transactions, SECOND_BATCH), expected)
    assert all(
        spark.conf.get(name, None) is None for name in sinks.STATE_STORE_DEFAULTS
    )


def test_late_lines_update_totals_for_their_event_date(deliver):
    deliver(jobs.daily_sales, FIRST_BATCH)
    assert collect_by_key(
        deliver(jobs.daily_sales, SECOND_BATCH),
        "date",
        "revenue",
        "total_units",
        "orders",
    ) == {
        date(2023, 6, 1): (3, 1, 1),
        date(2024, 3, 1): (13, 3, 1),
        date(2024, 3, 2): (5, 1, 1),
    }


def test_snapshot_write_preserves_unchanged_days(deliver, monkeypatch):
    monkeypatch.setattr(sinks, "KeyedTable", partial(KeyedTable, snapshot_every=1))
    deliver(jobs.daily_sales, FIRST_BATCH)
    assert sorted(
        day["revenue"] for day in deliver(jobs.daily_sales, SECOND_BATCH)
    ) == [3, 5, 13]


def test_late_order_is_counted_without_changing_last_purchase(deliver):
    deliver(jobs.rfm_values, FIRST_BATCH)
    [customer] = deliver(jobs.rfm_values, SECOND_BATCH)
    assert tuple(customer.values()) == ("c1", moment("2024-03-01 10:00"), 1, 2, 16)


def test_batch_upserts_only_customers_with_new_lines(spark, deliver, tmp_path):
    inactive_customer_row = (7, SENT_AT, *line("1", customer="quiet"))
    deliver(jobs.rfm_values, [*FIRST_BATCH, inactive_customer_row])
    result = deliver(
        jobs.rfm_values, [*SECOND_BATCH, inactive_customer_row], crashed=False
    )
    assert collect_by_key(result, "customer_id", "frequency") == {"c1": 2, "quiet": 1}
    saved_df = spark.read.parquet(f"{tmp_path}/job/table/version=1")
    assert collect_by_key(saved_df, "customer_id", "monetary") == {"c1": 16}
    assert_same_rows(deliver(jobs.rfm_values, []), result)
    assert not (tmp_path / "job" / "progress" / "state").exists()


def test_quality_report_deduplicates_retried_messages(deliver):
    deliver(jobs.quality_report, FIRST_BATCH)
    [report] = deliver(jobs.quality_report, SECOND_BATCH)
    assert tuple(report.values()) == (SENT_AT.date(), 6, 1, 1, 0, 1, 2, 1)


def test_offer_is_removed_when_product_is_added_to_basket(spark, deliver):
    rules = spark.createDataFrame(
        [(["A"], ["B"], 0.5, 2.0, 20), (["B"], ["A"], 0.4, 2.0, 20)],
        ["antecedents", "consequents", "confidence", "lift", "transaction_count"],
    )
    offers = deliver(jobs.basket_offers, FIRST_BATCH, rules)
    assert collect_by_key(offers, "invoice", "stock_code") == {"1": "B", "2": "B"}
    assert collect_by_key(
        deliver(jobs.basket_offers, SECOND_BATCH, rules), "invoice", "stock_code"
    ) == {"2": "B"}


def test_stale_out_of_order_stock_count_is_ignored(spark, deliver):
    demand = daily_demand(clean(spark, [line(code="A"), line(code="B")]))
    early = moment("2023-08-01")
    late = moment("2023-09-01")
    deliver(
        jobs.stock_risk,
        [(1, "A", late, 5), (2, "B", late, 5)],
        demand,
        table="stock_counts",
    )
    counts = [(3, "A", early, 99), (4, "B", late, 99), (5, "unsold", late, 1)]
    result = deliver(jobs.stock_risk, counts, demand, table="stock_counts")
    risks = collect_by_key(result, "stock_code", "stockout_risk", "overstock_risk")
    assert risks == {"A": ("HIGH", "LOW"), "B": ("LOW", "HIGH")}


def test_changed_rules_are_applied_to_full_saved_baskets(spark, deliver):
    def make_rule(antecedent, consequent):
        columns = [
            "antecedents",
            "consequents",
            "confidence",
            "lift",
            "transaction_count",
        ]
        return spark.createDataFrame(
            [([antecedent], [consequent], 0.5, 2.0, 20)], columns
        )

    offers = deliver(
        jobs.basket_offers, FIRST_BATCH + SECOND_BATCH, make_rule("B", "X")
    )
    assert collect_by_key(offers, "invoice", "stock_code") == {"0": "X", "1": "X"}
    offers = deliver(jobs.basket_offers, [], make_rule("A", "Y"), crashed=False)
    assert collect_by_key(offers, "invoice", "stock_code") == {"1": "Y", "2": "Y"}


def test_risk_for_saved_counts_is_recomputed_only_when_demand_changes(
    spark, deliver, tmp_path
):
    def compute_risks(counts, **units):
        demand = daily_demand(
            clean(spark, [line("1", *sale) for sale in units.items()])
        )
        result = deliver(
            jobs.stock_risk, counts, demand, table="stock_counts", crashed=False
        )
        return collect_by_key(result, "stock_code", "stockout_risk")

    counts = [(n, code, SENT_AT, 50) for n, code in enumerate("ABC")]
    assert (
        compute_risks(counts, A=1, C=1)
        == compute_risks([], A=1, C=1)
        == {"A": "LOW", "C": "LOW"}
    )
    assert not (tmp_path / "job" / "table" / "version=32").exists()
    assert compute_risks([], A=10, B=10) == {"A": "HIGH", "B": "HIGH"}


@pytest.mark.parametrize(
    ("job", "saved_lines", "n_rows"),
    [
        (jobs.daily_sales, "lines", 3),
        (jobs.clean_transactions, "table", 3),
        (jobs.quality_report, "lines", 2),
    ],
)
def test_job_is_stateless_and_skips_files_for_other_dates(
    deliver, tmp_path, job, saved_lines, n_rows
):
    deliver(job, [(5, moment("2023-06-02"), *SECOND_BATCH[3][2:])])
    [part_file] = (tmp_path / "job" / saved_lines).rglob("part-*.parquet")
    original_bytes = part_file.read_bytes()
    part_file.write_text("made unreadable for the test")

    def run_then_restore_file(stream, job_dir):
        streaming_job = job(stream, job_dir)
        streaming_job.start(availableNow=True).awaitTermination()
        part_file.write_bytes(original_bytes)
        return streaming_job

    assert len(deliver(run_then_restore_file, FIRST_BATCH, crashed=False)) == n_rows
    assert not (tmp_path / "job" / "progress" / "state").exists()


def test_quality_report_deduplicates_retried_messages_with_null_timestamp(deliver):
    null_timestamp_row = (9, None, *line())
    deliver(jobs.quality_report, [null_timestamp_row])
    report = deliver(
        jobs.quality_report, [null_timestamp_row, FIRST_BATCH[0]], crashed=False
    )
    assert collect_by_key(report, "sent_date", "n_messages") == {
        None: 1,
        SENT_AT.date(): 1,
    }


def test_replay_streams_table_once_in_multiple_batches(spark, small_data, tmp_path):
    def run_replay():
        counts = replay_table(spark, small_data, "stock_counts", str(tmp_path))
        query = jobs.stock_risk(counts, demand, str(tmp_path)).start(availableNow=True)
        query.awaitTermination()
        return [batch for batch in query.recentProgress if batch.numInputRows]

    demand = daily_demand(clean(spark, [line()]))
    batches = run_replay()
    n_counts = spark.read.parquet(f"{small_data}/stock_counts.parquet").count()
    assert (len(batches), sum(batch.numInputRows for batch in batches)) == (3, n_counts)
    assert any(
        "rocksdb" in metric for metric in batches[0].stateOperators[0].customMetrics
    )
    assert run_replay() == []


def test_lines_differing_by_microsecond_or_null_are_not_duplicates(deliver):
    lines = [
        line(),
        line(at="2023-01-10 10:00:00.000001"),
        line(country=None),
        line(country=""),
    ]
    assert (
        len(deliver(jobs.clean_transactions, [(1, SENT_AT, *row) for row in lines * 2]))
        == 4
    )
