"""Streaming jobs. Each takes an input stream and a folder, and returns a ``LiveTable``.

Tills deliver at least once and sometimes months late, so there is no watermark: late lines update
historical results, duplicates count once, and results do not depend on arrival order or batch
boundaries. The jobs keep no per-line streaming state either. Instead, they persist incoming rows
partitioned by date or hash, and deduplicate each micro-batch against the relevant partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.exact import sum_money
from tillsight.operators import cleaning
from tillsight.operators.baskets.offers import (
    collect_owned_items,
    match_offers,
    select_offer_rules,
)
from tillsight.operators.incremental import LINE_IDENTITY, STORED_LINE, as_stored
from tillsight.operators.inventory import latest_counts, with_risk
from tillsight.operators.quality import warning_signs
from tillsight.operators.reports import union_by_name
from tillsight.operators.segments import with_recency
from tillsight.settings import Settings
from tillsight.sources.ledger import Ledger
from tillsight.sources.schemas import CLEAN_LINE_SCHEMA, PRODUCT_KEY, RAW_LINE_SCHEMA
from tillsight.sources.storage import materialize, release_materialized
from tillsight.streaming.sinks import (
    DerivedTable,
    LiveTable,
    foreach_batch_writer,
    open_keyed_table,
)

DEFAULT_SETTINGS = Settings()

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_DAYS_PER_PARTITION = 92
_INVOICE_BUCKETS = 4096
_INVOICE_BUCKETS_PER_PARTITION = 512


def clean_transactions(
    feed: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> LiveTable:
    """Clean incoming lines with the batch job's rules, then deduplicate and append them."""
    spark = feed.sparkSession
    epoch_day = F.unix_date("date")
    table = Ledger(
        spark,
        f"{folder}/table",
        STORED_LINE,
        epoch_day,
        _DAYS_PER_PARTITION,
        key=LINE_IDENTITY,
    )

    def read() -> DataFrame:
        return table.read(table.last_batch()).select(*CLEAN_LINE_SCHEMA)

    lines = as_stored(cleaning.filter_valid_lines(feed, settings.cleaning))
    return LiveTable(spark, foreach_batch_writer(lines, folder, table.add_new), read)


def quality_report(
    feed: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> LiveTable:
    """Count messages and data quality issues per sent date. Retried messages count once."""
    required_columns = (
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_ts",
        "unit_price",
    )
    checks = {
        **warning_signs(settings.cleaning),
        "n_incomplete": cleaning.has_any_null(*required_columns),
        "n_no_customer": cleaning.has_any_null("customer_id"),
        "n_late": F.col("sent_at") - F.col("invoice_ts") > F.expr(LATENESS_THRESHOLD),
    }
    messages = feed.withColumns(checks).select(
        "message_id", F.to_date("sent_at").alias("sent_date"), *checks
    )
    counts = (
        F.count("*").alias("n_messages"),
        *(F.count_if(name).alias(name) for name in checks),
    )
    return _build_daily_totals(
        messages, folder, "sent_date", F.col("sent_date"), *counts
    )


def daily_sales(
    feed: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> LiveTable:
    """Maintain revenue, units sold and an exact order count per sale date."""
    measures = (
        _sum_revenue().alias("revenue"),
        F.sum("quantity").alias("total_units"),
        F.count_distinct("invoice").alias("orders"),
    )
    lines = cleaning.filter_valid_lines(feed, settings.cleaning)
    return _build_daily_totals(
        lines, folder, "date", F.to_date("invoice_ts"), *measures
    )


def rfm_values(
    feed: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> LiveTable:
    """Maintain each known customer's last purchase, order count and spend.

    Lines are bucketed by invoice, so a single table identifies both new lines and new orders, and
    only those are added to the customer totals. Recency changes daily for every customer, so it is
    computed on read rather than stored.
    """
    spark = feed.sparkSession
    order_key = ["customer_id", "invoice"]
    ledger = _open_invoice_ledger(spark, f"{folder}/lines", RAW_LINE_SCHEMA)
    table = open_keyed_table(spark, folder, ("customer_id",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = ledger.add_new(batch_df, batch_id)
        new_lines = ledger.added_by(batch_id)
        deltas = new_lines.groupBy(*order_key).agg(
            F.max("invoice_ts").alias("last_purchase"),
            F.lit(1).alias("frequency"),
            _sum_revenue().alias("monetary"),
        )
        if batch_id:
            orders = new_lines.select(*order_key).distinct()
            customers = new_lines.select("customer_id").distinct()
            existing_orders = (
                ledger.read(batch_id - 1, buckets)
                .select(*order_key)
                .join(orders, order_key)
            )
            frequency_corrections = existing_orders.distinct().withColumn(
                "frequency", F.lit(-1)
            )
            previous_totals = table.read(before=batch_id).join(
                customers, "customer_id", "left_semi"
            )
            deltas = union_by_name(deltas, frequency_corrections, previous_totals)
        totals = deltas.groupBy("customer_id").agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            sum_money("monetary").alias("monetary"),
        )
        table.upsert(totals, batch_id)

    customer_lines = cleaning.filter_valid_lines(feed, settings.cleaning).filter(
        cleaning.is_known_customer()
    )
    writer = foreach_batch_writer(customer_lines, folder, process_batch)
    return LiveTable(spark, writer, lambda: with_recency(table.read(), settings.rfm))


def basket_offers(
    feed: DataFrame,
    rules: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain offers for each invoice's current basket, based on stored association rules.

    An invoice's offers are stored as one array, so an offer is dropped once its product is added.
    Full baskets are also persisted, so restarting with different rules recomputes all offers.
    """
    spark = feed.sparkSession
    offer_rules = select_offer_rules(rules)
    ledger = _open_invoice_ledger(
        spark, f"{folder}/baskets", {"invoice": "string", "stock_code": "string"}
    )

    def with_offers(baskets: DataFrame) -> DataFrame:
        offers = (
            match_offers(baskets, "invoice", offer_rules)
            .groupBy("invoice")
            .agg(
                F.collect_list(F.struct("stock_code", "confidence", "n_rules")).alias(
                    "offers"
                )
            )
        )
        return baskets.select("invoice").join(offers, "invoice", "left")

    table = DerivedTable(
        open_keyed_table(spark, folder, ("invoice",)), offer_rules, with_offers
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        basket_items = ledger.read(batch_id, ledger.add_new(batch_df, batch_id))
        baskets = collect_owned_items(
            basket_items, "invoice", offer_rules, _max_batch_id()
        )
        changed_baskets = materialize(_filter_changed_in_batch(baskets, batch_id))
        table.update(changed_baskets)
        release_materialized(changed_baskets)

    def refresh() -> None:
        if (last_batch_id := ledger.last_batch()) >= 0:
            table.refresh(
                lambda: materialize(
                    collect_owned_items(
                        ledger.read(last_batch_id), "invoice", offer_rules
                    )
                )
            )

    def read() -> DataFrame:
        return table.read().select("invoice", F.inline("offers"))

    valid_lines = cleaning.filter_valid_lines(feed, settings.cleaning)
    return LiveTable(
        spark, foreach_batch_writer(valid_lines, folder, process_batch), read, refresh
    )


def stock_risk(
    counts: DataFrame,
    demand: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain each counted product's stock risk from its latest count and daily demand.

    The latest count of every stock code is also persisted, even if it has no sales, so restarting
    with different demand or a different inventory policy recomputes the risk for all of them.
    """
    spark = counts.sparkSession
    products = materialize(demand.select(*PRODUCT_KEY, "avg_daily_units"))
    counts_table = open_keyed_table(spark, folder, ("stock_code",), "counts")

    def compute_risk(stock_counts: DataFrame) -> DataFrame:
        product_stock = products.join(stock_counts, "stock_code").select(
            *PRODUCT_KEY, "counted_at", "on_hand_units", "avg_daily_units"
        )
        return with_risk(product_stock, F.col("on_hand_units"), settings.inventory)

    static_df = products.withColumn("policy", F.lit(repr(settings.inventory)))
    table = DerivedTable(
        open_keyed_table(spark, folder, PRODUCT_KEY), static_df, compute_risk
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Committing state requires evaluating the batch once and in full, which a join may not do.
        materialized_df = materialize(batch_df)
        counts_table.upsert(materialized_df, batch_id)
        table.update(materialized_df)
        release_materialized(materialized_df)

    def refresh() -> None:
        if counts_table.exists():
            table.refresh(counts_table.read)

    return LiveTable(
        spark,
        foreach_batch_writer(latest_counts(counts), folder, process_batch),
        table.read,
        refresh,
    )


def _build_daily_totals(
    stream: DataFrame,
    folder: str,
    date_alias: str,
    date_expr: Column,
    *measures: Column,
) -> LiveTable:
    """Maintain daily aggregates over deduplicated rows, upserting only dates with new rows."""
    spark = stream.sparkSession
    epoch_day = F.coalesce(F.unix_date(date_expr), F.lit(0))
    ledger = Ledger(
        spark, f"{folder}/lines", dict(stream.dtypes), epoch_day, _DAYS_PER_PARTITION
    )
    table = open_keyed_table(spark, folder, (date_alias,))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_date = ledger.read(batch_id, ledger.add_new(batch_df, batch_id)).groupBy(
            date_expr.alias(date_alias)
        )
        table.upsert(
            _filter_changed_in_batch(by_date.agg(*measures, _max_batch_id()), batch_id),
            batch_id,
        )

    return LiveTable(
        spark, foreach_batch_writer(stream, folder, process_batch), table.read
    )


def _open_invoice_ledger(
    spark: SparkSession, folder: str, schema: dict[str, str]
) -> Ledger:
    """Open a ledger bucketed by invoice prefix, as consecutive invoices tend to arrive together."""
    bucket = F.expr(
        f"pmod(xxhash64(left(invoice, length(invoice) - 3)), {_INVOICE_BUCKETS})"
    )
    return Ledger(spark, folder, schema, bucket, _INVOICE_BUCKETS_PER_PARTITION)


def _sum_revenue() -> Column:
    return sum_money(F.col("quantity") * F.col("unit_price"))


def _max_batch_id() -> Column:
    return F.max("batch").alias("batch")


def _filter_changed_in_batch(aggregates: DataFrame, batch_id: int) -> DataFrame:
    return aggregates.filter(F.col("batch") == batch_id).drop("batch")
