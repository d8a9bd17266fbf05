"""Pure-Python reference results for the jobs, computed with exact fractions and no Spark or SQL."""

import calendar
import math
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from statistics import mean
from types import SimpleNamespace

from tillsight.operators.segments import SEGMENTS_BY_RECENCY_QUARTILE
from tillsight.settings import DEFAULT_COST_KEYWORDS
from tillsight.sources.schemas import RAW_LINE_SCHEMA


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def revenue(lines):
    return sum(sale.revenue for sale in lines)


def units(lines):
    return sum(sale.quantity for sale in lines)


def distinct(lines, column):
    return len({getattr(sale, column) for sale in lines})


def percentile(values, quantile):
    sorted_values = sorted(values)
    position = Fraction(quantile) * (len(values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (high - low) * (position % 1)


def subtract_months(ts, months):
    year, month = divmod(ts.year * 12 + ts.month - 1 - months, 12)
    return ts.replace(
        year, month + 1, min(ts.day, calendar.monthrange(year, month + 1)[1])
    )


def cost_ratio(description, keywords=DEFAULT_COST_KEYWORDS, default=0.55):
    ratio = next(
        (ratio for keyword, ratio in keywords if keyword in description.lower()),
        default,
    )
    return ratio and Fraction(str(ratio))


def build_baskets(lines):
    codes_by_invoice = {
        n: {sale.stock_code for sale in group}
        for n, group in group_rows(lines, invoice).items()
    }
    return {
        invoice_id: sorted(codes)
        for invoice_id, codes in codes_by_invoice.items()
        if len(codes) > 1
    }


def mine_rules(lines):
    baskets = build_baskets(lines).values()
    counts = Counter(
        s for basket in baskets for k in (1, 2, 3) for s in combinations(basket, k)
    )
    for itemset, joint_count in counts.items():
        for antecedents in (
            subset
            for k in range(1, len(itemset))
            for subset in combinations(itemset, k)
        ):
            consequents = tuple(code for code in itemset if code not in antecedents)
            support = Fraction(joint_count, len(baskets))
            confidence = Fraction(joint_count, counts[antecedents])
            lift = confidence * len(baskets) / counts[consequents]
            if (
                joint_count >= 20
                and support * 100 >= 1
                and confidence * 5 >= 1
                and lift * 2 >= 3
            ):
                yield {
                    "antecedents": list(antecedents),
                    "consequents": list(consequents),
                    "n_baskets": len(baskets),
                    "transaction_count": joint_count,
                    "support": support,
                    "confidence": confidence,
                    "lift": lift,
                }


def compute_rfm_segments(lines):
    """Return (segment, recency, frequency, monetary value) for each known customer."""
    customers = group_rows(lines, lambda sale: sale.customer_id)
    customers.pop("UNKNOWN", None)
    last_purchase = {
        customer: max(sale.invoice_ts for sale in group)
        for customer, group in customers.items()
    }
    recency = {
        customer: (max(last_purchase.values()) - ts).days + 1
        for customer, ts in last_purchase.items()
    }
    quartiles = [
        percentile(recency.values(), quantile) for quantile in (0.25, 0.5, 0.75)
    ]
    by_orders = sorted(
        (distinct(group, "invoice"), customer) for customer, group in customers.items()
    )
    rfm = {}
    for rank, (orders, customer) in enumerate(by_orders):
        f_score = max(1, math.ceil(Fraction(4 * rank, max(len(by_orders) - 1, 1))))
        segment = SEGMENTS_BY_RECENCY_QUARTILE[
            4 - sum(recency[customer] > q for q in quartiles)
        ][min(f_score, 3) - 1]
        rfm[customer] = (
            segment,
            recency[customer],
            orders,
            revenue(customers[customer]),
        )
    return rfm


def invoice(sale):
    return sale.invoice


def product(sale):
    return sale.stock_code, sale.description


class ReferenceShop:
    """Reference implementation whose properties return the expected rows of one or more jobs."""

    def __init__(self, tables):
        self.tables = tables
        self.raw = [
            SimpleNamespace(**dict(zip(RAW_LINE_SCHEMA, row)))
            for row in tables["invoice_lines"]
        ]
        deduplicated = dict(zip(tables["invoice_lines"], self.raw)).values()
        self.lines = [self._sale(row) for row in deduplicated if self._is_sale(row)]
        self.known = [sale for sale in self.lines if sale.customer_id != "UNKNOWN"]
        self.codes = group_rows(self.lines, lambda sale: sale.stock_code)
        self.latest = max(sale.invoice_ts for sale in self.lines)

    @staticmethod
    def _is_sale(row):
        is_complete = None not in (
            getattr(row, column) for column in list(RAW_LINE_SCHEMA)[:6]
        )
        is_cancelled = is_complete and row.invoice[:1] in ("C", "c")
        return (
            is_complete
            and not is_cancelled
            and row.quantity >= 1
            and row.unit_price * 100 >= 1
        )

    @staticmethod
    def _sale(row):
        amount = row.quantity * Fraction(row.unit_price)
        day = row.invoice_ts.date()
        ratio = cost_ratio(row.description)
        derived_columns = {
            "customer_id": "UNKNOWN" if row.customer_id is None else row.customer_id,
            "revenue": amount,
            "date": day,
            "monday": day - timedelta(day.weekday()),
            "estimated_cost_ratio": ratio,
            "estimated_cogs": amount * ratio,
            "gross_profit": amount * (1 - ratio),
            "is_synthetic_cogs": True,
        }
        return SimpleNamespace(**vars(row) | derived_columns)

    @property
    def sales(self):
        return map(vars, self.lines)

    @property
    def quality(self):
        def count_if(column, predicate):
            values = (getattr(row, column) for row in self.raw)
            return sum(value is not None and predicate(value) for value in values)

        yield {
            "n_rows": len(self.raw),
            "n_duplicates": len(self.raw) - len(set(self.tables["invoice_lines"])),
            "n_cancelled": count_if(
                "invoice", lambda invoice_id: invoice_id[:1] in ("C", "c")
            ),
            "n_bad_quantity": count_if("quantity", lambda quantity: quantity < 1),
            "n_bad_price": count_if("unit_price", lambda price: price * 100 < 1),
            **{
                f"null_{column}": len(self.raw) - count_if(column, lambda _: True)
                for column in RAW_LINE_SCHEMA
            },
        }

    @property
    def headline(self):
        order_counts = [row["n_orders"] for row in self.customers]
        repeat_customers = len(order_counts) - order_counts.count(1)
        yield {
            "total_revenue": revenue(self.lines),
            "total_units_sold": units(self.lines),
            "total_orders": distinct(self.lines, "invoice"),
            "average_order_value": round(
                revenue(self.lines) / distinct(self.lines, "invoice"), 2
            ),
            "mean_growth_mom": self.months[0]["mean_growth_mom"],
            "total_customers": len(order_counts),
            "repeat_customers": repeat_customers,
            "one_time_customers": order_counts.count(1),
            "repeat_rate_pct": round(
                Fraction(100 * repeat_customers, len(order_counts)), 2
            ),
        }

    def _periods(self, key_fn):
        groups = group_rows(
            self.lines, lambda sale: tuple(key_fn(sale.invoice_ts, sale).items())
        )
        baseline = mean(revenue(group) / len(group) for group in groups.values())
        return [
            {
                **dict(period),
                **dict.fromkeys(["revenue", "total_revenue"], revenue(group)),
                **dict.fromkeys(["orders", "n_orders"], distinct(group, "invoice")),
                "avg_line_revenue": revenue(group) / len(group),
                "index_vs_avg": round(100 * revenue(group) / len(group) / baseline, 1),
            }
            for period, group in sorted(groups.items())
        ]

    @property
    def hours(self):
        return self._periods(lambda ts, _: {"hour": ts.hour})

    @property
    def weekdays(self):
        return self._periods(
            lambda ts, _: {"day_of_week": ts.weekday(), "day_name": f"{ts:%A}"}
        )

    @property
    def days(self):
        return self._periods(
            lambda ts, _: {
                "date": ts.date(),
                "month": ts.month,
                "week": ts.isocalendar().week,
                "day_of_week": ts.weekday(),
                "is_q4": ts.month in (10, 11, 12),
                "is_christmas_run": ts.month == 12,
                "is_weekend": f"{ts:%a}" in ("Sat", "Sun"),
            }
        )

    @property
    def weeks(self):
        return self._periods(
            lambda _, sale: {
                "week_start": sale.monday,
                "week_label": f"{sale.monday}/{sale.monday + timedelta(6)}",
            }
        )

    @property
    def months(self):
        rows = self._periods(lambda ts, _: {"year_month": f"{ts:%Y-%m}"})
        growth_rates = [
            100 * (curr["revenue"] / prev["revenue"] - 1)
            for prev, curr in zip(rows, rows[1:])
        ]
        return [
            {**row, "growth_mom": rate, "mean_growth_mom": mean(growth_rates)}
            for row, rate in zip(rows, [None, *growth_rates])
        ]

    @property
    def months_of_the_year(self):
        peak_labels = {
            11: "Pre-Christmas",
            12: "Christmas",
            1: "New Year Sale",
            2: "Valentine",
        }
        return self._periods(
            lambda ts, _: {
                "month": ts.month,
                "month_name": f"{ts:%B}",
                "is_peak": ts.month in peak_labels,
                "peak_label": peak_labels.get(ts.month, ""),
            }
        )

    @property
    def years(self):
        return self._periods(lambda ts, _: {"year": ts.year})

    @property
    def countries(self):
        lines_with_country = [sale for sale in self.lines if sale.country is not None]
        for country, group in group_rows(
            lines_with_country, lambda sale: sale.country
        ).items():
            yield {
                "country": country,
                "revenue": revenue(group),
                "orders": distinct(group, "invoice"),
                "customers": distinct(group, "customer_id"),
                "revenue_pct": round(
                    100 * revenue(group) / revenue(lines_with_country), 2
                ),
            }

    @property
    def customers(self):
        for customer, group in group_rows(
            self.known, lambda sale: sale.customer_id
        ).items():
            timestamps = sorted(sale.invoice_ts for sale in group)
            yield {
                "customer_id": customer,
                "total_revenue": revenue(group),
                "n_orders": distinct(group, "invoice"),
                "n_products": distinct(group, "stock_code"),
                "first_purchase": timestamps[0],
                "last_purchase": timestamps[-1],
                "avg_order_value": round(
                    revenue(group) / distinct(group, "invoice"), 2
                ),
                "customer_lifespan_days": (timestamps[-1] - timestamps[0]).days,
            }

    def _dynamics(self, lines):
        months = group_rows(lines, lambda sale: f"{sale.date:%Y-%m}")
        series = [revenue(months[month]) for month in sorted(months)]
        centred_x = [i - Fraction(len(series) - 1, 2) for i in range(len(series))]
        sum_xy = sum(x * y for x, y in zip(centred_x, series))
        sum_xx = sum(x * x for x in centred_x)
        trend = sum_xy / sum_xx / mean(series) if len(series) > 2 else Fraction(0)
        last_3m, last_6m = (
            Fraction(
                revenue(
                    s for s in lines if s.invoice_ts >= subtract_months(self.latest, n)
                )
            )
            for n in (3, 6)
        )
        prev_3m = last_6m - last_3m
        stage_conditions = {
            "dormant": prev_3m > last_3m == 0,
            "new": last_3m > prev_3m == 0,
            "growing": trend * 20 > 1,
            "declining": trend * 20 < -1,
            "steady": True,
        }
        change_pct = (
            round(100 * (last_3m - prev_3m) / prev_3m, 2)
            if prev_3m
            else Fraction(100 * (last_3m > 0))
        )
        return {
            "monthly_revenue_trend": trend,
            "n_active_months": len(series),
            "last_3m_revenue": last_3m,
            "prev_3m_revenue": prev_3m,
            "revenue_change_pct": change_pct,
            "lifecycle_stage": next(
                stage for stage, matches in stage_conditions.items() if matches
            ),
        }

    @cached_property
    def products(self):
        ranked = sorted(
            group_rows(self.lines, product).items(),
            key=lambda p: (-revenue(p[1]), p[0]),
        )
        rows, total_revenue = [], revenue(self.lines)
        for rank, ((code, description), group) in enumerate(ranked, 1):
            code_lines = self.codes[code]
            timestamps = sorted(sale.invoice_ts for sale in group)
            dynamics = self._dynamics(code_lines)
            months_on_sale = max(
                Fraction(1), (timestamps[-1] - timestamps[0]).days / Fraction("30.44")
            )
            row = {
                "stock_code": code,
                "description": description,
                "rank": rank,
                "total_units": units(group),
                "total_revenue": revenue(group),
                "n_orders": distinct(group, "invoice"),
                "n_customers": distinct(group, "customer_id"),
                "avg_unit_price": mean(Fraction(sale.unit_price) for sale in group),
                "avg_qty_per_order": Fraction(
                    units(code_lines), distinct(code_lines, "invoice")
                ),
                "revenue_contribution_pct": round(
                    100 * revenue(group) / total_revenue, 4
                ),
                "first_seen": timestamps[0],
                "last_seen": timestamps[-1],
                "purchase_frequency_score": round(
                    dynamics["n_active_months"] / months_on_sale, 2
                ),
                "avg_daily_units": round(
                    Fraction(units(group), distinct(group, "date")), 2
                ),
            }
            rows.append(row | dynamics)
        return rows

    @property
    def buckets(self):
        rows_by_bucket = group_rows(self.products, lambda row: row["lifecycle_stage"])
        rows_by_bucket.pop("steady", None)
        rows_by_bucket["top_revenue"] = self.products[:20]
        rows_by_bucket["fast_moving"] = sorted(
            self.products, key=lambda row: -row["total_units"]
        )[:20]
        rows_by_bucket["slow_moving"] = sorted(
            self.products, key=lambda row: row["total_units"]
        )[:20]
        for bucket, rows in rows_by_bucket.items():
            yield from (
                {**row, "bucket": bucket, "position": n}
                for n, row in enumerate(rows, 1)
            )

    @property
    def peak_months(self):
        for code, code_lines in self.codes.items():
            groups = group_rows(
                code_lines, lambda sale: (sale.description, sale.date.month)
            )
            peak_key = min(groups, key=lambda key: (-revenue(groups[key]), key))
            yield {
                "stock_code": code,
                "peak_month": peak_key[1],
                "peak_month_name": calendar.month_name[peak_key[1]],
                "peak_revenue": revenue(groups[peak_key]),
            }

    def _margins(self, keywords):
        ratios = [cost_ratio(row["description"], keywords) for row in self.products]
        matched_ratios = [
            cost_ratio(row["description"], keywords, None) for row in self.products
        ]
        total_revenue = revenue(self.lines)
        total_cogs = sum(
            round(row["total_revenue"] * ratio, 2)
            for row, ratio in zip(self.products, ratios)
        )
        return {
            "n_matched": len(matched_ratios) - matched_ratios.count(None),
            "n_default": matched_ratios.count(None),
            "total_revenue": total_revenue,
            "total_estimated_cogs": total_cogs,
            "total_gross_profit": total_revenue - total_cogs,
            "portfolio_gross_margin_pct": round(
                100 * (total_revenue - total_cogs) / total_revenue, 2
            ),
        }

    @property
    def portfolio(self):
        metrics = self._margins(DEFAULT_COST_KEYWORDS)
        yield {name: round(value, 2) for name, value in metrics.items()}

    @property
    def cost_models(self):
        for model, rules in group_rows(
            sorted(self.tables["cost_rules"]), lambda row: row[1]
        ).items():
            yield {"cost_model": model, **self._margins([rule[2:] for rule in rules])}

    @property
    def profit_cube(self):
        for level in ("country_month", "country", "month", "all"):
            groups = group_rows(
                self.lines,
                lambda sale, level=level: (
                    sale.country if "country" in level else None,
                    f"{sale.date:%Y-%m}" if "month" in level else None,
                ),
            )
            for (country, month), group in groups.items():
                profit = sum(sale.gross_profit for sale in group)
                yield {
                    "level": level,
                    "country": country,
                    "year_month": month,
                    "revenue": revenue(group),
                    "estimated_cogs": revenue(group) - profit,
                    "gross_profit": profit,
                    "gross_margin_pct": 100 * profit / revenue(group),
                    "orders": distinct(group, "invoice"),
                    "customers": len(
                        {sale.customer_id for sale in group} - {"UNKNOWN"}
                    ),
                }

    @property
    def baskets(self):
        for invoice_id, items in build_baskets(self.lines).items():
            yield {"invoice": invoice_id, "items": items, "n_items": len(items)}

    @cached_property
    def rules(self):
        def format_label(codes):
            first_sales = (
                min((s.invoice_ts, s.description) for s in self.codes[c]) for c in codes
            )
            return " + ".join(
                f"{code} ({first_sale[1]})"
                for code, first_sale in zip(codes, first_sales)
            )

        rules = list(mine_rules(self.lines))
        for rule in rules:
            codes = rule["antecedents"] + rule["consequents"]
            rule["combined_revenue"] = sum(revenue(self.codes[code]) for code in codes)
            rule["antecedent_label"] = format_label(rule["antecedents"])
            rule["consequent_label"] = format_label(rule["consequents"])
        max_revenue = max(rule["combined_revenue"] for rule in rules)
        for rule in rules:
            rule["score"] = (
                rule["lift"]
                * rule["confidence"]
                * rule["combined_revenue"]
                / max_revenue
            )
        rules.sort(
            key=lambda rule: (-rule["score"], rule["antecedents"], rule["consequents"])
        )
        return [
            {**rule, "position": position} for position, rule in enumerate(rules, 1)
        ]

    @property
    def top_rules(self):
        decimal_places = {
            "support": 4,
            "confidence": 4,
            "lift": 4,
            "combined_revenue": 2,
        }
        for rule in self.rules[:30]:
            yield rule | {
                column: round(rule[column], places)
                for column, places in decimal_places.items()
            }

    @property
    def country_rules(self):
        for country, group in group_rows(self.lines, lambda sale: sale.country).items():
            if country is not None:
                yield from ({"country": country, **rule} for rule in mine_rules(group))

    @property
    def tested_rules(self):
        invoices = group_rows(self.lines, invoice)
        baskets = build_baskets(self.lines)
        weeks = {
            invoice_id: min(sale.monday for sale in invoices[invoice_id])
            for invoice_id in baskets
        }
        test_start = sorted(set(weeks.values()))[len(set(weeks.values())) * 4 // 5]
        test_baskets = [
            set(items)
            for invoice_id, items in baskets.items()
            if weeks[invoice_id] >= test_start
        ]
        for rule in mine_rules(
            [s for n in baskets if weeks[n] < test_start for s in invoices[n]]
        ):
            sides = set(rule["antecedents"]), set(rule["consequents"])
            n_lhs, n_rhs, n_joint = (
                sum(s <= b for b in test_baskets) for s in (*sides, sides[0] | sides[1])
            )
            lift = (
                Fraction(n_joint * len(test_baskets), n_lhs * n_rhs)
                if n_lhs * n_rhs
                else None
            )
            yield rule | {
                "train_count": rule["transaction_count"],
                "train_confidence": rule["confidence"],
                "train_lift": rule["lift"],
                "test_antecedent_count": n_lhs,
                "test_consequent_count": n_rhs,
                "test_count": n_joint,
                "test_confidence": Fraction(n_joint, n_lhs) if n_lhs else None,
                "test_lift": lift,
                "holds": lift is not None and 5 * n_joint >= n_lhs and 2 * lift >= 3,
            }

    @property
    def offers(self):
        rules = [
            r
            for r in self.rules
            if len(r["consequents"]) == 1 and r["confidence"] * 2 >= 1
        ]
        rules.sort(
            key=lambda r: (-r["confidence"], -r["transaction_count"], r["antecedents"])
        )
        for customer, group in group_rows(
            self.known, lambda sale: sale.customer_id
        ).items():
            purchased = {sale.stock_code for sale in group}
            matching_rules = (
                rule for rule in rules if purchased.issuperset(rule["antecedents"])
            )
            for code, code_rules in group_rows(
                matching_rules, lambda rule: rule["consequents"][0]
            ).items():
                if code not in purchased:
                    yield dict(
                        code_rules[0],
                        customer_id=customer,
                        stock_code=code,
                        n_rules=len(code_rules),
                    )

    @property
    def segments(self):
        for segment, members in group_rows(
            compute_rfm_segments(self.lines).values(), lambda row: row[0]
        ).items():
            recency, frequency, monetary = (
                Fraction(sum(values)) for values in list(zip(*members))[1:]
            )
            yield {
                "segment": segment,
                "n_customers": len(members),
                "avg_recency_days": round(recency / len(members), 1),
                "avg_frequency": round(frequency / len(members), 1),
                "avg_monetary": round(monetary / len(members), 1),
                "total_revenue": monetary,
                "revenue_pct": round(100 * monetary / revenue(self.known), 2),
            }

    @property
    def migration(self):
        cutoff = subtract_months(self.latest, 3)
        current = compute_rfm_segments(self.lines)
        previous = compute_rfm_segments(
            [sale for sale in self.lines if sale.invoice_ts < cutoff]
        )
        transitions = group_rows(
            current,
            lambda c: (previous.get(c, ["Not Yet A Customer"])[0], current[c][0]),
        )
        for (from_segment, to_segment), customer_ids in transitions.items():
            recent_sales = (
                s
                for s in self.known
                if s.customer_id in customer_ids and s.invoice_ts >= cutoff
            )
            yield {
                "from_segment": from_segment,
                "to_segment": to_segment,
                "n_customers": len(customer_ids),
                "recent_revenue": Fraction(revenue(recent_sales)),
            }

    @property
    def segment_products(self):
        segments = compute_rfm_segments(self.lines)
        for segment, segment_lines in group_rows(
            self.known, lambda sale: segments[sale.customer_id][0]
        ).items():
            products = group_rows(segment_lines, product)
            profits = {
                key: sum(sale.gross_profit for sale in group)
                for key, group in products.items()
            }
            for position, key in enumerate(
                sorted(profits, key=lambda k: (-profits[k], k))[:10], 1
            ):
                yield {
                    "segment": segment,
                    "position": position,
                    "stock_code": key[0],
                    "description": key[1],
                    "revenue": revenue(products[key]),
                    "gross_profit": profits[key],
                    "n_customers": distinct(products[key], "customer_id"),
                    "profit_share_pct": 100 * profits[key] / sum(profits.values()),
                }

    @property
    def stock(self):
        valid_counts = (
            count for count in self.tables["stock_counts"] if None not in count
        )
        on_hand_by_code = {
            code: n
            for _, code, _, n in sorted(valid_counts, key=lambda c: (c[2], c[0]))
        }
        demands = [row["avg_daily_units"] for row in self.products]
        for row, demand in zip(self.products, demands):
            price = mean(
                Fraction(sale.unit_price) for sale in self.codes[row["stock_code"]]
            )
            reorder_qty = round(
                round(math.sqrt(36_500 * demand / max(price / 5, Fraction(1, 100))), 9)
            )
            on_hand = on_hand_by_code.get(row["stock_code"])
            days_remaining = Fraction(30) if on_hand is None else on_hand / demand
            is_fast_mover = demand >= percentile(demands, 0.75)
            yield row | {
                "on_hand_units": on_hand,
                "reorder_point_units": round(21 * demand),
                "days_of_inventory_remaining": days_remaining,
                "stockout_risk": (
                    "HIGH"
                    if days_remaining <= 14
                    else "MEDIUM" if days_remaining <= 21 else "LOW"
                ),
                "recommended_reorder_qty": reorder_qty,
                "estimated_order_cost": reorder_qty
                * price
                * cost_ratio(row["description"]),
                "stockout": days_remaining <= 14,
                "overstock": days_remaining > 90,
                "fast_movers": is_fast_mover,
                "slow_movers": not is_fast_mover
                and demand <= percentile(demands, 0.25),
            }

    @property
    def watchlists(self):
        for watchlist in ("stockout", "overstock", "fast_movers", "slow_movers"):
            top_rows = [row for row in self.stock if row[watchlist]][:10]
            yield from (
                dict(row, watchlist=watchlist, position=n)
                for n, row in enumerate(top_rows, 1)
            )

    @property
    def reorders(self):
        rows_with_count = (
            row for row in self.stock if row["on_hand_units"] is not None
        )
        return [
            row
            for row in rows_with_count
            if row["on_hand_units"] <= row["reorder_point_units"]
        ]

    @property
    def replayed_stock(self):
        products = group_rows(self.lines, product)
        for row in self.stock:
            daily_sales = group_rows(
                products[row["stock_code"], row["description"]], lambda sale: sale.date
            )
            on_hand = round(30 * row["avg_daily_units"])
            reorder_qty = row["recommended_reorder_qty"]
            day = min(daily_sales)
            order_dates = []
            n_received = 0
            lost_by_day = {}
            while day <= self.latest.date():
                if day - timedelta(14) in order_dates:
                    on_hand = on_hand + reorder_qty
                    n_received = n_received + 1
                demand = units(daily_sales.get(day, []))
                if demand > on_hand:
                    lost_by_day[day] = demand - on_hand
                on_hand = max(on_hand - demand, 0)
                if (
                    reorder_qty
                    and on_hand + reorder_qty * (len(order_dates) - n_received)
                    <= row["reorder_point_units"]
                ):
                    order_dates.append(day)
                day += timedelta(1)
            yield row | {
                "demand_units": row["total_units"],
                "lost_units": sum(lost_by_day.values()),
                "stockout_days": len(lost_by_day),
                "first_stockout_date": min(lost_by_day, default=None),
                "n_reorders": len(order_dates),
                "closing_stock_units": on_hand,
                "fill_rate_pct": 100
                - Fraction(100 * sum(lost_by_day.values()), row["total_units"]),
            }

    @property
    def series(self):
        by_code = {f"product:{code}": group for code, group in self.codes.items()}
        for series_key, group in dict(by_code, total=self.lines).items():
            weeks = sorted(group_rows(group, lambda sale: sale.monday).items())
            values, n_lags = [revenue(sales) for _, sales in weeks], min(
                4, len(weeks) // 4
            )
            for t, (week_start, _) in enumerate(weeks):
                week_of_year = week_start.isocalendar().week
                yield {
                    "series_key": series_key,
                    "week_start": week_start,
                    "t": t,
                    "revenue": values[t],
                    "has_lags": t >= n_lags,
                    "month": week_start.month,
                    "quarter": (week_start.month + 2) // 3,
                    "week_of_year": week_of_year,
                    "is_q4": int(week_start.month > 9),
                    **{
                        f"sin_{n}": math.sin(math.tau * week_of_year / n)
                        for n in (52, 26)
                    },
                    **{
                        f"cos_{n}": math.cos(math.tau * week_of_year / n)
                        for n in (52, 26)
                    },
                    **{
                        f"lag_{n}": values[t - n] if n <= n_lags else None
                        for n in range(1, 5)
                    },
                }

    @property
    def lagged_series(self):
        return [row for row in self.series if row["has_lags"]]
