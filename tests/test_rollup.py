"""Roll-ups by several lists of attributes against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from encore.plans import rollup
from encore.plans.warehouse import build_tables
from encore.sources.tables import SourceTables

LISTS = [["genre_name", "year"], ["year", "billing_country"], ["customer_country"], []]


def test_one_aggregate_answers_every_list(spark, small_dir):
    src = SourceTables(spark, small_dir)
    wh = build_tables(src)
    rows = (wh.fact_sales.join(wh.dim_product_music.select("track_key", "genre_name"), "track_key").join(wh.dim_date.select("date_key", "year"), "date_key")
            .join(wh.dim_customer.select("customer_key", "customer_country"), "customer_key")
            .join(wh.dim_sales_info.select("invoice_line_key", "billing_country"), "invoice_line_key")
            .join(wh.keyed_lines.selectExpr("invoice_line_key", "unit_price * quantity AS amount"), "invoice_line_key").collect())
    for by, found in zip(LISTS, rollup.roll_up_lists(src, LISTS)):
        groups = defaultdict(list)
        for r in rows:
            groups[tuple(r[c] for c in by)].append(r)
        expected = {key: (len(g), len({r.invoice_id for r in g}), len({r.customer_key for r in g}), sum(r.quantity for r in g),
                          sum(prices) if (prices := [r.amount for r in g if r.amount is not None]) else None) for key, g in groups.items()}
        assert {tuple(r)[:len(by)]: tuple(r)[len(by):] for r in found.collect()} == expected


def test_unknown_attributes_are_named(spark, small_dir):
    with pytest.raises(ValueError, match="colour"):
        rollup.sales_by_invoice(SourceTables(spark, small_dir), ["year", "colour"])
