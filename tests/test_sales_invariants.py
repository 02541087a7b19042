"""Invariants of the sales reports on the medium data set."""

from __future__ import annotations

import math
from collections import defaultdict

from encore.plans import sales
from encore.plans.warehouse import build_tables
from encore.sources.tables import SourceTables


def test_sales_lines_are_the_fact_rows(spark, medium_dir):
    src = SourceTables(spark, medium_dir)
    lines = sales.sales_lines(src)
    fact = build_tables(src).fact_sales
    assert lines.count() == fact.count()
    keyed = build_tables(src).keyed_lines.select("invoice_line_id", "invoice_line_key")
    assert (fact.join(keyed, "invoice_line_key").select("invoice_line_id")
            .exceptAll(lines.select("invoice_line_id")).count()) == 0


def test_cube_levels_add_up_and_shares_sum_to_one(spark, medium_dir):
    src = SourceTables(spark, medium_dir)
    lines = sales.sales_lines(src).cache()
    cube = sales.revenue_cube(lines).collect()
    by_level = defaultdict(float)
    for r in cube:
        by_level[r["level"]] += float(r["revenue"] or 0)
    total = by_level["total"]
    for level in ("country_genre_year", "country_year", "year"):
        assert math.isclose(by_level[level], total, rel_tol=1e-12)
    shares = defaultdict(float)
    for r in sales.genre_share(lines).collect():
        shares[r["country"]] += r["share"] or 0.0
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in shares.values())
    media = sales.media_type_share(lines).collect()
    assert math.isclose(sum(r["share"] for r in media), 1.0, rel_tol=1e-9)
    months = sales.new_customers_by_month(lines).collect()
    assert sum(r["new_customers"] for r in months) == lines.select("customer_id").distinct().count()
