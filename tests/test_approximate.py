"""Approximate answers against exact ones, within their stated bounds."""

from __future__ import annotations

import bisect

from encore.plans import approximate, seller
from encore.sources.tables import SourceTables

from .helpers import duck


def test_quantile_ranks_within_one_percent(spark, medium_dir):
    got = approximate.approx_invoice_total_quantiles(spark, medium_dir).collect()
    totals = sorted(r[1] for r in duck(medium_dir).execute(
        "SELECT DISTINCT invoice_id, total FROM invoice").fetchall())
    n = len(totals)
    assert [r["p"] for r in got] == [0.01, 0.25, 0.5, 0.75, 0.99]
    for r in got:
        lo, hi = bisect.bisect_left(totals, r["value"]), bisect.bisect_right(totals, r["value"])
        assert hi > lo, "value must be one of the totals"
        best = min(abs(rank - r["p"] * n) for rank in (lo + 1, hi))
        assert best <= 0.01 * n or lo + 1 <= r["p"] * n <= hi


def test_distinct_customers_within_five_percent(spark, medium_dir):
    got = {(r["year"], r["month"]): r["customers"]
           for r in approximate.approx_monthly_distinct_customers(spark, medium_dir).collect()}
    exact = dict(((y, m), n) for y, m, n in duck(medium_dir).execute(
        "SELECT year(invoice_date), month(invoice_date), count(DISTINCT customer_id) "
        "FROM invoice GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 0.5


def test_top_tracks_within_one_percent_of_units(spark, medium_dir):
    got = approximate.approx_top_tracks_by_units(spark, medium_dir).collect()
    exact = dict(duck(medium_dir).execute(
        "SELECT track_id, sum(quantity) FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY track_id").fetchall())
    total = sum(exact.values())
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r["est_units"] - exact[r["track_id"]]) <= 0.01 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {t for t, u in exact.items() if u > twentieth + 0.02 * total}
    assert must <= {r["track_id"] for r in got}


def test_approximate_labels_agree_outside_the_edge_bands(spark, medium_dir):
    approx = {r["employee_id"]: r["performance_label_encoded"]
              for r in approximate.approx_performance_labels(spark, medium_dir).collect()}
    cohort = seller.seller_cohort(spark, medium_dir).collect()
    values = sorted(r["total_revenue"] for r in cohort)
    n = len(values)
    exact = {r["employee_id"]: r["performance_label_encoded"]
             for r in seller.performance_labels(spark, medium_dir).collect()}
    bands = []
    for k in (1, 2):
        lo = max(0, int(k * n / 3 - 0.01 * n) - 1)
        hi = min(n - 1, int(k * n / 3 + 0.01 * n))
        bands.append((values[lo], values[hi]))
    for r in cohort:
        in_band = any(a <= r["total_revenue"] <= b for a, b in bands)
        if not in_band:
            assert approx[r["employee_id"]] == exact[r["employee_id"]]


def test_staging_copies_every_row(spark, small_dir, scratch):
    from encore.plans.warehouse import stage_tables
    from encore.sources.storage import latest_version, read_latest
    out = dict(stage_tables(spark, small_dir, scratch).collect())
    src = SourceTables(spark, small_dir)
    assert len(out) == 11
    for name, n in out.items():
        assert n == src[name].count()
        staged = read_latest(spark, f"{scratch}/{name}")
        assert staged.exceptAll(src[name]).count() == 0 and src[name].exceptAll(staged).count() == 0
    first = latest_version(spark, f"{scratch}/employee")
    again = dict(stage_tables(spark, small_dir, scratch).collect())
    assert again == out
    assert latest_version(spark, f"{scratch}/employee") != first      # a new version, nothing replaced
