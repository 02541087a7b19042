"""Warehouse loads on small hand-made sources (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from encore.plans import warehouse
from encore.sources.tables import SourceTables

from .helpers import write_sources

T = dt.datetime


def employees():
    base = dict(first_name="Ann", last_name="Lee", title="Sales Support Agent", birth_date=dt.date(1980, 1, 1),
                hire_date=dt.date(2010, 1, 1), address=None, city="Town", state=None, country="X",
                postal_code=None, phone=None, fax=None, email=None)
    rows = []
    for i, boss in ((1, None), (2, 1), (3, 2), (4, 99)):
        r = dict(base, employee_id=i, reports_to=boss)
        rows.append(tuple(r[k] for k in ("employee_id", "first_name", "last_name", "title", "reports_to",
                                          "birth_date", "hire_date", "address", "city", "state", "country",
                                          "postal_code", "phone", "fax", "email")))
    return rows


def make_sources(spark, folder):
    shoppers = [(10, "B", "One", None, "a", "c", None, "Canada ", None, None, None, None, 2),
                (11, "B", "Two", "Co", None, "x" * 51, None, " canada", None, None, None, None, 3),
                (12, "B", "Three", None, None, None, None, None, None, None, None, None, None)]
    invoices = [(100, 10, T(2020, 1, 1, 10, 0), "addr", None, None, "Canada ", None, D("9.99")),
                (101, 10, T(2020, 1, 2), None, None, None, "Canada ", None, D("4.00")),
                (102, 11, T(2031, 1, 1), None, None, None, " canada", None, D("1.00")),
                (103, 12, T(2020, 2, 1), None, None, None, None, None, D("1.00")),
                (104, 77, T(2020, 3, 1), None, None, None, None, None, D("1.00")),
                (100, 10, T(2020, 1, 1, 10, 0), "addr", None, None, "Canada ", None, D("9.99"))]
    lines = [(1, 100, 1000, D("1.50"), 2), (2, 100, 1000, D("0.25"), 1), (3, 102, 1000, D("1.00"), 1),
             (4, 103, 1000, D("1.00"), 1), (5, 104, 1000, D("1.00"), 1), (6, 100, 1001, D("1.00"), 1),
             (7, 999, 1000, D("1.00"), 1), (1, 100, 1000, D("1.50"), 2)]
    tracks = [(1000, "Song", 1, 1, 1, None, 1000, 100, D("1.50")),
              (1001, "No genre", 1, 1, None, "C", 1000, 100, D("1.00"))]
    return write_sources(spark, folder, {
        "employee": employees(), "shopper": shoppers, "invoice": invoices, "invoice_line": lines,
        "track": tracks, "album": [(1, "Album", 5)], "artist": [(5, "Artist")], "genre": [(1, "Rock")],
        "media_type": [(1, "File")], "playlist": [(1, "List")], "playlist_track": [(1, 1000), (1, 4242)],
        "sex_list": [(1, "M", 1)]})


def test_repair_keeps_totals_of_invoices_without_lines(spark, scratch):
    src = SourceTables(spark, make_sources(spark, scratch))
    fixed = {r["invoice_id"]: r["total"] for r in warehouse.repair_totals(src.invoices(), src.lines()).collect()}
    assert fixed[100] == D("4.25")          # 2 x 1.50 + 0.25 + a 1.00 line of an ungenred track
    assert fixed[101] == D("4.00")          # no lines: stored total stays


def test_build_publishes_only_clean_warehouses(spark, scratch):
    folder = make_sources(spark, scratch + "/src")
    out = warehouse.build_warehouse(spark, folder, root=scratch + "/wh")
    rows = {r["table_name"]: (r["row_count"], r["published"]) for r in out.collect()}
    assert rows["fact_sales"] == (2, False)       # a NULL support rep and a long city fail the checks
    from encore.sources.storage import published_build
    assert published_build(spark, scratch + "/wh") is None
    again = {r["table_name"]: r["row_count"] for r in
             warehouse.build_warehouse(spark, folder, root=scratch + "/wh").collect()}
    assert again == {k: v[0] for k, v in rows.items()}
