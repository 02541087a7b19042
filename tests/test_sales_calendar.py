"""Sales by calendar attributes on hand-made days, and the range check on an over-large quantity."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from encore.plans.sales import sales_by_calendar_attributes
from encore.sources.schemas import SOURCE_SCHEMAS

from .helpers import write_sources


def row(table, **given):
    """A source row with the given values and stand-ins where a value is needed."""
    return tuple(given.get(f.name) for f in SOURCE_SCHEMAS[table].fields)


def made_up_sources(spark, folder):
    invoice = [(1, dt.datetime(2024, 2, 2, 9)), (2, dt.datetime(2024, 2, 3)), (3, dt.datetime(2024, 2, 4, 23, 59))]
    return write_sources(spark, folder, {
        "employee": [row("employee", employee_id=1, first_name="A", last_name="B", title="Sales Support Agent",
                         birth_date=dt.date(1990, 1, 1), hire_date=dt.date(2020, 1, 1))],
        "shopper": [row("shopper", customer_id=1, first_name="C", last_name="D", support_rep_id=1)],
        "invoice": [row("invoice", invoice_id=i, customer_id=1, invoice_date=at, total=Decimal(1)) for i, at in invoice],
        "invoice_line": [row("invoice_line", invoice_line_id=i, invoice_id=inv, track_id=1, unit_price=Decimal("0.50"), quantity=q)
                         for i, (inv, q) in enumerate([(1, 2), (1, 40000), (2, 1), (3, 3)])],
        "track": [row("track", track_id=1, name="T", album_id=1, media_type_id=1, genre_id=1, milliseconds=1, bytes=1,
                      unit_price=Decimal("0.50"))],
        "album": [row("album", album_id=1, title="L", artist_id=1)],
        "artist": [row("artist", artist_id=1, name="R")], "genre": [row("genre", genre_id=1, name="G")],
        "media_type": [row("media_type", media_type_id=1, name="M")]})


def test_days_without_sales_count(spark, scratch):
    got = {(r.month, r.is_weekday): r for r in sales_by_calendar_attributes(spark, made_up_sources(spark, scratch)).collect()}
    assert len(got) == 24 and sum(r.calendar_days for r in got.values()) == 366
    weekend, working, empty = got[2, 0], got[2, 1], got[3, 1]
    assert (weekend.calendar_days, weekend.sales_days, weekend.invoices, weekend.units, weekend.revenue) == (8, 2, 2, 4, 2)
    assert (working.calendar_days, working.sales_days, working.units, working.revenue) == (21, 1, 40002, 20001)
    assert (empty.month_year, empty.sales_days, empty.revenue, empty.revenue_per_day) == ("Mar-2024", 0, 0, 0.0)
