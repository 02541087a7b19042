"""Date expressions shared by the calendar, the extract and the features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date_literal(value) -> Column:
    """A date literal from ``datetime.date`` or ``'yyyy-MM-dd'`` text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def age_years(birth: Column, as_of: Column) -> Column:
    """Completed years between ``birth`` and ``as_of``.

    The year difference, less one when the birthday in ``as_of``'s year is
    still ahead.  ``add_months`` moves a 29 February birthday to 28 February
    in common years, so such a person turns a year older on 28 February.
    """
    years = F.year(as_of) - F.year(birth)
    birthday = F.add_months(birth, years * 12)
    return (years - F.when(birthday > as_of, 1).otherwise(0)).cast("int")


def week_of_year(d: Column) -> Column:
    """Week of year with 1 January in week 1 and a new week every Sunday (1..54).

    Not ISO ``weekofyear``: weeks here start on Sunday and the first partial
    week counts as week 1.
    """
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def week_of_month(d: Column) -> Column:
    """Week of month: the week of year less the week of the month's first day, plus one."""
    return (week_of_year(d) - week_of_year(F.trunc(d, "month")) + 1).cast("int")


def week_of_quarter(d: Column) -> Column:
    """Seven-day blocks counted from the first day of the quarter (1..14)."""
    return (F.floor(F.datediff(d, F.trunc(d, "quarter")) / 7) + 1).cast("int")


def day_suffix(day: Column) -> Column:
    """English ordinal suffix of a day of month: st, nd, rd, th (11-13 take th)."""
    last = day % 10
    teen = (day % 100 >= 11) & (day % 100 <= 13)
    return (F.when(teen, "th").when(last == 1, "st").when(last == 2, "nd")
            .when(last == 3, "rd").otherwise("th"))


def date_key(d: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def quarter_end(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def year_end(d: Column) -> Column:
    return F.make_date(F.year(d), F.lit(12), F.lit(31))
