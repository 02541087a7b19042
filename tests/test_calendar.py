"""Calendar dimensions against Python's datetime, day by day."""

from __future__ import annotations

import calendar as pycal
import datetime as dt

from encore.plans.calendar import dim_date, dim_date_extended


def week_of_year(d: dt.date) -> int:
    """Sunday-start weeks with 1 January in week 1."""
    jan1 = dt.date(d.year, 1, 1)
    # Python weekday: Monday=0..Sunday=6 -> Sunday-start index 0..6
    first_offset = (jan1.weekday() + 1) % 7
    return (d.timetuple().tm_yday - 1 + first_offset) // 7 + 1


def test_basic_calendar_matches_datetime(spark):
    rows = dim_date(spark).collect()
    assert len(rows) == 9496
    for r in rows:
        d = r["full_date"]
        assert r["date_key"] == d.year * 10000 + d.month * 100 + d.day
        assert r["quarter"] == (d.month - 1) // 3 + 1
        assert (r["year"], r["month"], r["day"]) == (d.year, d.month, d.day)
        assert r["month_name"] == pycal.month_name[d.month]
        assert r["day_name"] == pycal.day_name[d.weekday()]
        assert r["week"] == week_of_year(d)


def test_week_edges(spark):
    rows = {r["full_date"]: r["week"] for r in dim_date(spark).collect()}
    assert rows[dt.date(2021, 1, 2)] == 1
    assert rows[dt.date(2021, 1, 3)] == 2
    assert rows[dt.date(2028, 12, 31)] == 54


def test_extended_calendar(spark):
    start = dt.date(2021, 1, 1)
    rows = dim_date_extended(spark).collect()
    assert len(rows) == 1826
    assert len(rows[0]) == 30
    for r in rows:
        d = r["date"]
        assert r["date_id"] == int(d.strftime("%Y%m%d"))
        suffix = "th" if 11 <= d.day % 100 <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th")
        assert r["day_suffix"] == f"{d.day}{suffix}"
        assert r["day_of_week_usa"] == (d.weekday() + 1) % 7 + 1
        assert r["day_of_week_uk"] == d.weekday() + 1
        assert r["is_weekday"] == (1 if d.weekday() < 5 else 0)
        assert r["day_of_year"] == d.timetuple().tm_yday
        assert r["week_of_year"] == week_of_year(d)
        assert r["week_of_month"] == week_of_year(d) - week_of_year(d.replace(day=1)) + 1
        q_start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
        assert r["week_of_quarter"] == (d - q_start).days // 7 + 1
        assert r["month_of_quarter"] == (d.month - 1) % 3 + 1
        assert r["quarter_name"] == ["First", "Second", "Third", "Fourth"][(d.month - 1) // 3]
        assert r["year_name"] == f"CY {d.year}"
        assert r["month_year"] == d.strftime("%b-%Y")
        assert r["mmyyyy"] == d.strftime("%m%Y")
        assert r["first_day_of_month"] == d.replace(day=1)
        assert r["last_day_of_month"] == d.replace(day=pycal.monthrange(d.year, d.month)[1])
        q_end_month = q_start.month + 2
        assert r["first_day_of_quarter"] == q_start
        assert r["last_day_of_quarter"] == dt.date(d.year, q_end_month, pycal.monthrange(d.year, q_end_month)[1])
        assert r["first_day_of_year"] == dt.date(d.year, 1, 1)
        assert r["last_day_of_year"] == dt.date(d.year, 12, 31)
        # occurrence of the weekday in its period, counted from the range start
        for period_start, col in ((d.replace(day=1), "day_of_week_in_month"),
                                  (q_start, "day_of_week_in_quarter"),
                                  (dt.date(d.year, 1, 1), "day_of_week_in_year")):
            first = max(period_start, start)
            assert r[col] == (d - first).days // 7 + 1


def test_weekday_counters_restart_mid_period(spark):
    rows = dim_date_extended(spark, dt.date(2021, 2, 17), dt.date(2021, 3, 31)).collect()
    first = [r for r in rows if r["date"] == dt.date(2021, 2, 17)][0]
    assert (first["day_of_week_in_month"], first["day_of_week_in_quarter"],
            first["day_of_week_in_year"]) == (1, 1, 1)


def test_month_and_quarter_ends_in_leap_year(spark):
    rows = dim_date_extended(spark, dt.date(2024, 2, 10), dt.date(2024, 2, 10)).collect()
    assert rows[0]["last_day_of_month"] == dt.date(2024, 2, 29)
    assert rows[0]["last_day_of_quarter"] == dt.date(2024, 3, 31)


def test_weekday_counters_equal_running_counts(spark):
    from encore.plans.calendar import weekday_counters_by_window
    cal = dim_date_extended(spark)
    rows = weekday_counters_by_window(cal).collect()
    for r in rows:
        assert r["rn_month"] == r["day_of_week_in_month"]
        assert r["rn_quarter"] == r["day_of_week_in_quarter"]
        assert r["rn_year"] == r["day_of_week_in_year"]
