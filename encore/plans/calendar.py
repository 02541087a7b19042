"""Calendar dimensions generated with ``spark.range``: one row per day.

The basic calendar (the warehouse's date dimension) and the extended
30-column calendar are single projections over a day range, so they are
generated in parallel with no loops and no shuffle.  Weeks start on Sunday
and names are English.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import dates as D
from ..sources.tables import read_table

# Range of the warehouse calendar, both ends included.
CALENDAR_START = dt.date(2005, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
# Range of the extended calendar, both ends included.
EXTENDED_START = dt.date(2021, 1, 1)
EXTENDED_END = dt.date(2025, 12, 31)
# English names of the four quarters, in order.
QUARTER_NAMES = ("First", "Second", "Third", "Fourth")


def day_range(spark: SparkSession, start: dt.date, end: dt.date, name: str = "d") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int")).alias(name))


def calendar_size(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return (end - start).days + 1


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """The warehouse date dimension: key, date, quarter, year, month, month name,
    week (Sunday-start, 1 January in week 1), day and day name."""
    d = F.col("d")
    return day_range(spark, start, end).select(
        D.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        D.week_of_year(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"))


def weekday_occurrence(d: Column, period_start: Column, range_start: Column) -> Column:
    """Which occurrence of its weekday ``d`` is in its period.

    Counting starts at the later of the period's first day and the first
    day of the calendar range, so a range starting mid-period restarts the
    count at 1, exactly as a running count over the generated rows would.
    """
    first = F.greatest(period_start, range_start)
    return (F.floor(F.datediff(d, first) / 7) + 1).cast("int")


def dim_date_extended(spark: SparkSession, start: dt.date = EXTENDED_START,
                      end: dt.date = EXTENDED_END) -> DataFrame:
    """The 30-column calendar: positions, labels, period bounds and weekday counters.

    ``day_of_week_in_quarter`` keeps the extended calendar's meaning: which
    occurrence of its weekday the date is in the quarter, not the day count.
    """
    d = F.col("d")
    range_start = F.lit(start.isoformat()).cast("date")
    day = F.dayofmonth(d)
    quarter = F.quarter(d)
    quarter_names = F.array(*[F.lit(q) for q in QUARTER_NAMES])
    return day_range(spark, start, end).select(
        D.date_key(d).alias("date_id"),
        d.alias("date"),
        day.alias("day_of_month"),
        F.concat(day.cast("string"), D.day_suffix(day)).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).alias("day_of_week_usa"),
        (F.weekday(d) + 1).alias("day_of_week_uk"),
        weekday_occurrence(d, F.trunc(d, "month"), range_start).alias("day_of_week_in_month"),
        weekday_occurrence(d, F.trunc(d, "year"), range_start).alias("day_of_week_in_year"),
        weekday_occurrence(d, F.trunc(d, "quarter"), range_start).alias("day_of_week_in_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        D.week_of_month(d).alias("week_of_month"),
        D.week_of_quarter(d).alias("week_of_quarter"),
        D.week_of_year(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        ((F.month(d) - 1) % 3 + 1).alias("month_of_quarter"),
        quarter.alias("quarter"),
        F.element_at(quarter_names, quarter).alias("quarter_name"),
        F.year(d).alias("year"),
        F.concat(F.lit("CY "), F.year(d).cast("string")).alias("year_name"),
        F.date_format(d, "MMM-yyyy").alias("month_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        F.trunc(d, "quarter").alias("first_day_of_quarter"),
        D.quarter_end(d).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        D.year_end(d).alias("last_day_of_year"),
        F.when(F.weekday(d) < 5, 1).otherwise(0).alias("is_weekday"))


def weekday_counters_by_window(calendar: DataFrame, d: str = "date") -> DataFrame:
    """The weekday counters as running counts, to cross-check the closed form.

    Partitioned by period and weekday, so each window holds at most 53 rows.
    """
    c = F.col(d)
    out = calendar
    for period in ("month", "quarter", "year"):
        w = Window.partitionBy(F.trunc(c, period), F.dayofweek(c)).orderBy(c)
        out = out.withColumn(f"rn_{period}", F.row_number().over(w))
    return out


def calendar_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 30-column calendar over all years in which there are invoices."""
    first, last = read_table(spark, source_dir, "invoice").agg(
        F.year(F.min("invoice_date")), F.year(F.max("invoice_date"))).first()
    if first is None:  # no invoices, no days
        return calendar_of_years(spark, 2000, 2000).limit(0)
    return calendar_of_years(spark, first, last)


def calendar_of_years(spark: SparkSession, first: int, last: int) -> DataFrame:
    days = dim_date_extended(spark, dt.date(first, 1, 1), dt.date(last, 12, 31))
    return days.withColumnsRenamed({"date_id": "date_key", "date": "full_date"})
