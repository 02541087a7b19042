"""Sales by any attributes of the warehouse's dimensions, from one stored aggregate.

Lines are added up once for each invoice and combination of attributes.  Every
list of those attributes is then answered from this table alone, with exact numbers
of invoices and customers: an invoice has one customer, so groups are counted per
invoice, then per customer, and no set of ids is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_location
from ..sources.storage import new_version_id, write_new
from ..sources.tables import SourceTables
from .warehouse import BILLING_FIELDS, build_tables, sales_info_columns

FIGURES = ("lines", "units", "revenue")


def _sums() -> list:
    return [F.sum(f"_{name}").alias(f"_{name}") for name in FIGURES]


def sales_by_invoice(src: SourceTables, attributes: Collection[str]) -> DataFrame:
    """Sales lines added up per invoice and combination of ``attributes``, any columns of the five dimensions.

    An attribute of several dimensions is that of the first in the order sales info, product,
    employee, customer, date.  An unknown one raises a ValueError that names it.
    """
    billing = tuple(c for c in BILLING_FIELDS if c in attributes)
    wh = build_tables(src, billing=billing)
    left, wanted = set(attributes), {}
    for name in ("dim_sales_info", "dim_product_music", "dim_employee", "dim_customer", "dim_date"):
        wanted[name] = [c for c in getattr(wh, name).columns if c in left]
        left -= set(wanted[name])
    if left:
        raise ValueError(f"no dimension has the attribute {', '.join(sorted(left))}")
    info = dict(zip(wh.dim_sales_info.columns, sales_info_columns(billing)))
    lines = wh.keyed_lines.where("date_key IS NOT NULL AND customer_key IS NOT NULL AND employee_key IS NOT NULL").select(
        F.col("track_id").alias("_track"), F.col("invoice_id").alias("_invoice"), F.col("customer_key").alias("_customer"),
        F.col("employee_key").alias("_employee"), F.col("date_key").alias("_date"), "quantity",
        (F.col("unit_price") * F.col("quantity")).alias("_amount"), *[info[c].alias(c) for c in wanted["dim_sales_info"] if c != "quantity"])
    products = wh.dim_product_music.select(F.col("track_id").alias("_track"), *wanted["dim_product_music"])
    keys = ("_invoice", "_customer", "_employee", "_date")
    sales = lines.join(products, "_track").groupBy(*keys, *wanted["dim_sales_info"], *wanted["dim_product_music"]).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("_amount").alias("_revenue"))
    for name, key, to in (("dim_employee", "employee_key", "_employee"), ("dim_customer", "customer_key", "_customer"),
                          ("dim_date", "date_key", "_date")):
        if wanted[name]:
            sales = sales.join(getattr(wh, name).select(F.col(key).alias(to), *wanted[name]), to)
    return sales


def roll_up(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Lines, invoices, customers, units and revenue by some of the attributes that ``sales`` was made with."""
    per_invoice = sales.groupBy(*by, "_customer", "_invoice").agg(*_sums())
    per_customer = per_invoice.groupBy(*by, "_customer").agg(F.count(F.lit(1)).alias("_invoices"), *_sums())
    return per_customer.groupBy(*by).agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"), F.coalesce(F.sum("_invoices"), F.lit(0)).alias("invoices"),
        F.count(F.lit(1)).alias("customers"), F.sum("_units").alias("units"), F.sum("_revenue").cast("decimal(20,2)").alias("revenue"))


def roll_up_lists(src: SourceTables, lists: Sequence[Sequence[str]]) -> list[DataFrame]:
    """One roll-up for each list of attributes; the lines are read, joined and added up once for all."""
    sales = write_new(sales_by_invoice(src, {name for by in lists for name in by}),
                      work_location(src.spark, "sales_by_invoice", new_version_id()))
    return [roll_up(sales, by) for by in lists]


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the countries of employee and customer, genre and year."""
    by = ["employee_country", "customer_country", "genre_name", "year"]
    return roll_up(sales_by_invoice(SourceTables(spark, source_dir), by), by)
