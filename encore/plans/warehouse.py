"""The sales warehouse: staging, invoice repair, dimensions and the fact.

Flow: copy the eleven source tables into staging, recompute invoice totals
from their lines, then build the calendar, the employee, customer, sales-info
and product dimensions (each with dense surrogate keys in natural-id order)
and the line-grain sales fact.  Integrity checks run on the new tables and
the build is published only when they find nothing.

Line-grain data is shuffled twice: by invoice, where repeated lines go, totals
are summed and lines meet their invoice (carrying every invoice-level key
already resolved at invoice grain), and by ranges of line ids, which numbers
them.  The result is written once; the sales-info dimension, the fact and the
drop counts are projections of it that read only their own columns.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..functions.text import fill_missing
from ..operators.joins import join_checked
from ..operators.ordering import dense_keys, store_numbered
from ..session import cut_lineage, work_location
from ..sources import storage
from ..sources.schemas import SOURCE_SCHEMAS, STAGED_TABLES
from ..sources.tables import SourceTables, read_table, table_path
from .calendar import calendar_size, dim_date

EMPLOYEE_CONTACT = ("address", "city", "state", "country", "postal_code", "phone", "fax", "email")
CUSTOMER_FILLED = ("company",) + EMPLOYEE_CONTACT
BILLING_FIELDS = ("billing_address", "billing_state", "billing_city", "billing_country",
                  "billing_postal_code")
WAREHOUSE_TABLES = ("dim_employee", "dim_customer", "dim_sales_info", "dim_date",
                    "dim_product_music", "fact_sales")


# ---------------------------------------------------------------- staging

def stage_tables(spark: SparkSession, source_dir: str, staging_dir: str,
                 tables=STAGED_TABLES) -> DataFrame:
    """Copy every row and column of each table into ``staging_dir``, replacing
    earlier copies; return ``(table_name, row_count)`` of the staged tables."""
    rows = []
    for name in tables:
        staged = storage.write_version(read_table(spark, source_dir, name),
                                       posixpath.join(staging_dir, name))
        rows.append((name, staged.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def stage_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the eleven source tables unchanged into staging and report their row counts."""
    root = storage.warehouse_root(spark, source_dir)
    return stage_tables(spark, source_dir, posixpath.join(root, "staging"))


# ---------------------------------------------------------------- repair

def line_totals(lines: DataFrame) -> DataFrame:
    """(invoice_id, line_total, line_count) over distinct lines; line_total is
    NULL when every price of the invoice is NULL."""
    return lines.groupBy("invoice_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("line_total"),
        F.count("invoice_line_id").alias("line_count"))


def repair_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices with ``total`` recomputed from their lines; without lines the
    stored total stays.  A match flag (not ``coalesce``) decides, so an
    invoice whose lines all lack a price gets a NULL total."""
    sums = line_totals(lines).select("invoice_id", "line_total", F.lit(True).alias("_has_lines"))
    cols = [c for c in invoices.columns if c != "total"]
    return (invoices.join(sums, "invoice_id", "left")
            .select(*cols, F.when(F.col("_has_lines"), F.col("line_total").cast("decimal(10,2)"))
                    .otherwise(F.col("total")).alias("total")))


def repair_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute each invoice's total from its lines and write the staged copy."""
    src = SourceTables(spark, source_dir)
    root = storage.warehouse_root(spark, source_dir)
    repaired = repair_totals(src.invoices(), src.lines())
    return storage.write_version(repaired, posixpath.join(root, "staging", "invoice_repaired"))


# ---------------------------------------------------------------- dimensions

def dim_employee(employee: DataFrame, number=dense_keys) -> DataFrame:
    """Employee dimension: keys 1..n by id, N/A for missing contact fields,
    the manager id as text ('0' when missing).  ``number`` may give other keys."""
    keyed = number(employee, "employee_id", "employee_key")
    return keyed.select(
        "employee_key", "employee_id",
        F.col("last_name").alias("employee_last_name"),
        F.col("first_name").alias("employee_first_name"),
        F.col("title").alias("employee_title"),
        F.coalesce(F.col("reports_to").cast("string"), F.lit("0")).alias("employee_reports_to"),
        *[fill_missing(F.col(c)).alias(f"employee_{c}") for c in EMPLOYEE_CONTACT],
        F.col("birth_date").alias("employee_birth_date"),
        F.col("hire_date").alias("employee_hire_date"))


def dim_customer(shopper: DataFrame, number=dense_keys) -> DataFrame:
    """Customer dimension: keys 1..n by id, N/A for missing company and contact fields."""
    keyed = number(shopper, "customer_id", "customer_key")
    return keyed.select(
        "customer_key", "customer_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        *[fill_missing(F.col(c)).alias(f"customer_{c}") for c in CUSTOMER_FILLED],
        F.col("support_rep_id").alias("customer_support_rep_id"))


def dim_product(track: DataFrame, album: DataFrame, artist: DataFrame,
                media_type: DataFrame, genre: DataFrame, number=dense_keys) -> DataFrame:
    """Product dimension: the catalogue flattened by inner joins, keys 1..n by track id.

    The planner broadcasts the tables whose size allows it.
    """
    flat = (track.join(album.select("album_id", F.col("title").alias("album_title"), "artist_id"),
                       "album_id", "inner")
            .join(artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "inner")
            .join(media_type.select("media_type_id", F.col("name").alias("media_type_name")),
                  "media_type_id", "inner")
            .join(genre.select("genre_id", F.col("name").alias("genre_name")),
                  "genre_id", "inner"))
    keyed = number(flat, "track_id", "track_key")
    return keyed.select(
        "track_key", "track_id",
        F.col("name").alias("track_name"),
        fill_missing(F.col("composer")).alias("track_composer"),
        F.col("milliseconds").alias("track_milliseconds"),
        F.col("bytes").alias("track_bytes"),
        F.col("unit_price").cast("double").alias("track_unit_price"),
        "album_id", "album_title", "artist_id", "artist_name",
        "media_type_id", "media_type_name", "genre_id", "genre_name")


def invoice_keys(invoices: DataFrame, customers: DataFrame, employees: DataFrame,
                 calendar_rows: int | None = None, calendar: DataFrame | None = None) -> DataFrame:
    """Invoice-grain lookup of every key the fact needs (NULL where a join misses).

    Customer and employee keys are resolved at customer grain, then joined to
    invoices at invoice grain, so the line-grain data meets them only once.
    """
    spark = invoices.sparkSession
    if calendar is None:
        calendar = dim_date(spark)
        calendar_rows = calendar_size()
    rep_keys = employees.select(F.col("employee_id").alias("customer_support_rep_id"), "employee_key")
    cust = (customers.select("customer_id", "customer_key", "customer_support_rep_id")
            .join(rep_keys, "customer_support_rep_id", "left")
            .select("customer_id", "customer_key", "employee_key"))
    days = calendar.select(F.col("date_key").alias("_cal_key"))
    with_date = invoices.withColumn("_day_key", date_key(F.to_date("invoice_date")))
    dated = join_checked(with_date, days, with_date._day_key == days._cal_key, "left",
                         known_rows=calendar_rows)
    return (dated.join(cust, "customer_id", "left")
            .select(*invoices.columns, F.col("_cal_key").alias("date_key"), "customer_key",
                    "employee_key"))


def lines_with_invoice_keys(lines: DataFrame, inv_keys: DataFrame) -> DataFrame:
    """Every distinct line with its invoice's fields and keys (NULL when the
    invoice is missing, flagged by ``_has_invoice``)."""
    return lines.join(inv_keys.withColumn("_has_invoice", F.lit(True)), "invoice_id", "left")


def numbered_lines(src: SourceTables, lines_keys: DataFrame) -> DataFrame:
    """The lines, written once; those with an invoice have ``invoice_line_key`` 1..n by line id."""
    return store_numbered(lines_keys, "invoice_line_id", "invoice_line_key", "_has_invoice",
                          src["invoice_line"].count(),
                          work_location(src.spark, "keyed_lines", storage.new_version_id()))


# Reasons a line misses the fact, in the order they are tested.
DROP_REASONS = ("no_invoice", "date_outside_calendar", "no_customer", "no_employee",
                "no_product", "kept")


def drop_reasons(lines_keys: DataFrame, products: DataFrame) -> DataFrame:
    """(reason, lines): the first failing join of each distinct line, or 'kept'.

    Counted on the line table that already carries invoice-level keys, with
    the product lookup checked for size before it is broadcast; all six
    reasons are reported, zero when none applies.
    """
    spark = lines_keys.sparkSession
    tracks = products.select("track_id", F.lit(True).alias("_prod"))
    joined = join_checked(lines_keys.select("track_id", "_has_invoice", "date_key", "customer_key",
                                            "employee_key"), tracks, "track_id", "left")
    reason = (F.when(F.col("_has_invoice").isNull(), "no_invoice")
              .when(F.col("date_key").isNull(), "date_outside_calendar")
              .when(F.col("customer_key").isNull(), "no_customer")
              .when(F.col("employee_key").isNull(), "no_employee")
              .when(F.col("_prod").isNull(), "no_product")
              .otherwise("kept"))
    counts = joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("_n"))
    all_reasons = spark.createDataFrame([(r, i) for i, r in enumerate(DROP_REASONS)],
                                        "reason string, _order int")
    return (F.broadcast(all_reasons).join(counts, "reason", "left")
            .select("reason", F.coalesce("_n", F.lit(0)).cast("bigint").alias("lines"), "_order")
            .orderBy("_order").drop("_order"))


def sales_info_columns(billing=BILLING_FIELDS) -> list[Column]:
    return [F.col("invoice_line_key"), F.col("invoice_line_id"), F.col("invoice_id"),
            *[fill_missing(F.col(c)).alias(c) for c in billing]]


def dim_sales_info_of(keyed: DataFrame, billing=BILLING_FIELDS) -> DataFrame:
    return keyed.select(*sales_info_columns(billing))


def fact_sales_of(keyed: DataFrame, track_keys: DataFrame) -> DataFrame:
    """The line-grain fact from keyed lines and the products' ``track_id, track_key``.

    Lines lacking a calendar day, customer or employee are dropped first;
    the product key lookup (a bounded catalogue) is broadcast after a size
    check, so the hit track on a tenth of all lines causes no skewed shuffle.
    """
    matched = keyed.where(F.col("date_key").isNotNull() & F.col("customer_key").isNotNull()
                          & F.col("employee_key").isNotNull())
    withp = join_checked(matched, track_keys, "track_id", "inner")
    amount = F.col("unit_price") * F.col("quantity")
    return withp.select(
        "invoice_line_key", "invoice_id", "track_key", "employee_key", "customer_key",
        F.col("date_key").cast("int"),
        F.to_date("invoice_date").alias("invoice_date"),
        F.col("quantity").try_cast("smallint").alias("quantity"),
        F.col("unit_price").cast("double").alias("price"),
        F.col("total").cast("double").alias("total"),
        amount.cast("double").alias("extended_price_amount"),
        F.lit(0.0).alias("discount_amount"))


@dataclass
class Warehouse:
    """The six warehouse tables as DataFrames (lazy unless written)."""
    dim_employee: DataFrame
    dim_customer: DataFrame
    dim_sales_info: DataFrame
    dim_date: DataFrame
    dim_product_music: DataFrame
    fact_sales: DataFrame
    keyed_lines: DataFrame
    dropped_lines: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def build_tables(src: SourceTables, invoices: DataFrame | None = None, billing=BILLING_FIELDS) -> Warehouse:
    """Build all six warehouse tables from the sources, and the drop counts.

    ``invoices`` are the (repaired) invoices to load; by default they are
    repaired here.  ``billing`` names the billing fields that the sales-info
    dimension gets; loads that only need its keys leave them out, so that no
    text goes along with the lines.
    """
    spark = src.spark
    lines = src.lines_by_invoice()
    fields = ["customer_id", "invoice_date", "total", *billing]
    if invoices is None:
        invoices = repair_totals(src.invoices(*fields), lines)
    employees = dim_employee(src["employee"])
    customers = dim_customer(src["shopper"])
    products = dim_product(src["track"], src["album"], src["artist"], src["media_type"], src["genre"])
    calendar = dim_date(spark)
    inv_keys = invoice_keys(invoices.select("invoice_id", *fields), customers, employees, calendar_size(), calendar)
    numbered = numbered_lines(src, lines_with_invoice_keys(lines, inv_keys))
    keyed = numbered.where("_has_invoice").drop("_has_invoice")
    track_keys = cut_lineage(products.select("track_id", "track_key"))
    return Warehouse(employees, customers, dim_sales_info_of(keyed, billing), calendar, products,
                     fact_sales_of(keyed, track_keys), keyed, drop_reasons(numbered, track_keys))


def load_employee_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the employee dimension."""
    root = storage.warehouse_root(spark, source_dir)
    dim = dim_employee(SourceTables(spark, source_dir)["employee"])
    return storage.write_version(dim, posixpath.join(root, "current", "dim_employee"))


def load_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the customer dimension."""
    root = storage.warehouse_root(spark, source_dir)
    dim = dim_customer(SourceTables(spark, source_dir)["shopper"])
    return storage.write_version(dim, posixpath.join(root, "current", "dim_customer"))


def load_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the flattened product dimension."""
    src = SourceTables(spark, source_dir)
    root = storage.warehouse_root(spark, source_dir)
    dim = dim_product(src["track"], src["album"], src["artist"], src["media_type"], src["genre"])
    return storage.write_version(dim, posixpath.join(root, "current", "dim_product_music"))


def load_sales_info_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the line-grain sales-info dimension."""
    src = SourceTables(spark, source_dir)
    root = storage.warehouse_root(spark, source_dir)
    joined = lines_with_invoice_keys(src.lines("invoice_id"), src.invoices(*BILLING_FIELDS)).where("_has_invoice")
    return storage.write_version(dim_sales_info_of(numbered_lines(src, joined)),
                                 posixpath.join(root, "current", "dim_sales_info"))


def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact as a DataFrame (not written), with repaired invoice totals."""
    return build_tables(SourceTables(spark, source_dir), billing=()).fact_sales


def load_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact, write it partitioned by invoice year, and write beside it
    how many lines each unmatched join dropped."""
    src = SourceTables(spark, source_dir)
    root = storage.warehouse_root(spark, source_dir)
    wh = build_tables(src, billing=())
    fact = wh.fact_sales.withColumn("invoice_year", F.year("invoice_date"))
    written = storage.write_version(fact, posixpath.join(root, "current", "fact_sales"),
                                    partition_by=["invoice_year"])
    storage.write_version(wh.dropped_lines, posixpath.join(root, "current", "fact_sales_dropped_lines"))
    return written.drop("invoice_year")


# ---------------------------------------------------------------- whole job

def build_id(spark: SparkSession, source_dir: str) -> str:
    """Identity of the sources a build reads: the folder and its files with their sizes and times of change.

    Each run writes a new build folder named by this identity and a fresh
    version id, so the folder tells which sources a build came from and a
    stopped run's partial folder is never reused or published.
    """
    files = storage.source_files(spark, [table_path(source_dir, name) for name in STAGED_TABLES])
    return storage.fingerprint(source_dir, storage.files_identity(files))


def staged_sources(spark: SparkSession, source_dir: str, root: str) -> tuple[SourceTables, DataFrame]:
    """Stage the source tables below ``root``; returns them and the invoices with repaired totals."""
    staging_dir = posixpath.join(root, "staging")
    stage_tables(spark, source_dir, staging_dir)
    staged = _StagedTables(spark, staging_dir)
    return staged, storage.write_version(repair_totals(staged.invoices(), staged.lines()),
                                         posixpath.join(staging_dir, "invoice_repaired"))


def write_tables(tables: dict[str, DataFrame], build: str) -> dict[str, DataFrame]:
    """Write the six warehouse tables to the folder of a new build, the fact by year, and read them back."""
    for name, df in tables.items():
        by_year = name == "fact_sales"
        storage.write_new(df.withColumn("invoice_year", F.year("invoice_date")) if by_year else df,
                          posixpath.join(build, name), partition_by=["invoice_year"] if by_year else None)
    return read_build(next(iter(tables.values())).sparkSession, build)


def read_build(spark: SparkSession, build: str) -> dict[str, DataFrame]:
    """The six tables of one build."""
    return {name: spark.read.parquet(posixpath.join(build, name)).drop("invoice_year") for name in WAREHOUSE_TABLES}


def integrity_report(stored: Warehouse, staged: SourceTables) -> DataFrame:
    """Violations of the warehouse's column, key and reference rules: ``check, table_name, column_name, violations``."""
    from .quality import column_constraints, foreign_keys, primary_keys

    found = [("column_constraints", column_constraints(stored)),
             ("primary_keys", primary_keys(stored, staged).where(F.col("table_name").isin(list(WAREHOUSE_TABLES)))),
             ("foreign_keys", foreign_keys(stored, staged, include_sources=False))]
    parts = [df.select(F.lit(check).alias("check"), "table_name", "column_name", "violations") for check, df in found]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage, repair, build, check and (when clean) publish the warehouse.

    Steps (a rerun writes new versions; nothing is overwritten):
    1. stage the eleven source tables;
    2. repair invoice totals in staging;
    3. write calendar, five dimensions and the fact (partitioned by year)
       into the build's own folder;
    4. write how many lines each unmatched join dropped, run the column, key
       and reference checks and write their report;
    5. append the build to the publication log only if no check fails, so a
       failed build never replaces the warehouse readers see.
    Returns ``(table_name, row_count, published)`` per warehouse table.
    """
    _, written, published = write_build(spark, source_dir, root or storage.warehouse_root(spark, source_dir))
    counts = [(name, df.count(), published) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint, published boolean")


def write_build(spark: SparkSession, source_dir: str, root: str) -> tuple[str, dict[str, DataFrame], bool]:
    """The steps of :func:`build_warehouse`: the build's folder, its tables and whether it was published."""
    # named first: sources that change while they are staged then count as newer than the build
    build = posixpath.join(root, "builds", f"{build_id(spark, source_dir)}-{storage.new_version_id()}")
    staged, repaired = staged_sources(spark, source_dir, root)
    wh = build_tables(staged, invoices=repaired)
    written = write_tables(wh.tables(), build)
    storage.write_new(wh.dropped_lines, posixpath.join(build, "_dropped_lines"))
    stored = Warehouse(keyed_lines=wh.keyed_lines, dropped_lines=wh.dropped_lines, **written)
    report = storage.write_new(integrity_report(stored, staged), posixpath.join(build, "_integrity_report"))
    published = report.where(F.col("violations") > 0).isEmpty()
    if published:
        storage.publish(spark, root, build)
    return build, written, published


class _StagedTables(SourceTables):
    """Source accessor over the staging folder (newest version of each staged table)."""

    def __getitem__(self, name: str) -> DataFrame:
        return storage.read_latest(self.spark, posixpath.join(self.source_dir, name),
                                   SOURCE_SCHEMAS[name])


def build_sales_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole warehouse job: stage, repair, calendar, dimensions, fact, checks, publish."""
    return build_warehouse(spark, source_dir)
