"""Seller performance: revenue per employee and the features built on it.

The extract answers "how much did each employee sell?": an employee is
credited with the invoices of the shoppers they support.  Invoices are
aggregated per shopper before any join, and shopper totals per support rep
before the join to the employee table, so every join sees at most one row
per key and a rep who serves a third of all shoppers costs nothing extra.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import age_years, as_date_literal
from ..functions.numeric import round_half_even, truncated_mean
from ..operators.hierarchy import ancestor_pairs, management_chain
from ..operators.ordering import order_statistics, row_count
from ..session import cut_lineage
from ..sources.tables import SourceTables

# Reference date for ages and tenure (the day the extract was taken).
DEFAULT_AS_OF = dt.date(2025, 1, 21)
# The role that makes up the modelling cohort, and ids left out by hand as outliers.
COHORT_ROLE = "Sales Support Agent"
COHORT_EXCLUDED_IDS = (3, 4, 5)
# Performance classes in code order 0, 1, 2.
PERFORMANCE_LABELS = ("Low Performer", "Average Performer", "High Performer")
# The three model inputs, in order.
MODEL_INPUTS = ("total_invoices", "avg_revenue", "annual_revenue")
COHORT_COLUMNS = ("employee_id", "employee_age", "tenure", "total_invoices",
                  "total_revenue", "avg_revenue", "annual_revenue")


def assign_sex(employee: DataFrame, sex_list: DataFrame, default: str = "Unknown") -> DataFrame:
    """``(employee_id, sex)`` for every employee from the hand-kept id lists.

    The list applied last (highest ``list_no``) wins; repeated list rows
    change nothing and ids that are no employee are ignored.  Unlisted
    employees get ``default``.
    """
    latest = (sex_list.groupBy("employee_id")
              .agg(F.max(F.struct("list_no", "sex")).alias("_s"))
              .select("employee_id", F.col("_s.sex").alias("_sex")))
    return (employee.select("employee_id").join(latest, "employee_id", "left")
            .select("employee_id", F.coalesce("_sex", F.lit(default)).alias("sex")))


def assign_employee_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee's sex from the two id lists, 'Unknown' when listed nowhere."""
    src = SourceTables(spark, source_dir)
    return assign_sex(src["employee"], src["sex_list"])


def invoices_per_customer(invoices: DataFrame) -> DataFrame:
    """(customer_id, n_invoices, revenue) over one row per invoice."""
    return invoices.groupBy("customer_id").agg(
        F.count("invoice_id").alias("n_invoices"), F.sum("total").alias("revenue"))


def revenue_by_employee(employee: DataFrame, shopper: DataFrame, invoices: DataFrame,
                        sex_list: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The employee revenue extract, unsorted (one row per employee)."""
    per_rep = (invoices_per_customer(invoices)
               .join(shopper.select("customer_id", "support_rep_id"), "customer_id", "inner")
               .groupBy("support_rep_id")
               .agg(F.sum("n_invoices").alias("_n"), F.sum("revenue").alias("_rev")))
    # each employee gets a sex first; then the revenue of the shoppers they serve
    with_sex = employee.join(assign_sex(employee, sex_list), "employee_id", "left")
    as_of_col = as_date_literal(as_of)
    joined = with_sex.join(per_rep, with_sex.employee_id == per_rep.support_rep_id, "left")
    total = F.col("_rev").cast("decimal(20,2)")
    count = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("employee_id"),
        F.col("first_name").alias("employee_first_name"),
        F.col("last_name").alias("employee_last_name"),
        F.col("sex"),
        F.col("hire_date").alias("employee_hire_date"),
        F.col("birth_date").alias("employee_birth_date"),
        age_years(F.col("birth_date"), as_of_col).alias("employee_age"),
        F.col("reports_to"),
        F.col("title").alias("employee_role"),
        count.alias("total_invoices"),
        total.alias("total_revenue"),
        truncated_mean(total, count, 6).alias("avg_revenue"))


def sort_by_revenue(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("employee_id").asc())


def employee_revenue_extract(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per employee: age, sex, role, invoice count and revenue of the shoppers they serve.

    Includes employees without shoppers or sales (0 invoices, NULL revenue);
    the mean is truncated to 6 decimals; rows are sorted by revenue
    descending with NULLs last, then by id.
    """
    src = SourceTables(spark, source_dir)
    return sort_by_revenue(revenue_by_employee(
        src["employee"], src["shopper"], src.invoices("customer_id", "total"), src["sex_list"], as_of))


EXTRACT_SCHEMA = (
    "employee_id bigint, employee_first_name string, employee_last_name string, sex string, "
    "employee_hire_date date, employee_birth_date date, employee_age int, reports_to bigint, "
    "employee_role string, total_invoices bigint, total_revenue decimal(20,2), "
    "avg_revenue decimal(20,6)")


def export_extract(spark: SparkSession, source_dir: str, path: str, as_of=DEFAULT_AS_OF) -> None:
    """Write the employee extract as CSV files at ``path``."""
    from ..sources.csv_files import export_csv
    export_csv(employee_revenue_extract(spark, source_dir, as_of), path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported employee extract with its fixed schema."""
    from ..sources.csv_files import read_csv
    return read_csv(spark, path, EXTRACT_SCHEMA)


def extract_csv_location(spark: SparkSession, source_dir: str) -> str:
    """A fresh folder for one hand-over of the extract."""
    import posixpath
    from ..sources.storage import new_version_id, warehouse_root
    return posixpath.join(warehouse_root(spark, source_dir), "exports", "employee_extract_csv",
                          new_version_id())


def export_employee_extract_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hand the extract over as CSV files and read them back with the fixed schema."""
    path = extract_csv_location(spark, source_dir)
    export_extract(spark, source_dir, path)
    return read_extract(spark, path)


def extract_from_sources(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return revenue_by_employee(src["employee"], src["shopper"], src.invoices("customer_id", "total"),
                               src["sex_list"], as_of)


def top_sellers(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` employees with the highest total revenue, ranked 1..n.

    ``orderBy().limit()`` runs as a per-partition top-n and a merge, so only
    n rows per partition travel.
    """
    top = sort_by_revenue(extract_from_sources(spark, source_dir)).limit(n)
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("employee_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "employee_id",
                      "total_revenue", "total_invoices")


def tenure_features_of(extract: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenure, rounded mean revenue and annual revenue from the extract.

    In order, in double precision: tenure t = whole days since hire / 365;
    mean revenue rounded to 2 places (halves to even); missing revenue,
    mean and manager become 0; annual revenue = total / t rounded to 2
    places (NULL when t = 0); tenure rounded to a whole number.
    """
    t = F.datediff(as_date_literal(as_of), F.col("employee_hire_date")).cast("double") / F.lit(365.0)
    total = F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0))
    avg = F.coalesce(round_half_even(F.col("avg_revenue").cast("double"), 2), F.lit(0.0))
    return extract.select(
        "employee_id", "employee_role", "employee_age",
        round_half_even(t).cast("int").alias("tenure"),
        F.coalesce(F.col("reports_to"), F.lit(0)).cast("bigint").alias("reports_to"),
        "total_invoices",
        total.alias("total_revenue"),
        avg.alias("avg_revenue"),
        F.when(t != 0, round_half_even(total / t, 2)).alias("annual_revenue"))


def tenure_features(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenure and revenue features per employee, missing sales filled with zero."""
    return tenure_features_of(extract_from_sources(spark, source_dir, as_of), as_of)


def cohort_of(features: DataFrame, role: str = COHORT_ROLE,
              excluded_ids=COHORT_EXCLUDED_IDS) -> DataFrame:
    """Sales support agents (exact title) minus the hand-picked outliers, seven columns."""
    return (features.where((F.col("employee_role") == role)
                           & ~F.col("employee_id").isin(list(excluded_ids)))
            .select(*COHORT_COLUMNS))


def seller_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling cohort: agents only, outliers removed, seven numeric columns."""
    return cohort_of(tenure_features(spark, source_dir))


def tertile_floors(values: DataFrame, col: str) -> tuple[int, list]:
    """Lower order statistics of the two tertile edges of ``col``.

    The interpolated edge k lies between v(lo) and v(lo + 1) with
    lo = (n - 1) * k div 3, and a value is above the edge exactly when it is
    above v(lo), so class codes need only these two exact order statistics.
    """
    n = row_count(values, col)
    if n == 0:
        return 0, []
    positions = [(n - 1) * k // 3 for k in (1, 2)]
    stats = order_statistics(values, col, positions)
    return n, [stats[p] for p in positions]


def label_by_edges(df: DataFrame, col: str, edges: list) -> DataFrame:
    """Code = number of edges strictly below the value; label from the code."""
    code = F.lit(0)
    for e in edges:
        code = code + F.when(F.col(col) > F.lit(float(e)), 1).otherwise(0)
    labels = F.create_map(*[x for i, lab in enumerate(PERFORMANCE_LABELS)
                            for x in (F.lit(i), F.lit(lab))])
    return df.withColumn("performance_label_encoded", code.cast("int")).withColumn(
        "performance_label", labels[F.col("performance_label_encoded")])


def labelled_cohort(cohort: DataFrame) -> DataFrame:
    """The cohort with exact tertile classes of total revenue.

    The cohort is checkpointed first: the edges need several passes over it.
    """
    cohort = cut_lineage(cohort)
    _, edges = tertile_floors(cohort, "total_revenue")
    return label_by_edges(cohort, "total_revenue", edges)


def performance_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low, Average and High performers at the tertiles of total revenue."""
    return labelled_cohort(seller_cohort(spark, source_dir)).select(
        "employee_id", "total_revenue", "performance_label", "performance_label_encoded")


def standardize(df: DataFrame, cols, prefix: str = "z_") -> DataFrame:
    """Z-scores with the population deviation; a constant column becomes 0.

    Means and deviations are one aggregate row collected to the driver and
    applied as literals.  NULL inputs stay NULL and are left out of both.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = df.agg(*aggs).first()
    out = df
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None:
            z = F.lit(None).cast("double")
        elif not sd:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))
        out = out.withColumn(f"{prefix}{c}", z)
    return out


def standardized_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled cohort with z-scored model inputs (all cohort columns kept)."""
    return standardize(labelled_cohort(seller_cohort(spark, source_dir)), MODEL_INPUTS)


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scores of invoice count, mean revenue and annual revenue, with the class code."""
    return standardized_cohort(spark, source_dir).select(
        "employee_id", "z_total_invoices", "z_avg_revenue", "z_annual_revenue",
        F.col("performance_label_encoded").alias("label"))


def customers_per_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many shoppers each employee serves, how many bought, and their invoices."""
    src = SourceTables(spark, source_dir)
    per_customer = src.invoices("customer_id").groupBy("customer_id").agg(F.count("invoice_id").alias("_inv"))
    per_rep = (src["shopper"].select("customer_id", "support_rep_id")
               .join(per_customer, "customer_id", "left")
               .groupBy("support_rep_id")
               .agg(F.count("customer_id").alias("_shoppers"),
                    F.count("_inv").alias("_buying"),
                    F.sum("_inv").alias("_invoices")))
    employee = src["employee"].select("employee_id")
    return (employee.join(per_rep, employee.employee_id == per_rep.support_rep_id, "left")
            .select("employee_id",
                    F.coalesce("_shoppers", F.lit(0)).cast("bigint").alias("shoppers"),
                    F.coalesce("_buying", F.lit(0)).cast("bigint").alias("buying_shoppers"),
                    F.coalesce("_invoices", F.lit(0)).cast("bigint").alias("invoices")))


def employee_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revenue credited to each support employee per invoice year.

    Lines are summed per invoice, invoices per (shopper, year), and only
    then joined to shoppers and employees: each join sees pre-aggregated
    rows, and a hot shopper or track costs one row per year.
    """
    src = SourceTables(spark, source_dir)
    per_invoice = src.lines("invoice_id", "unit_price", "quantity").groupBy("invoice_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("_rev"))
    per_customer_year = (src.invoices("customer_id", "invoice_date").select("invoice_id", "customer_id",
                                               F.year("invoice_date").alias("year"))
                         .join(per_invoice, "invoice_id", "inner")
                         .groupBy("customer_id", "year")
                         .agg(F.count("invoice_id").alias("_inv"), F.sum("_units").alias("_units"),
                              F.sum("_rev").alias("_rev")))
    reps = src["shopper"].select("customer_id", F.col("support_rep_id").alias("employee_id"))
    employees = src["employee"].select("employee_id")
    return (per_customer_year.join(reps, "customer_id", "inner")
            .join(employees, "employee_id", "left_semi")
            .groupBy("employee_id", "year")
            .agg(F.sum("_inv").cast("bigint").alias("invoices"),
                 F.sum("_units").cast("bigint").alias("units"),
                 F.sum("_rev").cast("decimal(20,2)").alias("revenue"))
            .select("employee_id", F.col("year").cast("int"), "invoices", "units", "revenue"))


def employee_management_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top of each employee's reporting chain and its distance; NULL inside cycles."""
    return management_chain(SourceTables(spark, source_dir)["employee"])


def manager_team_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each employee's whole team (self plus all direct and indirect reports)."""
    src = SourceTables(spark, source_dir)
    employee = src["employee"]
    revenue = revenue_by_employee(employee, src["shopper"], src.invoices("customer_id", "total"),
                                  src["sex_list"]).select(
        F.col("employee_id").alias("member"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")).alias("_rev"))
    teams = (ancestor_pairs(employee).join(revenue, "member", "inner")
             .groupBy("leader").agg(F.count("member").alias("team_size"),
                                  F.sum("_rev").alias("team_revenue")))
    direct = (employee.where(F.col("reports_to") != F.col("employee_id"))
              .groupBy("reports_to").agg(F.count("employee_id").alias("direct_reports")))
    return (employee.select("employee_id")
            .join(teams, employee.employee_id == teams.leader, "left")
            .join(direct, employee.employee_id == direct.reports_to, "left")
            .select("employee_id",
                    F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
                    F.col("team_size").cast("bigint"),
                    F.col("team_revenue").cast("decimal(20,2)")))
