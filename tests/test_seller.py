"""Seller extract, features and labels on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np

from encore.plans import seller


def employee_rows(spark, ids):
    rows = [(i, f"F{i}", f"L{i}", "Sales Support Agent", None, dt.date(1984, 2, 29), dt.date(2020, 1, 1),
             None, None, None, None, None, None, None, None) for i in ids]
    from encore.sources.schemas import SOURCE_SCHEMAS
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["employee"])


def test_sex_lists(spark):
    emp = employee_rows(spark, [1, 2, 3, 4])
    lists = spark.createDataFrame([(1, "M", 1), (2, "M", 1), (2, "F", 2), (3, "F", 2), (3, "F", 2), (9, "M", 1)],
                                  "employee_id long, sex string, list_no int")
    got = dict(seller.assign_sex(emp, lists).collect())
    assert got == {1: "M", 2: "F", 3: "F", 4: "Unknown"}


def test_extract_counts_sums_and_truncates(spark):
    emp = employee_rows(spark, [1, 2])
    shoppers = spark.createDataFrame([(10, 1), (11, 1), (12, None), (13, 77)], "customer_id long, support_rep_id long")
    invoices = spark.createDataFrame([(100, 10, D("1.00")), (101, 10, D("1.00")), (102, 11, D("0.00")),
                                      (103, 12, D("5.00")), (104, 55, D("5.00"))],
                                     "invoice_id long, customer_id long, total decimal(10,2)")
    lists = spark.createDataFrame([], "employee_id long, sex string, list_no int")
    rows = {r["employee_id"]: r for r in seller.revenue_by_employee(emp, shoppers, invoices, lists,
                                                                    dt.date(2025, 2, 28)).collect()}
    assert (rows[1]["total_invoices"], rows[1]["total_revenue"], rows[1]["avg_revenue"]) == (3, D("2.00"), D("0.666666"))
    assert (rows[2]["total_invoices"], rows[2]["total_revenue"], rows[2]["avg_revenue"]) == (0, None, None)
    assert rows[1]["employee_age"] == 41          # born 29 February: a year older on 28 February


def test_tenure_features(spark):
    as_of = dt.date(2025, 1, 21)
    ext = spark.createDataFrame(
        [(1, "Sales Support Agent", 40, as_of - dt.timedelta(days=500), None, 10, D("100.00"), D("10.005000")),
         (2, "Sales Support Agent", 40, as_of, 3, 0, None, None)],
        "employee_id long, employee_role string, employee_age int, employee_hire_date date, reports_to long, "
        "total_invoices long, total_revenue decimal(20,2), avg_revenue decimal(20,6)")
    rows = {r["employee_id"]: r for r in seller.tenure_features_of(ext, as_of).collect()}
    assert rows[1]["annual_revenue"] == 73.0 and rows[1]["tenure"] == 1 and rows[1]["reports_to"] == 0
    assert rows[1]["avg_revenue"] == float(np.round(10.005, 2))    # NumPy rounding of the double
    assert rows[2]["annual_revenue"] is None and rows[2]["total_revenue"] == 0.0 and rows[2]["tenure"] == 0


def codes(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "employee_id long, total_revenue double")
    out = seller.labelled_cohort(df)
    return [r["performance_label_encoded"] for r in out.orderBy("employee_id").collect()]


def test_tertile_labels(spark):
    assert codes(spark, [1, 2, 3, 4, 5, 6, 7]) == [0, 0, 0, 1, 1, 2, 2]
    assert codes(spark, [0, 0, 0, 0, 0, 9]) == [0, 0, 0, 0, 0, 2]
    assert codes(spark, [5, 5, 5]) == [0, 0, 0]


def test_standardize_population_deviation_and_constants(spark):
    df = spark.createDataFrame([(1.0, 7.0, None), (2.0, 7.0, 1.0), (3.0, 7.0, 3.0)], "a double, b double, c double")
    out = seller.standardize(df, ["a", "b", "c"]).collect()
    s = (2 / 3) ** 0.5
    assert [round(r["z_a"], 12) for r in out] == [round(-1 / s, 12), 0.0, round(1 / s, 12)]
    assert [r["z_b"] for r in out] == [0.0, 0.0, 0.0]
    assert [r["z_c"] for r in out] == [None, -1.0, 1.0]


def test_cohort_filter_is_exact(spark):
    feats = spark.createDataFrame(
        [(i, role, 30, 1, 0, 1, 1.0, 1.0, 1.0) for i, role in
         ((1, "Sales Support Agent"), (3, "Sales Support Agent"), (6, "sales support agent"),
          (7, "Sales  Support Agent"), (8, "Sales Support Agent"))],
        "employee_id long, employee_role string, employee_age int, tenure int, reports_to long, "
        "total_invoices long, total_revenue double, avg_revenue double, annual_revenue double")
    assert sorted(r[0] for r in seller.cohort_of(feats).select("employee_id").collect()) == [1, 8]
    assert seller.cohort_of(feats).columns == list(seller.COHORT_COLUMNS)
