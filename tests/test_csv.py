"""CSV hand-over round trips (names made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from encore.plans.seller import EXTRACT_SCHEMA, read_extract
from encore.sources.csv_files import export_csv, read_csv

from .helpers import normalize


def test_round_trip_keeps_everything(spark, scratch):
    rows = [(1, "  José ", "O'Brien, Jr.", "M", dt.date(2020, 1, 1), dt.date(1984, 2, 29), 40, None,
             "Sales Support Agent", 3, D("2.00"), D("0.666666")),
            (2, 'Quote "Q"', "Line\nBreak", "Unknown", dt.date(2021, 5, 6), dt.date(1990, 1, 1), 35, 1,
             "", 0, None, None),
            (3, "Ünïcödé", "NULLish", "F", dt.date(2019, 1, 1), dt.date(1970, 12, 31), 54, 2,
             "Sales Manager", 1, D("-1.00"), D("0.000001"))]
    df = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    path = os.path.join(scratch, "extract")
    export_csv(df, path)
    back = read_extract(spark, path)
    assert back.schema == df.schema
    assert normalize(back.collect()) == normalize(rows)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert "NULL" in text and "2020-01-01" in text and "0.000001" in text


def test_reads_a_file_with_a_byte_order_mark(spark, scratch):
    path = os.path.join(scratch, "bom")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8-sig") as f:
        f.write("employee_id,name,total\n1,Zoë,NULL\n2,,3.50\n")
    got = read_csv(spark, path, "employee_id bigint, name string, total decimal(10,2)").collect()
    assert [tuple(r) for r in sorted(got)] == [(1, "Zoë", None), (2, None, D("3.50"))]
