"""Reading source tables.

``SourceTables`` reads each table lazily with its explicit schema from a
folder of ``<name>.parquet`` datasets.  The invoice and line tables may hold
identical repeated rows; :meth:`SourceTables.invoices` and
:meth:`SourceTables.lines` return one row per id.  Because repeated rows are
identical, any row of an id is the row: ``dropDuplicates`` on the id keeps
one, and Spark runs it as a partial (map-side) aggregate before the shuffle.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return posixpath.join(source_dir, f"{name}.parquet")


def stream_path(source_dir: str, name: str) -> str:
    """A pattern that a file stream reads the table by, be it a single file or a folder of them."""
    return posixpath.join(source_dir, f"{name}[.]parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


class SourceTables:
    """Lazy accessor for the source tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def invoices(self, *columns: str) -> DataFrame:
        """One row per invoice_id (repeats are identical copies).

        Repeats are removed with a hash aggregate over the kept columns
        (identical copies stay identical in any projection).  With
        ``columns``, only the id and those columns are read; without, every
        column is kept.
        """
        return self._unique("invoice", "invoice_id", columns)

    def lines(self, *columns: str) -> DataFrame:
        """One row per invoice_line_id (repeats are identical copies); see :meth:`invoices`."""
        return self._unique("invoice_line", "invoice_line_id", columns)

    def lines_by_invoice(self) -> DataFrame:
        """One row per line, already partitioned by invoice: sums per invoice
        and joins with invoices then move no line again."""
        return self["invoice_line"].repartition("invoice_id").distinct()

    def _unique(self, name: str, key: str, columns) -> DataFrame:
        df = self[name]
        if columns:
            df = df.select(key, *[c for c in columns if c != key])
        return df.distinct()

    def as_dict(self, names) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}
