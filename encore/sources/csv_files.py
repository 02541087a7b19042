"""CSV hand-over of tables: write with a header and read back with a fixed schema.

Settings that make the round trip lossless: a header row, ISO dates, NULL
written as the token ``NULL``, RFC 4180 quoting (a quote inside a field is
doubled), no trimming of leading or trailing spaces on write or read, and
multi-line records on read.  Spark's reader skips a UTF-8 byte-order mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_TOKEN = "NULL"

_COMMON = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files in the folder ``path``, which must not exist yet."""
    df.write.mode("errorifexists").options(**_COMMON, quoteAll="false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema; ``NULL`` is missing, records may span lines."""
    return (spark.read.schema(schema).options(**_COMMON, multiLine="true", mode="FAILFAST")
            .csv(path))
