"""Lossless CSV reading and writing.

The dialect is RFC 4180 with a header: a null is an empty field and an empty string is ``""``.
Files use no null marker, so the string NULL and backslash sequences are preserved as is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DIALECT = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable, so limit each file to what one task can process.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files to a new directory."""
    rows.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with ``schema``, failing the job on a mismatched header or malformed record."""
    # Spark replaces an unquoted empty field with ``nullValue``, then parses that string as null.
    # The default, an empty string, would also turn quoted empty fields into nulls.
    null_sentinel = uuid.uuid4().hex
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false", "multiLine": "true"}
    reader = spark.read.schema(schema).options(
        **DIALECT, **strict_options, nullValue=null_sentinel
    )
    return reader.csv(path)
