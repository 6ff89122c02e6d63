"""CSV export files: written as a file set by the executors, read back typed.

Quotes are escaped by doubling, spaces are kept, NULL is an unquoted empty
field and the empty string a quoted one, so values round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Writing: NULL becomes an unquoted empty field, "" a quoted one ("").
_WRITE_OPTIONS = {"nullValue": "", "emptyValue": '""'}
# Reading: the parser hands back an unquoted empty field as the null marker
# below and a quoted one as "", so the two stay apart.
_READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": ""}


def write_export(df: DataFrame, path: str) -> None:
    """Replace the export at ``path`` with a header-first CSV file set."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, **_WRITE_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read an export back with its declared schema."""
    opts = {**_CSV_OPTIONS, **_READ_OPTIONS}
    return spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", **opts).csv(path)
