"""Raw inputs of the bank's feature and audience jobs, read from one folder.

Each table is a Parquet dataset ``<folder>/<table>.parquet`` read with the
schema stored in its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BANK_TABLES = (
    "bank_customers",
    "web_visits",
    "card_transactions",
    "target_store",
    "account_features",
    "account_metadata",
    "web_visits_stream",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_bank_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_bank_tables(spark: SparkSession, folder: str, names=BANK_TABLES) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named tables; nothing is scanned until an action."""
    return {n: read_bank_table(spark, folder, n) for n in names}
