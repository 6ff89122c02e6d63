"""Ingest jobs: raw Parquet inputs loaded into the engine's tables.

Each job creates the namespace if missing and replaces the table's rows and
schema, so a rerun never doubles a table.  Nothing is cleaned: the rows are
stored exactly as read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import open_job
from tidemark.sources.tables import TableStore

# Where each raw input lands.
RAW_TABLES = {
    "bank_customers": "raw.customer",
    "web_visits": "raw.web_visits",
    "card_transactions": "raw.card_transactions",
    "target_store": "targets.targets",
}


def ingest_table(store: TableStore, rows: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with ``rows`` and return the table as written."""
    store.create_namespace(table)
    return store.overwrite(rows, table)


def _ingest(spark: SparkSession, folder: str, source: str, columns: list[str] | None = None) -> DataFrame:
    inputs, store = open_job(spark, folder, f"ingest-{source}")
    rows = inputs[source] if columns is None else inputs[source].select(*columns)
    return ingest_table(store, rows, RAW_TABLES[source])


def ingest_web_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Raw web visits into ``raw.web_visits``."""
    return _ingest(spark, folder, "web_visits")


def ingest_card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw card transactions into ``raw.card_transactions``."""
    return _ingest(spark, folder, "card_transactions")


def ingest_bank_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension into ``raw.customer``."""
    return _ingest(spark, folder, "bank_customers")


def ingest_target_store(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled customer moments into ``targets.targets``, exactly three columns."""
    return _ingest(spark, folder, "target_store", ["customer_id", "target", "timestamp"])


INGEST_WEB_VISITS_SQL = "SELECT * FROM web_visits"
INGEST_CARD_TRANSACTIONS_SQL = "SELECT * FROM card_transactions"
INGEST_BANK_CUSTOMERS_SQL = "SELECT * FROM bank_customers"
INGEST_TARGET_STORE_SQL = 'SELECT customer_id, target, "timestamp" FROM target_store'
