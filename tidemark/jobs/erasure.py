"""Erasing customers who closed their account from all that is stored about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import backfill_dates, open_job
from tidemark.jobs.exports import LOAN_ENTRY, export_context, run_entry
from tidemark.operators.erasure import erase_from_export, erase_from_table
from tidemark.operators.history import PARTITION_COL
from tidemark.plans.customer_features import CUSTOMER, CUSTOMER_GROUPS
from tidemark.plans.exports import SEGMENT_STORE, SEGMENT_STORE_SCHEMA, csv_path, read_segment_store, resolve
from tidemark.plans.feature_runs import backfill, read_feature_table, refresh_latest
from tidemark.plans.upsell import DESTINATIONS, EXPORTS
from tidemark.sources.tables import TableStore

CLOSED = "account_closure"
# Columns of the loan export's CSV files.
LOAN_EXPORT_SCHEMA = "name string, segment string, customer_id bigint, customer_email string"


def erase_customers(spark: SparkSession, store: TableStore, ids: DataFrame) -> int:
    """Erase ``ids(customer_id)`` from histories, snapshot, segment store and the
    loan export's files; returns how many partitions and files sets were rewritten."""
    histories = [erase_from_table(store, CUSTOMER.history_table(g.name), ids, [PARTITION_COL]) for g in CUSTOMER_GROUPS]
    latest = erase_from_table(store, CUSTOMER.latest_table, ids)
    segments = erase_from_table(store, SEGMENT_STORE, ids, ["use_case", "export_name", "run_id"], schema=SEGMENT_STORE_SCHEMA)
    spec = resolve(LOAN_ENTRY, EXPORTS)
    files = csv_path(export_context(spark, store), DESTINATIONS[spec.destination], spec)
    return sum(histories) + latest + segments + bool(erase_from_export(spark, files, LOAN_EXPORT_SCHEMA, ids))


def stored_rows(store: TableStore) -> DataFrame:
    """``store, customer_id, rows``: how many rows are stored about each customer, and where."""
    frames = {
        "product_features": read_feature_table(store, CUSTOMER, "product_features"),
        "simple_features": read_feature_table(store, CUSTOMER, "simple_features"),
        "latest": store.read(CUSTOMER.latest_table),
        "segments": read_segment_store(store),
    }
    named = [df.select(F.lit(name).alias("store"), "customer_id") for name, df in frames.items()]
    return reduce(DataFrame.unionByName, named).groupBy("store", "customer_id").agg(F.count("*").alias("rows"))


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """What is left after a month of history, a snapshot and an export, once all who closed their account are erased."""
    inputs, store = open_job(spark, folder, "customer-erasure")
    backfill(spark, store, inputs, backfill_dates(), CUSTOMER_GROUPS)
    snapshot = refresh_latest(store, CUSTOMER, CUSTOMER_GROUPS)
    run_entry(spark, inputs, store, LOAN_ENTRY, "r1", snapshot=snapshot)
    closed = inputs["target_store"].where(F.col("target") == CLOSED).select("customer_id").distinct()
    erase_customers(spark, store, closed)
    return stored_rows(store)
