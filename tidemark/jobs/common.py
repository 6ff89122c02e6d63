"""Parameters shared by the bank's scheduled jobs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from tidemark.session import new_workspace, pin_utc
from tidemark.sources.bank import read_bank_tables
from tidemark.sources.tables import TableStore

# The daily run's as-of time and the target used for training sets.
RUN_AS_OF = datetime(2020, 12, 12, tzinfo=timezone.utc)
MORTGAGE_TARGET = "first_mortgage_payment"
# The backfilled month: one run per day ending on the daily run's date.
BACKFILL_DAYS = 30


def backfill_dates(end: datetime = RUN_AS_OF, days: int = BACKFILL_DAYS) -> list[datetime]:
    return [end - timedelta(days=i) for i in range(days - 1, -1, -1)]


def open_job(spark: SparkSession, folder: str, name: str | None = None):
    """Pin UTC, read the inputs lazily and, for writing jobs, open a store."""
    pin_utc(spark)
    inputs = read_bank_tables(spark, folder)
    store = TableStore(spark, new_workspace(spark, name)) if name else None
    return inputs, store
