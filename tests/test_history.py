"""History upserts, latest snapshots and as-of lookups."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_lookup
from tidemark.operators.history import latest_snapshot, read_history, upsert
from tidemark.sources.tables import TableStore
from tests.helpers import utc

SCHEMA = "customer_id bigint, timestamp timestamp, v bigint"


@pytest.fixture
def store(spark, workdir):
    return TableStore(spark, workdir)


def _rows(df):
    return sorted(map(tuple, df.orderBy("customer_id", "timestamp").collect()), key=str)


def test_upsert_replaces_keys_and_keeps_other_dates(spark, store):
    first = spark.createDataFrame([(1, utc(2024, 1, 1), 1), (2, utc(2024, 1, 1), 2), (1, utc(2024, 1, 2), 3)], SCHEMA)
    upsert(store, "f.g", first)
    rerun = spark.createDataFrame([(1, utc(2024, 1, 2), 30)], SCHEMA)
    upsert(store, "f.g", rerun)
    again = upsert(store, "f.g", rerun)
    assert _rows(again) == _rows(
        spark.createDataFrame([(1, utc(2024, 1, 1), 1), (2, utc(2024, 1, 1), 2), (1, utc(2024, 1, 2), 30)], SCHEMA)
    )


def test_upsert_repairs_a_partial_write(spark, store):
    upsert(store, "f.g", spark.createDataFrame([(1, utc(2024, 1, 1), 1)], SCHEMA))
    run = spark.createDataFrame([(1, utc(2024, 1, 2), 5), (2, utc(2024, 1, 2), 6)], SCHEMA)
    # A writer that stopped after part of its rows: one row already landed.
    from tidemark.operators.history import with_partition

    with_partition(run.limit(1)).write.mode("append").partitionBy("as_of_date").parquet(store.path("f.g"))
    out = upsert(store, "f.g", run)
    assert out.count() == 3
    assert _rows(out.where(F.col("timestamp") == utc(2024, 1, 2))) == _rows(run)


def test_upsert_with_null_timestamp_is_idempotent(spark, store):
    rows = spark.createDataFrame([(1, None, 1)], SCHEMA)
    upsert(store, "f.g", rows)
    assert upsert(store, "f.g", rows).count() == 1


def test_latest_ignores_write_order(spark, store):
    upsert(store, "f.g", spark.createDataFrame([(1, utc(2024, 2, 1), 20)], SCHEMA))
    upsert(store, "f.g", spark.createDataFrame([(1, utc(2024, 1, 1), 10)], SCHEMA))
    latest = latest_snapshot([read_history(store, "f.g")]).collect()
    assert [(r.customer_id, r.v) for r in latest] == [(1, 20)]


def test_asof_lookup_backward_inclusive_and_null_safe(spark):
    history = spark.createDataFrame(
        [(1, utc(2024, 1, 1), 10), (1, utc(2024, 1, 5), None), (1, utc(2024, 1, 9), 30)], SCHEMA
    )
    spine = spark.createDataFrame(
        [
            (1, utc(2023, 12, 31), "a"),
            (1, utc(2024, 1, 1), "b"),
            (1, utc(2024, 1, 4), "c"),
            (1, utc(2024, 1, 6), "d"),
            (1, utc(2024, 1, 9), "e"),
            (1, utc(2024, 1, 9), "e"),
            (1, None, "f"),
            (2, utc(2024, 1, 9), "g"),
        ],
        "customer_id bigint, timestamp timestamp, label string",
    )
    out = asof_lookup(spine, history, ["v"]).collect()
    got = sorted((r.label, r.v) for r in out)
    assert got == [("a", None), ("b", 10), ("c", 10), ("d", None), ("e", 30), ("e", 30), ("f", None), ("g", None)]
