"""Erasing customers, delivering audiences, merging snapshots: hand-made expected rows."""

import json
import os
import uuid
from dataclasses import dataclass

import pytest

from tests.helpers import utc
from tidemark.operators.erasure import erase_from_export, erase_from_table
from tidemark.operators.history import PARTITION_COL, merge_into_snapshot, read_history, upsert
from tidemark.plans.delivery import deliver, with_batch_keys
from tidemark.sources.csv_export import read_export, write_export
from tidemark.sources.tables import TableStore

HISTORY = "customer_id bigint, timestamp timestamp, v bigint"


@pytest.fixture
def store(spark, workdir):
    return TableStore(spark, workdir)


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_partitions_with_erased_ids_are_rewritten(spark, store):
    rows = [(1, utc(2024, 1, 1), 1), (2, utc(2024, 1, 1), 2), (2, utc(2024, 1, 2), 3), (1, utc(2024, 1, 3), 4), (None, utc(2024, 1, 1), 5)]
    upsert(store, "f.h", spark.createDataFrame(rows, HISTORY))
    before = files(store.path("f.h"))
    ids = spark.createDataFrame([(2,), (99,)], "customer_id bigint")
    assert erase_from_table(store, "f.h", ids, [PARTITION_COL]) == 2
    left = read_history(store, "f.h")
    assert sorted((r.customer_id or 0, r.v) for r in left.collect()) == [(0, 5), (1, 1), (1, 4)]
    after = files(store.path("f.h"))
    assert {f for f in before if "01-03" in f} <= after and not {f for f in before if "01-03" not in f} & after
    assert erase_from_table(store, "f.h", ids, [PARTITION_COL]) == 0 and files(store.path("f.h")) == after
    assert upsert(store, "f.h", spark.createDataFrame([(3, utc(2024, 1, 2), 6)], HISTORY)).count() == 4
    assert erase_from_table(store, "f.nothing", ids) == 0


def test_histories_are_stored_small_and_erased_without_a_further_copy(spark, store, monkeypatch):
    upsert(store, "f.h", spark.createDataFrame([(i, utc(2024, 1, d), i) for i in (1, 2) for d in (1, 2)] + [(2, utc(2024, 1, 3), 5)], HISTORY))
    monkeypatch.setattr("tidemark.operators.erasure.checkpointed", None)
    for ids, left in (([2, 2], [1, 1]), ([1], [])):
        assert erase_from_table(store, "f.h", spark.createDataFrame([(i,) for i in ids], "customer_id bigint"), [PARTITION_COL]) == 2 + (2 in ids)
        assert [r.customer_id for r in read_history(store, "f.h").collect()] == left
    upsert(store, "f.h", spark.createDataFrame([(3, utc(2024, 1, 4), 6)], HISTORY))
    assert any(f.endswith(".zstd.parquet") for f in files(store.path("f.h")))


def test_unpartitioned_tables_and_exports_are_cleaned(spark, store, workdir):
    members = spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "segment string, customer_id bigint")
    store.overwrite(members, "f.latest")
    write_export(members, f"{workdir}/e.csv")
    ids = spark.createDataFrame([(2,)], "customer_id bigint")
    assert [erase_from_table(store, "f.latest", ids) for _ in range(2)] == [1, 0]
    assert [erase_from_export(spark, f"{workdir}/e.csv", "segment string, customer_id bigint", ids) for _ in range(2)] == [1, 0]
    for left in (store.read("f.latest"), read_export(spark, f"{workdir}/e.csv", "segment string, customer_id bigint")):
        assert sorted(map(tuple, left.collect()), key=str) == [("a", 1), ("b", None)]


def test_first_run_without_rows_gives_an_empty_history(spark, store):
    rows = spark.createDataFrame([(1, utc(2024, 1, 1), 1)], HISTORY)
    empty = upsert(store, "f.h", rows.limit(0))
    assert empty.columns == rows.columns and empty.count() == 0
    assert upsert(store, "f.h", rows).collect() == rows.collect()


def test_runs_are_merged_into_the_snapshot(spark):
    group = lambda rows, name="v": spark.createDataFrame(rows, f"customer_id bigint, timestamp timestamp, {name} bigint")
    first = merge_into_snapshot(None, {"g": group([(1, utc(2024, 1, 5), 10), (2, utc(2024, 1, 5), None)]), "h": group([(1, utc(2024, 1, 4), 7)], "w")})
    # A newer run of one group, a rerun of the same day, an old backfill and a new customer.
    later = group([(1, utc(2024, 1, 6), None), (2, utc(2024, 1, 5), 21), (3, utc(2024, 1, 1), 30)])
    second = merge_into_snapshot(first, {"g": later})
    third = merge_into_snapshot(second, {"g": group([(1, utc(2023, 1, 1), 99)]), "h": group([(1, utc(2023, 1, 1), 99), (2, utc(2023, 1, 1), 5)], "w")})
    got = sorted((r.customer_id, r.timestamp.day, r.v, r.w) for r in third.collect())
    assert got == [(1, 6, None, 7), (2, 5, 21, 5), (3, 1, 30, None)]
    assert set(third.columns) == {"customer_id", "timestamp", "v", "w", "g_timestamp", "h_timestamp"}


@dataclass(frozen=True)
class Service:
    """Made-up service: keeps each key's rows once; a key's first requests fail, kept or not."""

    folder: str
    failures: int

    def __call__(self, key, rows):
        place = f"{self.folder}/{key}"
        os.makedirs(place, exist_ok=True)
        asked = len(os.listdir(place))
        with open(f"{place}/{uuid.uuid4().hex}", "w") as f:
            json.dump(rows, f)
        if asked < self.failures:
            raise ConnectionError("no answer")


def test_failed_requests_are_repeated_with_the_same_rows(spark, store, workdir):
    members = spark.range(2500).selectExpr("concat('m', id % 5) AS email", "id AS customer_id")
    for _ in range(2):
        sent = deliver(store, members, "r1", "ads", Service(f"{workdir}/service", failures=2))
    kept = []
    for key in os.listdir(f"{workdir}/service"):
        requests = [open(f"{workdir}/service/{key}/{f}").read() for f in os.listdir(f"{workdir}/service/{key}")]
        assert len(requests) == 4
        rows = [sorted(r["customer_id"] for r in json.loads(text)) for text in requests]
        assert rows[0] == rows[1] == rows[2] == rows[3] and len(rows[0]) <= 1000
        kept += rows[0]
    assert sorted(kept) == list(range(2500)) and sent.count() == 2500


def test_batches_of_equal_rows_stay_small(spark):
    same = spark.range(2300).selectExpr("'x' AS email", "1 AS customer_id")
    assert max(r["count"] for r in with_batch_keys(same, "r").groupBy("batch_key").count().collect()) <= 1000
    assert with_batch_keys(same.limit(0), "r").count() == 0
