"""Histories and export runs that must survive stopped writes, retries and new columns."""

import uuid

import pytest

from tests.helpers import utc
from tidemark.operators.history import PARTITION_COL, read_history, upsert
from tidemark.plans.exports import ExportSpec, append_export_log, append_segment_store
from tidemark.plans.feature_runs import materialize
from tidemark.plans.customer_features import CUSTOMER, EMAIL_GROUP
from tidemark.plans.specs import RunParams
from tidemark.sources.tables import TableStore

TABLE = "features_customer.history"
SPEC = ExportSpec("uc", "weekly", "somewhere", (("a", "A"), ("b", "B")))


@pytest.fixture
def store(spark, workdir):
    return TableStore(spark, f"{workdir}/{uuid.uuid4().hex}")


def history(spark, rows, columns="v int"):
    return spark.createDataFrame(rows, f"customer_id bigint, timestamp timestamp, {columns}")


def test_new_columns_survive_and_only_touched_dates_change(spark, store):
    upsert(store, TABLE, history(spark, [(1, utc(2024, 1, 1), 1), (2, utc(2024, 1, 1), 2)]))
    upsert(store, TABLE, history(spark, [(1, utc(2024, 1, 2), 3, 9)], "v int, w int"))
    got = upsert(store, TABLE, history(spark, [(2, utc(2024, 1, 2), 4)]))
    assert sorted((r.customer_id, r.v, r.w) for r in got.collect() if r.w or r.v > 3) == [(1, 3, 9), (2, 4, None)]
    assert got.count() == 4


def test_first_write_that_left_no_files_can_be_repeated(spark, store):
    history(spark, [(9, utc(2024, 1, 1), 9)]).write.parquet(f"{store.path(TABLE)}/_temporary/0")
    assert upsert(store, TABLE, history(spark, [(1, utc(2024, 1, 1), 1)])).count() == 1


def test_stopped_replacement_is_finished_by_the_next_run(spark, store):
    upsert(store, TABLE, history(spark, [(1, utc(2024, 1, 1), 1)]))
    # A run that wrote the date's merged rows in full and stopped before they took their place.
    waiting = f"{store.root}/_waiting/{TABLE}/stopped"
    merged = history(spark, [(1, utc(2024, 1, 1), 1), (2, utc(2024, 1, 1), 2)]).selectExpr("*", f"'2024-01-01' AS {PARTITION_COL}")
    merged.write.partitionBy(PARTITION_COL).parquet(waiting)
    for _ in range(2):
        assert upsert(store, TABLE, history(spark, [(3, utc(2024, 1, 3), 3)])).count() == 3
    assert sorted(r.customer_id for r in read_history(store, TABLE).collect()) == [1, 2, 3]


def test_export_runs_are_stored_once_and_keep_their_ids(spark, store):
    none = spark.createDataFrame([], "segment string, customer_id bigint")
    assert append_segment_store(store, SPEC, none, "000").count() == 0
    assert [r.member_count for r in append_export_log(store, SPEC, none, "000").collect()] == [0, 0]
    members = spark.createDataFrame([("a", 1), ("a", 2)], "segment string, customer_id bigint")
    for run in ("001", "2020-12-12", "12345678901d", "001"):
        stored = append_segment_store(store, SPEC, members, run)
        log = append_export_log(store, SPEC, members, run)
    assert sorted(r.run_id for r in stored.collect()) == ["001"] * 2 + ["12345678901d"] * 2 + ["2020-12-12"] * 2
    assert log.where("run_id = '001'").count() == 2 and log.count() == 8


def test_runs_write_only_after_their_checks(spark, store):
    people = lambda mail: {"bank_customers": spark.createDataFrame([(1, mail, utc(2020, 1, 1))], "customer_id bigint, customer_email string, created_at timestamp")}
    run = RunParams("no target", utc(2020, 12, 12))
    failed = materialize(spark, store, people("not an address"), run, (EMAIL_GROUP,))
    assert not failed.written and not store.exists("") and not store.exists(CUSTOMER.latest_table)
    passed = materialize(spark, store, people("a@example.com"), run, (EMAIL_GROUP,))
    assert passed.written and store.read(CUSTOMER.latest_table).first().customer_email == "a@example.com"
    assert store.read(CUSTOMER.metadata_table).count() == 1
