"""Export jobs of the upsell use case: CSV file sets, audience payloads,
the segment store, the export log and a user-written exporter."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import RUN_AS_OF, open_job
from tidemark.jobs.segments import customer_snapshot, stored_snapshot
from tidemark.operators.segments import membership_changes
from tidemark.plans.customer_features import CUSTOMER
from tidemark.plans.exports import (
    Destination,
    EntitySnapshot,
    ExportContext,
    ExportRun,
    ExportSpec,
    read_segment_store,
    register_exporter,
    resolve,
    run_export,
)
from tidemark.plans.upsell import DESTINATIONS, EXPORTS, evaluate_segments, with_destination
from tidemark.sources.csv_export import read_export
from tidemark.sources.tables import TableStore

INVESTMENT_ENTRY = "upsell_uc: upsell_uc_investment_interest"
LOAN_ENTRY = "upsell_uc: upsell_uc_loan_interest"

# Declared schema of the investment export's CSV files.
INVESTMENT_EXPORT_SCHEMA = (
    "name string, segment string, customer_id bigint, account_id bigint, customer_email string, currency string"
)


def export_context(spark: SparkSession, store: TableStore, run_id: str | None = None) -> ExportContext:
    return ExportContext(spark, store, f"{store.root}/exports", run_id or uuid.uuid4().hex[:12])


def run_entry(
    spark: SparkSession,
    inputs,
    store: TableStore,
    entry: str,
    run_id: str | None = None,
    destination: str | None = None,
    destinations=DESTINATIONS,
    exports=EXPORTS,
    snapshot: DataFrame | None = None,
) -> ExportRun:
    """Run the export named by ``"<use case>: <export>"`` against the snapshots."""
    spec = resolve(entry, exports)
    if destination:
        spec = with_destination(spec, destination)
    customers = snapshot if snapshot is not None else stored_snapshot(store, inputs)
    accounts = inputs["account_features"]
    segments = evaluate_segments(spark, customers, accounts, [k for k, _ in spec.segments])
    snapshots = {"customer": EntitySnapshot(customers, "customer_id"), "account": EntitySnapshot(accounts, "account_id")}
    return run_export(export_context(spark, store, run_id), spec, destinations, segments, snapshots)


def investment_interest_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The investment export's CSV file set, read back with its header and types."""
    inputs, store = open_job(spark, folder, "export-investment")
    return run_entry(spark, inputs, store, INVESTMENT_ENTRY).delivered


def loan_interest_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The loan and mortgage export's CSV file set, read back."""
    inputs, store = open_job(spark, folder, "export-loan")
    return run_entry(spark, inputs, store, LOAN_ENTRY).delivered


def export_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Read a written investment export from its files with the declared schema."""
    inputs, store = open_job(spark, folder, "export-readback")
    run_entry(spark, inputs, store, INVESTMENT_ENTRY)
    path = f"{store.root}/exports/use_cases/upsell_uc_investment_interest.csv"
    return read_export(spark, path, INVESTMENT_EXPORT_SCHEMA)


def _three_runs(spark: SparkSession, folder: str, name: str) -> TableStore:
    inputs, store = open_job(spark, folder, name)
    snapshot = stored_snapshot(store, inputs)
    for entry, run_id in ((INVESTMENT_ENTRY, "r1"), (LOAN_ENTRY, "r2"), (INVESTMENT_ENTRY, "r3")):
        run_entry(spark, inputs, store, entry, run_id, snapshot=snapshot)
    return store


def segment_store_append(spark: SparkSession, folder: str) -> DataFrame:
    """The segment store after runs r1 (investment), r2 (loan), r3 (investment)."""
    return read_segment_store(_three_runs(spark, folder, "segment-store"))


def export_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The export log after runs r1, r2 and r3: one row per run and segment."""
    store = _three_runs(spark, folder, "export-log")
    return store.read("segments.export_logs").select(
        "use_case", "export_name", "run_id", "destination", "segment", "member_count", "export_id", "logged_at"
    )


def segment_churn_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who entered or left each export's segments within the last week's two stored runs."""
    inputs, store = open_job(spark, folder, "segment-churn")
    for run_id, day in (("r1", RUN_AS_OF - timedelta(days=7)), ("r2", RUN_AS_OF)):
        snapshot = store.overwrite(customer_snapshot(inputs, as_of=day), CUSTOMER.latest_table)
        for entry in (INVESTMENT_ENTRY, LOAN_ENTRY):
            run_entry(spark, inputs, store, entry, run_id, snapshot=snapshot)
    return membership_changes(read_segment_store(store), "r1", "r2")


def audience_payload_sfmc(spark: SparkSession, folder: str) -> DataFrame:
    """The investment export as a marketing-cloud payload keyed by subscriber."""
    inputs, store = open_job(spark, folder, "payload-sfmc")
    return run_entry(spark, inputs, store, INVESTMENT_ENTRY, destination="sfmc_export").delivered


def audience_payload_facebook(spark: SparkSession, folder: str) -> DataFrame:
    """The loan export as an advertising payload matched by e-mail."""
    inputs, store = open_job(spark, folder, "payload-fb")
    return run_entry(spark, inputs, store, LOAN_ENTRY, destination="fb_export").delivered


# --- a user-written exporter --------------------------------------------------

def json_lines_exporter(spec: ExportSpec, members: DataFrame, destination: Destination, ctx: ExportContext) -> DataFrame:
    """Example of a user exporter: JSON lines per member with the run id."""
    path = f"{ctx.output_root}/{destination.path or 'json'}/{spec.name}"
    rows = members.select(F.lit(ctx.run_id).alias("run_id"), F.lit(spec.name).alias("export_name"), *members.columns)
    rows.write.mode("overwrite").json(path)
    return ctx.spark.read.schema(rows.schema).json(path)


HIGH_INCOMING = ExportSpec(
    "upsell_uc", "upsell_uc_high_incoming_accounts", "account_owner_jsonl", (("account_high_incoming", "High incoming"),)
)
JSONL_DESTINATION = Destination(
    "account_owner_jsonl", "jsonl", (("customer", ("customer_email",)), ("account", ("currency",))), path="jsonl"
)
# Accounts with at least 150,000 incoming over 90 days, with their owner.
HIGH_INCOMING_SQL = """
SELECT a.customer_id, a.account_id
FROM features_account_latest AS a
JOIN features_customer_latest AS c ON c.customer_id = a.customer_id
WHERE a.incoming_transactions_sum_amount_in_last_90d >= 150000
"""


def custom_exporter(spark: SparkSession, folder: str) -> DataFrame:
    """An export delivered by a user-registered exporter chosen by destination type."""
    from tidemark.jobs.segments import EMAIL_GROUP
    from tidemark.operators.segments import sql_segment

    inputs, store = open_job(spark, folder, "custom-exporter")
    register_exporter("jsonl", json_lines_exporter)
    customers = customer_snapshot(inputs, (EMAIL_GROUP,))
    accounts = inputs["account_features"]
    views = {"features_customer_latest": customers, "features_account_latest": accounts}
    segments = {"account_high_incoming": sql_segment(spark, HIGH_INCOMING_SQL, views)}
    snapshots = {"customer": EntitySnapshot(customers, "customer_id"), "account": EntitySnapshot(accounts, "account_id")}
    run = run_export(
        export_context(spark, store), HIGH_INCOMING, {JSONL_DESTINATION.name: JSONL_DESTINATION}, segments, snapshots
    )
    return run.delivered


# --- DuckDB statement of the weekly changes of membership --------------------

def _churn_sql() -> str:
    from tidemark.jobs.history import _THREE_DAYS, _dense_at

    return f"""
WITH h AS (SELECT * FROM ({_dense_at(_THREE_DAYS)}) WHERE "timestamp" >= TIMESTAMPTZ '2020-12-05 00:00:00+00'),
m AS (
  SELECT DISTINCT "timestamp" AS ts, 'upsell_uc_loan_interest' AS export_name, 'customer_loan_interest' AS segment, customer_id
  FROM h WHERE pujcky_web_visits_count_in_last_30d > 0
  UNION ALL
  SELECT DISTINCT "timestamp", 'upsell_uc_loan_interest', 'customer_mortgage_interest', customer_id
  FROM h WHERE hypoteky_web_visits_count_in_last_30d > 0
  UNION ALL
  SELECT DISTINCT h."timestamp", 'upsell_uc_investment_interest', 'customer_account_investment_interest', h.customer_id
  FROM h JOIN account_features a ON a.customer_id = h.customer_id
  WHERE investice_web_visits_count_in_last_30d > 0 AND a.incoming_transactions_sum_amount_in_last_90d >= 150000
)
SELECT export_name, segment, customer_id,
  CASE WHEN max(ts) = TIMESTAMPTZ '2020-12-12 00:00:00+00' THEN 'entered' ELSE 'left' END AS change
FROM m GROUP BY export_name, segment, customer_id HAVING count(*) = 1
"""


SEGMENT_CHURN_BETWEEN_RUNS_SQL = _churn_sql()
