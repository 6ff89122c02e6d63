"""History jobs: upserts, reruns, backfills, snapshots, as-of lookups and
training sets over stored feature histories."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import MORTGAGE_TARGET, RUN_AS_OF, backfill_dates, open_job
from tidemark.operators.assemble import fill_defaults
from tidemark.operators.spine import NO_TARGET, target_spine
from tidemark.plans.customer_features import (
    CUSTOMER,
    CUSTOMER_GROUPS,
    PAYMENT_SIZE_GROUP,
    PRODUCTS,
    TRANSACTION_WINDOWS,
    TRANSACTIONS_GROUP,
    VISIT_VARIETY_GROUP,
    VISIT_WINDOWS,
    WEB_VISITS_GROUP,
    web_visits_group,
)
from tidemark.plans.feature_runs import (
    backfill,
    compute_groups,
    feature_metadata,
    freshness,
    read_feature_table,
    refresh_latest,
    run_spine,
    store_groups,
    update_latest,
    upsert_metadata,
)
from tidemark.plans.specs import RunParams
from tidemark.plans.training import FeatureLookup, training_set
from tidemark.session import checkpointed
from tidemark.sources.tables import TableStore

CARDS = "karty"  # keyword of card pages (Czech)
PRODUCT_GROUPS = (WEB_VISITS_GROUP, TRANSACTIONS_GROUP)
_VISITS = [f"{p}_web_visits_count_in_last_{w}" for w in VISIT_WINDOWS for p in PRODUCTS]
_SUMS = [f"transactions_sum_amount_in_last_{w}" for w in TRANSACTION_WINDOWS]

# Features the training and scoring sets look up.
TRAINING_LOOKUPS = (
    FeatureLookup(
        "product_features", ("investice_web_visits_count_in_last_14d", "pujcky_web_visits_count_in_last_14d")
    ),
    FeatureLookup("simple_features", ("customer_email",)),
)


def _utc(y: int, m: int, d: int) -> datetime:
    return datetime(y, m, d, tzinfo=timezone.utc)


def run_and_store(store: TableStore, inputs, as_of: datetime, groups=PRODUCT_GROUPS) -> None:
    """One 'no target' run of ``groups`` at ``as_of``, upserted into history."""
    params = RunParams(NO_TARGET, as_of)
    frames = compute_groups(inputs, run_spine(inputs, params), params, groups)
    store_groups(store, frames, groups)


def run_and_merge(store: TableStore, inputs, as_of: datetime, groups=PRODUCT_GROUPS) -> DataFrame:
    """As :func:`run_and_store`; then the run is merged into the latest snapshot."""
    params = RunParams(NO_TARGET, as_of)
    frames = {n: checkpointed(df) for n, df in compute_groups(inputs, run_spine(inputs, params), params, groups).items()}
    store_groups(store, frames, groups)
    filled = {g.name: fill_defaults(frames[g.name], g.defaults()) for g in groups}
    return update_latest(store, CUSTOMER, filled, CUSTOMER_GROUPS)


def _product_history(store: TableStore) -> DataFrame:
    return read_feature_table(store, CUSTOMER, "product_features", CUSTOMER_GROUPS)


def feature_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Runs at 11-28, 12-05 and 12-12, then 12-05 again, upserted on (id, timestamp)."""
    inputs, store = open_job(spark, folder, "history-upsert")
    for day in (_utc(2020, 11, 28), _utc(2020, 12, 5), _utc(2020, 12, 12), _utc(2020, 12, 5)):
        run_and_store(store, inputs, day)
    return _product_history(store).select("customer_id", "timestamp", *_VISITS, *_SUMS)


def feature_history_partial_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Only the transaction group rerun at 12-12; visit columns keep their values."""
    inputs, store = open_job(spark, folder, "history-partial-rerun")
    for day in (_utc(2020, 11, 28), _utc(2020, 12, 5), _utc(2020, 12, 12), _utc(2020, 12, 5)):
        run_and_store(store, inputs, day)
    run_and_store(store, inputs, RUN_AS_OF, groups=(TRANSACTIONS_GROUP,))
    cols = [f"{p}_web_visits_count_in_last_30d" for p in PRODUCTS]
    return (
        _product_history(store)
        .where(F.col("timestamp") == F.lit(RUN_AS_OF))
        .select("customer_id", "timestamp", *cols, *_SUMS)
    )


def feature_history_added_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Card-page visits join the visit counts after two stored runs; older dates have NULL for them."""
    inputs, store = open_job(spark, folder, "history-added-feature")
    for day in (_utc(2020, 11, 28), _utc(2020, 12, 5)):
        run_and_store(store, inputs, day)
    groups = (web_visits_group((*PRODUCTS, CARDS)), TRANSACTIONS_GROUP)
    for day in (RUN_AS_OF, _utc(2020, 12, 5)):
        run_and_store(store, inputs, day, groups)
    history = read_feature_table(store, CUSTOMER, "product_features", groups)
    upsert_metadata(store, CUSTOMER, feature_metadata(spark, {"product_features": history}, groups))
    refresh_latest(store, CUSTOMER, groups)
    cards = [f"{CARDS}_web_visits_count_in_last_{w}" for w in VISIT_WINDOWS]
    return history.select(
        "customer_id", "timestamp", *cards, "hypoteky_web_visits_count_in_last_30d", "transactions_sum_amount_in_last_30d"
    )


def _backfilled(spark: SparkSession, folder: str, name: str):
    inputs, store = open_job(spark, folder, name)
    backfill(spark, store, inputs, backfill_dates(), CUSTOMER_GROUPS)
    return inputs, store


def feature_history_daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A month of daily 'no target' runs, 11-13 to 12-12, stored as history."""
    _, store = _backfilled(spark, folder, "history-backfill")
    cols = [f"{p}_web_visits_count_in_last_{w}" for w in ("14d", "30d") for p in PRODUCTS]
    return _product_history(store).select("customer_id", "timestamp", *cols, "transactions_sum_amount_in_last_30d")


def feature_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """What each group's history lacks after runs that left out more groups each time.

    Every run sees only the customers created by its as-of time.
    """
    inputs, store = open_job(spark, folder, "freshness")
    for day, groups in ((_utc(2020, 6, 12), CUSTOMER_GROUPS), (_utc(2020, 9, 12), PRODUCT_GROUPS), (RUN_AS_OF, (WEB_VISITS_GROUP,))):
        known = inputs["bank_customers"].where(F.col("created_at") <= F.lit(day))
        run_and_store(store, {**inputs, "bank_customers": known}, day, groups)
    return freshness(store, CUSTOMER, inputs["bank_customers"])


def visit_payment_profile_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A month of daily estimates of how many pages customers visit and what they usually pay."""
    inputs, store = open_job(spark, folder, "profile-backfill")
    groups = (VISIT_VARIETY_GROUP, PAYMENT_SIZE_GROUP)
    backfill(spark, store, inputs, backfill_dates(), groups)
    return read_feature_table(store, CUSTOMER, "customer_profile", groups)


def latest_customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The customer snapshot written after the backfill: newest row per group."""
    _, store = _backfilled(spark, folder, "latest-snapshot")
    snapshot = refresh_latest(store, CUSTOMER, CUSTOMER_GROUPS)
    cols = [f"{p}_web_visits_count_in_last_30d" for p in PRODUCTS]
    return snapshot.select(
        "customer_id", "timestamp", "customer_email", *cols, "transactions_sum_amount_in_last_90d"
    )


def latest_snapshot_ignores_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A run at 12-12, then a backfill at 11-01; the snapshot stays at 12-12."""
    inputs, store = open_job(spark, folder, "latest-vs-backfill")
    snapshot = None
    for day in (RUN_AS_OF, _utc(2020, 11, 1)):
        snapshot = run_and_merge(store, inputs, day)
    return snapshot.select(
        "customer_id", "timestamp", "pujcky_web_visits_count_in_last_30d", "transactions_sum_amount_in_last_30d"
    )


def _named_spine(inputs) -> DataFrame:
    return target_spine(inputs["bank_customers"], inputs["target_store"], MORTGAGE_TARGET)


def asof_feature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Mortgage-target spine with 14-day visit counts as of each row's time."""
    inputs, store = _backfilled(spark, folder, "asof-lookup")
    spine = _named_spine(inputs).select("customer_id", "timestamp", "target")
    return training_set(store, CUSTOMER, spine, TRAINING_LOOKUPS[:1], label="target").select(
        "customer_id",
        "timestamp",
        "target",
        "investice_web_visits_count_in_last_14d",
        "pujcky_web_visits_count_in_last_14d",
    )


def training_set_first_mortgage(spark: SparkSession, folder: str) -> DataFrame:
    """Training set: mortgage-target spine, features as of each row, target label."""
    inputs, store = _backfilled(spark, folder, "training-set")
    spine = _named_spine(inputs).select("customer_id", "timestamp", "target")
    return training_set(store, CUSTOMER, spine, TRAINING_LOOKUPS, label="target")


def training_set_no_target(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring set: every customer at the as-of time, features from history."""
    inputs, store = _backfilled(spark, folder, "scoring-set")
    spine = target_spine(inputs["bank_customers"], None, NO_TARGET, RUN_AS_OF).select(
        "customer_id", "timestamp", "target"
    )
    return training_set(store, CUSTOMER, spine, TRAINING_LOOKUPS, label="target")


# --- DuckDB statements of what the deterministic history jobs return --------

def _dense_at(dates_sql: str) -> str:
    from tidemark.jobs.features import _tx_sum_cols, _visit_count_cols

    return f"""
WITH dates AS ({dates_sql}),
spine AS (SELECT DISTINCT b.customer_id, d.ts FROM bank_customers b CROSS JOIN dates d),
jv AS (
  SELECT s.customer_id, s.ts, v.visit_timestamp AS t, v.url
  FROM spine s JOIN web_visits v ON v.customer_id = s.customer_id WHERE v.visit_timestamp <= s.ts
),
v AS (SELECT customer_id, ts, {_visit_count_cols()} FROM jv GROUP BY customer_id, ts),
jt AS (
  SELECT s.customer_id, s.ts, c.process_date AS t, c.amount_czk
  FROM spine s JOIN card_transactions c ON c.customer_id = s.customer_id WHERE c.process_date <= s.ts
),
t AS (SELECT customer_id, ts, {_tx_sum_cols()} FROM jt GROUP BY customer_id, ts)
SELECT s.customer_id, s.ts AS "timestamp",
  {", ".join(f"coalesce(v.{c}, 0) AS {c}" for c in _VISITS)},
  {", ".join(f"coalesce(t.{c}, 0) AS {c}" for c in _SUMS)}
FROM spine s
LEFT JOIN v ON v.customer_id = s.customer_id AND v.ts = s.ts
LEFT JOIN t ON t.customer_id = s.customer_id AND t.ts = s.ts
"""


_MONTH = (
    "SELECT unnest(generate_series(TIMESTAMPTZ '2020-11-13 00:00:00+00', "
    "TIMESTAMPTZ '2020-12-12 00:00:00+00', INTERVAL 1 DAY)) AS ts"
)
_ONE_DAY = "SELECT TIMESTAMPTZ '2020-12-12 00:00:00+00' AS ts"
_THREE_DAYS = (
    "SELECT unnest([TIMESTAMPTZ '2020-11-28 00:00:00+00', TIMESTAMPTZ '2020-12-05 00:00:00+00', "
    "TIMESTAMPTZ '2020-12-12 00:00:00+00']) AS ts"
)

FEATURE_HISTORY_UPSERT_SQL = f"SELECT * FROM ({_dense_at(_THREE_DAYS)})"

FEATURE_HISTORY_PARTIAL_RERUN_SQL = f"""
SELECT customer_id, "timestamp", {", ".join(f"{p}_web_visits_count_in_last_30d" for p in PRODUCTS)}, {", ".join(_SUMS)}
FROM ({_dense_at(_ONE_DAY)})
"""

FEATURE_HISTORY_DAILY_BACKFILL_SQL = f"""
SELECT customer_id, "timestamp",
  {", ".join(f"{p}_web_visits_count_in_last_{w}" for w in ("14d", "30d") for p in PRODUCTS)},
  transactions_sum_amount_in_last_30d
FROM ({_dense_at(_MONTH)})
"""

LATEST_CUSTOMER_SNAPSHOT_SQL = f"""
SELECT d.customer_id, d."timestamp", b.customer_email,
  {", ".join(f"d.{p}_web_visits_count_in_last_30d" for p in PRODUCTS)}, d.transactions_sum_amount_in_last_90d
FROM ({_dense_at(_ONE_DAY)}) d JOIN bank_customers b ON b.customer_id = d.customer_id
"""

LATEST_SNAPSHOT_IGNORES_BACKFILL_SQL = f"""
SELECT customer_id, "timestamp", pujcky_web_visits_count_in_last_30d, transactions_sum_amount_in_last_30d
FROM ({_dense_at(_ONE_DAY)})
"""

ASOF_FEATURE_LOOKUP_SQL = f"""
WITH h AS ({_dense_at(_MONTH)}),
s AS (SELECT customer_id, "timestamp", target FROM target_store WHERE target = 'first_mortgage_payment')
SELECT s.customer_id, s."timestamp", s.target,
  h.investice_web_visits_count_in_last_14d, h.pujcky_web_visits_count_in_last_14d
FROM s ASOF LEFT JOIN h ON s.customer_id = h.customer_id AND s."timestamp" >= h."timestamp"
"""

TRAINING_SET_FIRST_MORTGAGE_SQL = f"""
WITH h AS ({_dense_at(_MONTH)}),
e AS (SELECT b.customer_id, d.ts AS "timestamp", b.customer_email FROM bank_customers b CROSS JOIN ({_MONTH}) d),
s AS (SELECT customer_id, "timestamp", target FROM target_store WHERE target = 'first_mortgage_payment'),
a AS (
  SELECT s.customer_id, s."timestamp", s.target,
    h.investice_web_visits_count_in_last_14d, h.pujcky_web_visits_count_in_last_14d
  FROM s ASOF LEFT JOIN h ON s.customer_id = h.customer_id AND s."timestamp" >= h."timestamp"
)
SELECT a.customer_id, a."timestamp", a.investice_web_visits_count_in_last_14d,
  a.pujcky_web_visits_count_in_last_14d, e.customer_email, a.target
FROM a ASOF LEFT JOIN e ON a.customer_id = e.customer_id AND a."timestamp" >= e."timestamp"
"""

TRAINING_SET_NO_TARGET_SQL = f"""
WITH h AS ({_dense_at(_ONE_DAY)})
SELECT h.customer_id, h."timestamp", h.investice_web_visits_count_in_last_14d,
  h.pujcky_web_visits_count_in_last_14d, b.customer_email, 'no target' AS target
FROM h JOIN bank_customers b ON b.customer_id = h.customer_id
"""
