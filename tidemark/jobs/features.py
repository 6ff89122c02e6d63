"""Feature jobs: spines, feature groups, checks, metadata, dry and real runs.

Each public function takes ``(spark, folder)`` and returns a DataFrame.  The
``*_SQL`` constants state what the deterministic ones return, as DuckDB SQL
over the raw tables registered under their own names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.windows import register_window_functions
from tidemark.jobs.common import MORTGAGE_TARGET, RUN_AS_OF, backfill_dates, open_job
from tidemark.operators.assemble import attribute_features, fill_defaults
from tidemark.operators.quality import drift_report, run_checks
from tidemark.operators.separation import target_separation
from tidemark.operators.spine import NO_TARGET, dated_spine, target_spine
from tidemark.operators.windowed import (
    count_windowed,
    max_windowed,
    min_windowed,
    sum_windowed,
    windowed_agg,
)
from tidemark.plans.customer_features import (
    CUSTOMER,
    CUSTOMER_GROUPS,
    EMAIL_GROUP,
    PRODUCTS,
    TRANSACTION_WINDOWS,
    TRANSACTIONS_GROUP,
    VISIT_WINDOWS,
    WEB_VISITS_GROUP,
    transaction_sums,
    visit_counts,
)
from tidemark.plans.feature_runs import (
    compute_groups,
    dry_run,
    feature_metadata,
    materialize,
    run_spine,
    table_frames,
    upsert_metadata,
    with_time_range,
)
from tidemark.plans.specs import RunParams
from tidemark.sources.tables import publish_view

DAILY = RunParams(NO_TARGET, RUN_AS_OF)
NAMED = RunParams(MORTGAGE_TARGET)
_T = "TIMESTAMPTZ '2020-12-12 00:00:00+00'"


def _no_target_spine(inputs, shift_days: int = 0) -> DataFrame:
    return target_spine(inputs["bank_customers"], None, NO_TARGET, RUN_AS_OF, shift_days)


def _named_spine(inputs) -> DataFrame:
    return target_spine(inputs["bank_customers"], inputs["target_store"], MORTGAGE_TARGET)


# --- spines -----------------------------------------------------------------

def target_spine_no_target(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer at the daily run's as-of time, labelled 'no target'."""
    inputs, _ = open_job(spark, folder)
    return _no_target_spine(inputs)


TARGET_SPINE_NO_TARGET_SQL = f"""
SELECT customer_id, 'no target' AS target, {_T} AS "timestamp" FROM bank_customers
"""


def target_spine_shifted(spark: SparkSession, folder: str) -> DataFrame:
    """The 'no target' spine moved back by seven whole UTC days."""
    inputs, _ = open_job(spark, folder)
    return _no_target_spine(inputs, shift_days=7)


TARGET_SPINE_SHIFTED_SQL = f"""
SELECT customer_id, 'no target' AS target, {_T} - INTERVAL 7 DAY AS "timestamp" FROM bank_customers
"""


def target_spine_named(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled moments of the mortgage target, with their own timestamps."""
    inputs, _ = open_job(spark, folder)
    return _named_spine(inputs)


TARGET_SPINE_NAMED_SQL = """
SELECT customer_id, target, "timestamp" FROM target_store WHERE target = 'first_mortgage_payment'
"""


# --- feature groups ---------------------------------------------------------

def customer_email_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Each spine key stamped with the customer's current e-mail, as stored."""
    inputs, _ = open_job(spark, folder)
    return attribute_features(inputs["bank_customers"], _no_target_spine(inputs), ["customer_email"])


CUSTOMER_EMAIL_FEATURE_SQL = f"""
SELECT customer_id, {_T} AS "timestamp", customer_email FROM bank_customers
"""


def product_web_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Product-page visit counts per customer over 14, 30 and 90 days (sparse)."""
    inputs, _ = open_job(spark, folder)
    return visit_counts(inputs["web_visits"], _no_target_spine(inputs), DAILY, dense=False)


def _visit_count_cols(t: str = "t", ts: str = "ts") -> str:
    cols = []
    for w in VISIT_WINDOWS:
        days = int(w[:-1])
        for p in PRODUCTS:
            cols.append(
                f"CAST(sum(CASE WHEN {t} > {ts} - INTERVAL {days} DAY AND {t} <= {ts} "
                f"THEN CAST(contains(lower(url), '{p}') AS INTEGER) END) AS BIGINT) "
                f"AS {p}_web_visits_count_in_last_{w}"
            )
    return ",\n  ".join(cols)


def _tx_sum_cols(t: str = "t", ts: str = "ts") -> str:
    return ",\n  ".join(
        f"sum(CASE WHEN {t} > {ts} - INTERVAL {int(w[:-1])} DAY AND {t} < {ts} THEN amount_czk END) "
        f"AS transactions_sum_amount_in_last_{w}"
        for w in TRANSACTION_WINDOWS
    )


PRODUCT_WEB_VISIT_COUNTS_SQL = f"""
WITH spine AS (SELECT DISTINCT customer_id, {_T} AS ts FROM bank_customers),
j AS (
  SELECT s.customer_id, s.ts, v.visit_timestamp AS t, v.url
  FROM spine s JOIN web_visits v ON v.customer_id = s.customer_id
  WHERE v.visit_timestamp <= s.ts
)
SELECT customer_id, ts AS "timestamp",
  {_visit_count_cols()}
FROM j GROUP BY customer_id, ts
"""


def transaction_sum_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Card amounts per customer over 30, 60 and 90 days, both ends open (sparse)."""
    inputs, _ = open_job(spark, folder)
    return transaction_sums(inputs["card_transactions"], _no_target_spine(inputs), DAILY, dense=False)


TRANSACTION_SUM_AMOUNTS_SQL = f"""
WITH spine AS (SELECT DISTINCT customer_id, {_T} AS ts FROM bank_customers),
j AS (
  SELECT s.customer_id, s.ts, c.process_date AS t, c.amount_czk
  FROM spine s JOIN card_transactions c ON c.customer_id = s.customer_id
  WHERE c.process_date <= s.ts
)
SELECT customer_id, ts AS "timestamp",
  {_tx_sum_cols()}
FROM j GROUP BY customer_id, ts
"""


def transaction_sums_run_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Named-target sums where the run timestamp, not the row's, cuts events."""
    inputs, _ = open_job(spark, folder)
    return transaction_sums(inputs["card_transactions"], _named_spine(inputs), NAMED, dense=False, cutoff=RUN_AS_OF)


TRANSACTION_SUMS_RUN_CUTOFF_SQL = f"""
WITH spine AS (SELECT DISTINCT customer_id, "timestamp" AS ts FROM target_store WHERE target = 'first_mortgage_payment'),
j AS (
  SELECT s.customer_id, s.ts, c.process_date AS t, c.amount_czk
  FROM spine s JOIN card_transactions c ON c.customer_id = s.customer_id
  WHERE c.process_date <= {_T}
)
SELECT customer_id, ts AS "timestamp",
  {_tx_sum_cols()}
FROM j GROUP BY customer_id, ts
"""


def visits_known_at_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit of a customer known at each named-target spine row's time."""
    inputs, _ = open_job(spark, folder)
    spine = _named_spine(inputs).select("customer_id", "timestamp")
    visits = inputs["web_visits"].where(F.col("customer_id").isNotNull() & F.col("visit_timestamp").isNotNull())
    return (
        spine.join(visits, "customer_id", "inner")
        .where(F.col("visit_timestamp") <= F.col("timestamp"))
        .select("customer_id", "timestamp", "visit_timestamp", "url")
    )


VISITS_KNOWN_AT_ASOF_SQL = """
SELECT s.customer_id, s."timestamp", v.visit_timestamp, v.url
FROM target_store s JOIN web_visits v ON v.customer_id = s.customer_id
WHERE s.target = 'first_mortgage_payment' AND v.visit_timestamp <= s."timestamp"
"""


def windowed_custom_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Caller-chosen aggregates per look-back window, computed in one pass.

    Per customer at the daily as-of time: number of card transactions,
    number of refunds, and the smallest and largest amount over 30, 60 and
    90 days (window ends excluded, like the transaction sums).
    """
    inputs, _ = open_job(spark, folder)
    amount = F.col("amount_czk")
    return windowed_agg(
        inputs["card_transactions"],
        _no_target_spine(inputs),
        time_col="process_date",
        windows=TRANSACTION_WINDOWS,
        columns_fn=lambda w: [
            count_windowed(f"transactions_count_in_last_{w}", F.col("transaction_id")),
            sum_windowed(f"refunds_count_in_last_{w}", (amount < 0).cast("int")),
            min_windowed(f"transactions_min_amount_in_last_{w}", amount),
            max_windowed(f"transactions_max_amount_in_last_{w}", amount),
        ],
        closed="neither",
        as_of=RUN_AS_OF,
    )


WINDOWED_CUSTOM_AGGREGATES_SQL = f"""
WITH spine AS (SELECT DISTINCT customer_id, {_T} AS ts FROM bank_customers),
j AS (
  SELECT s.customer_id, s.ts, c.process_date AS t, c.amount_czk, c.transaction_id
  FROM spine s JOIN card_transactions c ON c.customer_id = s.customer_id
  WHERE c.process_date <= s.ts
)
SELECT customer_id, ts AS "timestamp",
""" + ",\n".join(
    f"""  count(CASE WHEN t > ts - INTERVAL {int(w[:-1])} DAY AND t < ts THEN transaction_id END) AS transactions_count_in_last_{w},
  CAST(sum(CASE WHEN t > ts - INTERVAL {int(w[:-1])} DAY AND t < ts THEN CAST(amount_czk < 0 AS INTEGER) END) AS BIGINT) AS refunds_count_in_last_{w},
  min(CASE WHEN t > ts - INTERVAL {int(w[:-1])} DAY AND t < ts THEN amount_czk END) AS transactions_min_amount_in_last_{w},
  max(CASE WHEN t > ts - INTERVAL {int(w[:-1])} DAY AND t < ts THEN amount_czk END) AS transactions_max_amount_in_last_{w}"""
    for w in TRANSACTION_WINDOWS
) + "\nFROM j GROUP BY customer_id, ts\n"


def time_window_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL window functions applied to every card transaction."""
    inputs, _ = open_job(spark, folder)
    register_window_functions(spark)
    publish_view(inputs["card_transactions"], "card_transactions")
    return spark.sql(
        """
        SELECT transaction_id,
          is_time_window(:ts, process_date, '30 days') AS in_window,
          time_windowed_double(amount_czk, :ts, process_date, '30 days') AS amount_in_window,
          time_windowed_long(customer_id, :ts, process_date, '30 days') AS customer_in_window,
          time_windowed_boolean(amount_czk < 0, :ts, process_date, '30 days') AS refund_in_window
        FROM card_transactions
        """,
        args={"ts": RUN_AS_OF},
    )


TIME_WINDOW_SQL_FUNCTIONS_SQL = f"""
SELECT transaction_id,
  (process_date > {_T} - INTERVAL 30 DAY AND process_date < {_T}) AS in_window,
  CASE WHEN process_date > {_T} - INTERVAL 30 DAY AND process_date < {_T} THEN amount_czk END AS amount_in_window,
  CASE WHEN process_date > {_T} - INTERVAL 30 DAY AND process_date < {_T} THEN customer_id END AS customer_in_window,
  CASE WHEN process_date > {_T} - INTERVAL 30 DAY AND process_date < {_T} THEN amount_czk < 0 END AS refund_in_window
FROM card_transactions
"""


# --- product_features table -------------------------------------------------

def _daily_groups(inputs, spine=None):
    spine = spine if spine is not None else _no_target_spine(inputs)
    groups = (WEB_VISITS_GROUP, TRANSACTIONS_GROUP)
    return {g.name: g.compute(inputs, spine, DAILY) for g in groups}, groups


def product_features_sparse_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Visit counts and transaction sums joined into one wide frame, no defaults."""
    inputs, _ = open_job(spark, folder)
    spine = _no_target_spine(inputs)
    frames = {
        WEB_VISITS_GROUP.name: visit_counts(inputs["web_visits"], spine, DAILY, dense=False),
        TRANSACTIONS_GROUP.name: transaction_sums(inputs["card_transactions"], spine, DAILY, dense=False),
    }
    return table_frames(frames, (WEB_VISITS_GROUP, TRANSACTIONS_GROUP), fill=False)["product_features"]


_VISIT_NAMES = WEB_VISITS_GROUP.feature_names()
_TX_NAMES = TRANSACTIONS_GROUP.feature_names()

PRODUCT_FEATURES_SPARSE_ASSEMBLY_SQL = f"""
WITH v AS ({PRODUCT_WEB_VISIT_COUNTS_SQL}), t AS ({TRANSACTION_SUM_AMOUNTS_SQL})
SELECT coalesce(v.customer_id, t.customer_id) AS customer_id, coalesce(v."timestamp", t."timestamp") AS "timestamp",
  {", ".join(f"v.{c}" for c in _VISIT_NAMES)},
  {", ".join(f"t.{c}" for c in _TX_NAMES)}
FROM v FULL OUTER JOIN t ON v.customer_id = t.customer_id AND v."timestamp" = t."timestamp"
"""


def product_features_dense(spark: SparkSession, folder: str) -> DataFrame:
    """The stored form of product_features: every spine key, defaults filled."""
    inputs, _ = open_job(spark, folder)
    frames, groups = _daily_groups(inputs)
    return table_frames(frames, groups)["product_features"]


PRODUCT_FEATURES_DENSE_SQL = f"""
WITH v AS ({PRODUCT_WEB_VISIT_COUNTS_SQL}), t AS ({TRANSACTION_SUM_AMOUNTS_SQL})
SELECT b.customer_id, {_T} AS "timestamp",
  {", ".join(f"coalesce(v.{c}, 0) AS {c}" for c in _VISIT_NAMES)},
  {", ".join(f"coalesce(t.{c}, 0) AS {c}" for c in _TX_NAMES)}
FROM (SELECT DISTINCT customer_id FROM bank_customers) b
LEFT JOIN v ON v.customer_id = b.customer_id
LEFT JOIN t ON t.customer_id = b.customer_id
"""


# --- checks -----------------------------------------------------------------

def customer_email_validity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored e-mails failing the validity pattern; passes at zero."""
    inputs, _ = open_job(spark, folder)
    frame = EMAIL_GROUP.compute(inputs, _no_target_spine(inputs), DAILY)
    report = run_checks(frame, list(EMAIL_GROUP.checks))
    return report.select("check", "column", F.col("value").cast("bigint").alias("value"), "passed")


CUSTOMER_EMAIL_VALIDITY_CHECK_SQL = """
SELECT 'invalid_count(customer_email) = 0' AS "check", 'customer_email' AS "column",
  CAST(count(*) FILTER (WHERE customer_email IS NOT NULL
    AND NOT regexp_full_match(customer_email, '[a-zA-Z0-9.]+@[a-zA-Z0-9.\\-]+')) AS BIGINT) AS value,
  count(*) FILTER (WHERE customer_email IS NOT NULL
    AND NOT regexp_full_match(customer_email, '[a-zA-Z0-9.]+@[a-zA-Z0-9.\\-]+')) = 0 AS passed
FROM bank_customers
"""


def _transaction_group_frame(inputs):
    return TRANSACTIONS_GROUP.compute(inputs, _no_target_spine(inputs), DAILY)


def transaction_missing_percent_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing 30, 60 and 90-day sums against 5, 10 and 15 percent."""
    inputs, _ = open_job(spark, folder)
    checks = [c for c in TRANSACTIONS_GROUP.checks if c.name.startswith("missing_percent")]
    return run_checks(_transaction_group_frame(inputs), checks)


def transaction_average_check(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 30-day sum; the check fails when it is below 5000."""
    inputs, _ = open_job(spark, folder)
    checks = [c for c in TRANSACTIONS_GROUP.checks if c.name.startswith("avg")]
    return run_checks(_transaction_group_frame(inputs), checks)


def transaction_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All four declared checks of the transaction group, from one aggregation."""
    inputs, _ = open_job(spark, folder)
    return run_checks(_transaction_group_frame(inputs), list(TRANSACTIONS_GROUP.checks))


_DENSE_TX = f"""
WITH t AS ({TRANSACTION_SUM_AMOUNTS_SQL})
SELECT b.customer_id, {", ".join(f"t.{c}" for c in _TX_NAMES)}
FROM (SELECT DISTINCT customer_id FROM bank_customers) b LEFT JOIN t ON t.customer_id = b.customer_id
"""

_MISSING = [(w, p) for w, p in zip(TRANSACTION_WINDOWS, (5, 10, 15))]

TRANSACTION_MISSING_PERCENT_CHECKS_SQL = f"WITH d AS ({_DENSE_TX})\n" + "\nUNION ALL\n".join(
    f"""SELECT 'missing_percent(transactions_sum_amount_in_last_{w}) < {p}%' AS "check",
  'transactions_sum_amount_in_last_{w}' AS "column",
  100.0 * count(*) FILTER (WHERE transactions_sum_amount_in_last_{w} IS NULL) / nullif(count(*), 0) AS value,
  coalesce(100.0 * count(*) FILTER (WHERE transactions_sum_amount_in_last_{w} IS NULL) / nullif(count(*), 0) < {p}, false) AS passed
FROM d"""
    for w, p in _MISSING
)

TRANSACTION_AVERAGE_CHECK_SQL = f"""
WITH d AS ({_DENSE_TX})
SELECT 'avg(transactions_sum_amount_in_last_30d)' AS "check", 'transactions_sum_amount_in_last_30d' AS "column",
  avg(transactions_sum_amount_in_last_30d) AS value,
  coalesce(NOT (avg(transactions_sum_amount_in_last_30d) < 5000), false) AS passed
FROM d
"""

TRANSACTION_QUALITY_REPORT_SQL = (
    f"SELECT * FROM ({TRANSACTION_MISSING_PERCENT_CHECKS_SQL}) UNION ALL SELECT * FROM ({TRANSACTION_AVERAGE_CHECK_SQL})"
)


# --- metadata, dry run and runs ---------------------------------------------

def feature_metadata_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One metadata row per concrete customer feature, upserted into the catalog."""
    inputs, store = open_job(spark, folder, "feature-metadata")
    result = dry_run(spark, inputs, DAILY)
    metadata = feature_metadata(spark, result.groups, (EMAIL_GROUP, WEB_VISITS_GROUP, TRANSACTIONS_GROUP))
    return upsert_metadata(store, EMAIL_GROUP.entity, metadata)


def feature_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The product_features frame of a dry run; nothing is stored.

    The run's other outputs (simple_features, metadata rows, check reports)
    are on the :class:`~tidemark.plans.feature_runs.RunResult` that
    :func:`~tidemark.plans.feature_runs.dry_run` returns.
    """
    inputs, _ = open_job(spark, folder)
    return dry_run(spark, inputs, DAILY).tables["product_features"]


def materialize_features_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run's check report; the run stores only if every check passes."""
    inputs, store = open_job(spark, folder, "feature-run")
    result = materialize(spark, store, inputs, DAILY)
    return result.report


def materialize_features_named_target(spark: SparkSession, folder: str) -> DataFrame:
    """Product features at each labelled mortgage moment, defaults filled.

    The rows are stored into history only if the group checks pass.
    """
    inputs, store = open_job(spark, folder, "feature-run-named")
    result = materialize(spark, store, inputs, NAMED, groups=(WEB_VISITS_GROUP, TRANSACTIONS_GROUP))
    return result.tables["product_features"]


MATERIALIZE_FEATURES_NAMED_TARGET_SQL = f"""
WITH spine AS (SELECT DISTINCT customer_id, "timestamp" AS ts FROM target_store WHERE target = 'first_mortgage_payment'),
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
  {", ".join(f"coalesce(v.{c}, 0) AS {c}" for c in _VISIT_NAMES)},
  {", ".join(f"coalesce(t.{c}, 0) AS {c}" for c in _TX_NAMES)}
FROM spine s
LEFT JOIN v ON v.customer_id = s.customer_id AND v.ts = s.ts
LEFT JOIN t ON t.customer_id = s.customer_id AND t.ts = s.ts
"""


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share and mean of every customer feature on each day of a month, before anything is stored."""
    inputs, _ = open_job(spark, folder)
    dates = backfill_dates()
    spine = dated_spine(inputs["bank_customers"], dates)
    params = RunParams("drift", midnight_times=True, as_of_times=tuple(dates))
    reports = [drift_report(g.compute(inputs, spine, params), g.feature_names()) for g in CUSTOMER_GROUPS]
    return reduce(DataFrame.unionByName, reports)


def feature_run_selected_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run of the visit counts alone; returns the customers' stored snapshot."""
    inputs, store = open_job(spark, folder, "selected-groups")
    materialize(spark, store, inputs, DAILY, (WEB_VISITS_GROUP,), raise_on_failure=True)
    return store.read(CUSTOMER.latest_table).select("customer_id", "timestamp", *WEB_VISITS_GROUP.feature_names())


def feature_target_separation(spark: SparkSession, folder: str) -> DataFrame:
    """How well each product feature tells customers who reach a target from all others.

    Positives are all labelled moments, computed in one run; negatives are the
    daily run's customers without the target.
    """
    inputs, _ = open_job(spark, folder)
    groups = (WEB_VISITS_GROUP, TRANSACTIONS_GROUP)
    targets = inputs["target_store"].select("customer_id", "target", "timestamp").distinct()
    moments = targets.where(F.col("timestamp").isNotNull())

    def features(spine: DataFrame, params: RunParams) -> DataFrame:
        wide = table_frames(compute_groups(inputs, spine, params, groups), groups)["product_features"]
        return wide.withColumns({f: F.round(f, 2) for f in TRANSACTIONS_GROUP.feature_names()})

    reached = features(moments, with_time_range(RunParams("all targets"), moments))
    positives = moments.join(reached, ["customer_id", "timestamp"])
    population = features(run_spine(inputs, DAILY), DAILY)
    return target_separation(positives, population, targets, [f for g in groups for f in g.feature_names()])


_SEPARATION_FEATURES = [n for g in (WEB_VISITS_GROUP, TRANSACTIONS_GROUP) for n in g.feature_names()]

FEATURE_TARGET_SEPARATION_SQL = f"""
WITH spine AS (SELECT DISTINCT customer_id, "timestamp" AS ts FROM target_store WHERE "timestamp" IS NOT NULL),
jv AS (SELECT s.customer_id, s.ts, v.visit_timestamp AS t, v.url FROM spine s JOIN web_visits v USING (customer_id) WHERE v.visit_timestamp <= s.ts),
v AS (SELECT customer_id, ts, {_visit_count_cols()} FROM jv GROUP BY customer_id, ts),
jt AS (SELECT s.customer_id, s.ts, c.process_date AS t, c.amount_czk FROM spine s JOIN card_transactions c USING (customer_id) WHERE c.process_date <= s.ts),
t AS (SELECT customer_id, ts, {_tx_sum_cols()} FROM jt GROUP BY customer_id, ts),
reached AS (SELECT * FROM (SELECT DISTINCT customer_id, target, "timestamp" AS ts FROM target_store) LEFT JOIN v USING (customer_id, ts) LEFT JOIN t USING (customer_id, ts)),
pos AS (
  SELECT target, unnest({_SEPARATION_FEATURES}) AS feature, unnest([{", ".join(f"round(coalesce({f}, 0), 2)" for f in _SEPARATION_FEATURES)}]) AS value
  FROM reached WHERE ts IS NOT NULL
),
daily AS (
  SELECT customer_id, unnest({_SEPARATION_FEATURES}) AS feature, unnest([{", ".join(f"round({f}, 2)" for f in _SEPARATION_FEATURES)}]) AS value
  FROM ({PRODUCT_FEATURES_DENSE_SQL})
),
kinds AS (SELECT DISTINCT target FROM target_store),
neg AS (
  SELECT k.target, d.feature, d.value FROM kinds k CROSS JOIN daily d
  WHERE NOT EXISTS (FROM target_store s WHERE s.target = k.target AND s.customer_id = d.customer_id)
),
won AS (
  SELECT target, feature, avg(CASE WHEN p.value > n.value THEN 1.0 WHEN p.value = n.value THEN 0.5 ELSE 0.0 END) AS auc
  FROM pos p JOIN neg n USING (target, feature) GROUP BY target, feature
),
p AS (SELECT target, feature, count(*) AS n, avg(value) AS mean FROM pos GROUP BY ALL),
n AS (SELECT target, feature, count(*) AS n, avg(value) AS mean FROM neg GROUP BY ALL)
SELECT k.target, f.feature, coalesce(p.n, 0) AS positives, coalesce(n.n, 0) AS negatives,
  p.mean AS positive_mean, n.mean AS negative_mean, auc
FROM kinds k CROSS JOIN (SELECT unnest({_SEPARATION_FEATURES}) AS feature) f
LEFT JOIN p USING (target, feature) LEFT JOIN n USING (target, feature) LEFT JOIN won USING (target, feature)
"""
