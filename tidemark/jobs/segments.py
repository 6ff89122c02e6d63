"""Segment jobs over the customer and account snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import RUN_AS_OF, backfill_dates, open_job
from tidemark.models.scoring import SCORE_COLUMN, UniformInterestScorer
from tidemark.operators.assemble import fill_defaults
from tidemark.operators.history import latest_snapshot
from tidemark.operators.segments import (
    attach_display_names,
    enrich,
    segment_sizes,
    sql_segment,
    stack_segments,
    target_conversion,
)
from tidemark.operators.spine import NO_TARGET, target_spine
from tidemark.plans.customer_features import ACCOUNT, CUSTOMER, CUSTOMER_GROUPS, EMAIL_GROUP
from tidemark.plans.feature_runs import backfill, compute_groups, read_feature_table
from tidemark.plans.specs import RunParams
from tidemark.plans.upsell import EXPORTS, LEAST_VISITS, evaluate_segments
from tidemark.sources.tables import TableStore


def customer_snapshot(inputs, groups=CUSTOMER_GROUPS, as_of=RUN_AS_OF) -> DataFrame:
    """The customer snapshot as a daily run leaves it: its groups' newest rows."""
    spine = target_spine(inputs["bank_customers"], None, NO_TARGET, as_of)
    frames = compute_groups(inputs, spine, RunParams(NO_TARGET, as_of), groups)
    filled = [fill_defaults(frames[g.name], g.defaults()) for g in groups]
    return latest_snapshot(filled, CUSTOMER.id_column)


def stored_snapshot(store: TableStore, inputs) -> DataFrame:
    """The store's latest customer snapshot, left there by a daily run if it has none."""
    if not store.has_rows(CUSTOMER.latest_table):
        return store.overwrite(customer_snapshot(inputs), CUSTOMER.latest_table)
    return store.read(CUSTOMER.latest_table)


def _segments(spark: SparkSession, inputs, store: TableStore, keys=None) -> dict[str, DataFrame]:
    return evaluate_segments(spark, stored_snapshot(store, inputs), inputs["account_features"], keys)


def register_account_features(spark: SparkSession, folder: str) -> DataFrame:
    """Store the precomputed account snapshot and its metadata for the account entity."""
    inputs, store = open_job(spark, folder, "register-accounts")
    store.overwrite(inputs["account_metadata"], ACCOUNT.metadata_table)
    return store.overwrite(inputs["account_features"], ACCOUNT.latest_table)


REGISTER_ACCOUNT_FEATURES_SQL = "SELECT * FROM account_features"


def loan_interest_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with loan-page visits in the last 30 days."""
    inputs, store = open_job(spark, folder, "loan-interest-segment")
    return _segments(spark, inputs, store, ["customer_loan_interest"])["customer_loan_interest"]


def mortgage_interest_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with mortgage-page visits in the last 30 days."""
    inputs, store = open_job(spark, folder, "mortgage-interest-segment")
    return _segments(spark, inputs, store, ["customer_mortgage_interest"])["customer_mortgage_interest"]


def investment_interest_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Investment-page visitors with a qualifying account; one row per account."""
    inputs, store = open_job(spark, folder, "investment-interest-segment")
    key = "customer_account_investment_interest"
    return _segments(spark, inputs, store, [key])[key]


def stacked_export_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The loan export's two segments stacked and tagged with their keys."""
    inputs, store = open_job(spark, folder, "stacked-export-segments")
    spec = EXPORTS["upsell_uc_loan_interest"]
    segs = _segments(spark, inputs, store, [k for k, _ in spec.segments])
    return stack_segments(segs)


# A third configured segment of the loan export, used to show that a segment
# without members still gets its row of the display-name table.
CARD_INTEREST = ("customer_card_interest", "Interested in cards")


def segment_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display names attached with full matching on the segment key."""
    inputs, store = open_job(spark, folder, "segment-display-names")
    spec = EXPORTS["upsell_uc_loan_interest"]
    segs = _segments(spark, inputs, store, [k for k, _ in spec.segments])
    segs[CARD_INTEREST[0]] = segs["customer_loan_interest"].limit(0)
    names = {**spec.segment_names, CARD_INTEREST[0]: CARD_INTEREST[1]}
    return attach_display_names(spark, stack_segments(segs), names)


def _investment_members(spark, inputs, store):
    key = "customer_account_investment_interest"
    snapshot = stored_snapshot(store, inputs)
    segs = evaluate_segments(spark, snapshot, inputs["account_features"], [key])
    members = stack_segments(segs)
    return enrich(
        members,
        {
            "customer": (snapshot, "customer_id", ("customer_email",)),
            "account": (inputs["account_features"], "account_id", ("currency",)),
        },
    )


def export_attribute_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Investment members with the customer's e-mail and the account's currency."""
    inputs, store = open_job(spark, folder, "export-attribute-enrichment")
    return _investment_members(spark, inputs, store)


def investment_audience_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Investment audience per stored currency: member rows and distinct customers."""
    inputs, store = open_job(spark, folder, "investment-audience-by-currency")
    return (
        _investment_members(spark, inputs, store)
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("accounts"), F.countDistinct("customer_id").alias("customers"))
    )


def segment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in both the loan and the mortgage segments, with both counts."""
    inputs, store = open_job(spark, folder, "segment-overlap")
    snapshot = stored_snapshot(store, inputs)
    segs = evaluate_segments(spark, snapshot, inputs["account_features"], ["customer_loan_interest", "customer_mortgage_interest"])
    both = segs["customer_loan_interest"].join(segs["customer_mortgage_interest"], "customer_id", "left_semi")
    return both.join(snapshot, "customer_id", "inner").select(
        "customer_id", "pujcky_web_visits_count_in_last_30d", "hypoteky_web_visits_count_in_last_30d"
    )


def segment_size_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per configured segment, from mergeable sketches."""
    inputs, store = open_job(spark, folder, "segment-size-estimates")
    keys = ["customer_loan_interest", "customer_mortgage_interest", "customer_account_investment_interest"]
    segs = _segments(spark, inputs, store, keys)
    stacked = stack_segments({k: segs[k].select("customer_id") for k in keys})
    return segment_sizes(stacked, keys)


def segment_size_by_asof_date(spark: SparkSession, folder: str) -> DataFrame:
    """Loan and mortgage segment sizes on each backfilled day."""
    inputs, store = open_job(spark, folder, "segment-sizes-by-date")
    backfill(spark, store, inputs, backfill_dates(), CUSTOMER_GROUPS)
    history = read_feature_table(store, CUSTOMER, "product_features")
    sizes = history.groupBy("timestamp").agg(
        F.count_if(F.col("pujcky_web_visits_count_in_last_30d") > 0).alias("customer_loan_interest"),
        F.count_if(F.col("hypoteky_web_visits_count_in_last_30d") > 0).alias("customer_mortgage_interest"),
    )
    return sizes.select(
        "timestamp",
        F.inline(
            F.array(
                F.struct(F.lit("customer_loan_interest").alias("segment"), F.col("customer_loan_interest").alias("members")),
                F.struct(
                    F.lit("customer_mortgage_interest").alias("segment"), F.col("customer_mortgage_interest").alias("members")
                ),
            )
        ),
    )


def segment_target_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who reach each target within 14 days: segment members against all others, per backfilled day."""
    inputs, store = open_job(spark, folder, "segment-conversion")
    backfill(spark, store, inputs, backfill_dates(), CUSTOMER_GROUPS)
    history = read_feature_table(store, CUSTOMER, "product_features")
    members = {key: F.col(feature) >= least for key, (feature, least) in LEAST_VISITS.items()}
    return target_conversion(history, inputs["target_store"], members, backfill_dates(), within_days=14)


# An analyst's segment: customers with an e-mail on file who hold a CZK
# account (any letter case) with at least 100,000 incoming over 90 days.
ANALYST_SEGMENT_SQL = """
SELECT c.customer_id, a.account_id, c.customer_email, a.incoming_transactions_sum_amount_in_last_90d
FROM features_customer_latest AS c
JOIN features_account_latest AS a ON a.customer_id = c.customer_id
WHERE c.customer_email IS NOT NULL
  AND upper(a.currency) = 'CZK'
  AND a.incoming_transactions_sum_amount_in_last_90d >= 100000
"""


def user_sql_segment(spark: SparkSession, folder: str) -> DataFrame:
    """A segment given as SQL text against the entities' latest snapshots."""
    inputs, _ = open_job(spark, folder)
    email = customer_snapshot(inputs, (EMAIL_GROUP,))
    views = {"features_customer_latest": email, "features_account_latest": inputs["account_features"]}
    return sql_segment(spark, ANALYST_SEGMENT_SQL, views)


USER_SQL_SEGMENT_SQL = """
SELECT c.customer_id, a.account_id, c.customer_email, a.incoming_transactions_sum_amount_in_last_90d
FROM bank_customers AS c
JOIN account_features AS a ON a.customer_id = c.customer_id
WHERE c.customer_email IS NOT NULL
  AND upper(a.currency) = 'CZK'
  AND a.incoming_transactions_sum_amount_in_last_90d >= 100000
"""


def mortgage_interest_batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mortgage-interest score of every snapshot customer."""
    inputs, store = open_job(spark, folder, "mortgage-interest-batch-score")
    scored = UniformInterestScorer().transform(stored_snapshot(store, inputs))
    return scored.select("customer_id", SCORE_COLUMN)


MORTGAGE_INTEREST_BATCH_SCORE_SQL = """
SELECT customer_id,
  CAST(('0x' || substr(md5('10:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0
    AS ai_user_interested_in_mortgage_estimation
FROM bank_customers
"""


# --- DuckDB statements of what the deterministic segment jobs return --------

def _snapshot_sql() -> str:
    from tidemark.jobs.history import _ONE_DAY, _dense_at

    return f"""(SELECT d.*, b.customer_email FROM ({_dense_at(_ONE_DAY)}) d
  JOIN bank_customers b ON b.customer_id = d.customer_id)"""


_SNAP = _snapshot_sql()

LOAN_INTEREST_SEGMENT_SQL = f"SELECT customer_id FROM {_SNAP} WHERE pujcky_web_visits_count_in_last_30d > 0"
MORTGAGE_INTEREST_SEGMENT_SQL = f"SELECT customer_id FROM {_SNAP} WHERE hypoteky_web_visits_count_in_last_30d > 0"
INVESTMENT_INTEREST_SEGMENT_SQL = f"""
SELECT customer_id, account_id FROM account_features
WHERE incoming_transactions_sum_amount_in_last_90d >= 150000
  AND customer_id IN (SELECT customer_id FROM {_SNAP} WHERE investice_web_visits_count_in_last_30d > 0)
"""
STACKED_EXPORT_SEGMENTS_SQL = f"""
SELECT 'customer_loan_interest' AS segment, customer_id FROM ({LOAN_INTEREST_SEGMENT_SQL})
UNION ALL
SELECT 'customer_mortgage_interest' AS segment, customer_id FROM ({MORTGAGE_INTEREST_SEGMENT_SQL})
"""
SEGMENT_DISPLAY_NAMES_SQL = f"""
SELECT CASE segment WHEN 'customer_loan_interest' THEN 'Interested in loan'
  ELSE 'Interested in mortgages' END AS name, segment, customer_id
FROM ({STACKED_EXPORT_SEGMENTS_SQL})
UNION ALL SELECT 'Interested in cards', 'customer_card_interest', NULL
"""
EXPORT_ATTRIBUTE_ENRICHMENT_SQL = f"""
SELECT 'customer_account_investment_interest' AS segment, s.customer_id, s.account_id, b.customer_email, a.currency
FROM ({INVESTMENT_INTEREST_SEGMENT_SQL}) s
LEFT JOIN bank_customers b ON b.customer_id = s.customer_id
LEFT JOIN account_features a ON a.account_id = s.account_id
"""
INVESTMENT_AUDIENCE_BY_CURRENCY_SQL = f"""
SELECT currency, count(*) AS accounts, count(DISTINCT customer_id) AS customers
FROM ({EXPORT_ATTRIBUTE_ENRICHMENT_SQL}) GROUP BY currency
"""
SEGMENT_OVERLAP_SQL = f"""
SELECT customer_id, pujcky_web_visits_count_in_last_30d, hypoteky_web_visits_count_in_last_30d
FROM {_SNAP} WHERE pujcky_web_visits_count_in_last_30d > 0 AND hypoteky_web_visits_count_in_last_30d > 0
"""


def _by_date_sql() -> str:
    from tidemark.jobs.history import _MONTH, _dense_at

    return f"""
WITH h AS ({_dense_at(_MONTH)})
SELECT "timestamp", 'customer_loan_interest' AS segment, count(*) FILTER (WHERE pujcky_web_visits_count_in_last_30d > 0) AS members
FROM h GROUP BY "timestamp"
UNION ALL
SELECT "timestamp", 'customer_mortgage_interest', count(*) FILTER (WHERE hypoteky_web_visits_count_in_last_30d > 0)
FROM h GROUP BY "timestamp"
"""


SEGMENT_SIZE_BY_ASOF_DATE_SQL = _by_date_sql()


def _conversion_sql() -> str:
    from tidemark.jobs.history import _MONTH, _dense_at

    return f"""
WITH h AS ({_dense_at(_MONTH)}),
s AS (
  SELECT customer_id, "timestamp", 'customer_loan_interest' AS segment, pujcky_web_visits_count_in_last_30d > 0 AS member FROM h
  UNION ALL
  SELECT customer_id, "timestamp", 'customer_mortgage_interest', hypoteky_web_visits_count_in_last_30d > 0 FROM h
),
r AS (
  SELECT s.*, k.target, EXISTS (
    SELECT 1 FROM target_store t WHERE t.customer_id = s.customer_id AND t.target = k.target
      AND t."timestamp" > s."timestamp" AND t."timestamp" <= s."timestamp" + INTERVAL 14 DAY) AS reached
  FROM s CROSS JOIN (SELECT DISTINCT target FROM target_store) k
)
SELECT "timestamp", segment, target,
  count(*) FILTER (WHERE member) AS members, count(*) FILTER (WHERE member AND reached) AS members_reached,
  count(*) FILTER (WHERE NOT member) AS others, count(*) FILTER (WHERE NOT member AND reached) AS others_reached
FROM r GROUP BY "timestamp", segment, target
"""


SEGMENT_TARGET_CONVERSION_SQL = _conversion_sql()
