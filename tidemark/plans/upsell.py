"""The upsell use case: its segments, destinations and exports.

Segments are ids whose features in the latest snapshots reach a least value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.segments import filter_segment
from tidemark.plans.exports import Destination, ExportSpec

USE_CASE = "upsell_uc"

# Least value that a snapshot's feature must have for its id to be a member.
LEAST_VISITS = {
    "customer_loan_interest": ("pujcky_web_visits_count_in_last_30d", 1),
    "customer_mortgage_interest": ("hypoteky_web_visits_count_in_last_30d", 1),
}
INVESTMENT_SEGMENT = "customer_account_investment_interest"
INVESTMENT_VISITS = ("investice_web_visits_count_in_last_30d", 1)
INVESTMENT_INCOMING = ("incoming_transactions_sum_amount_in_last_90d", 150_000)


def _at_least(snapshot: DataFrame, rule: tuple[str, float], ids: list[str]) -> DataFrame:
    return filter_segment(snapshot, F.col(rule[0]) >= rule[1], ids)


def investment_interest(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with enough incoming money whose owner looked at investments."""
    visitors = _at_least(customers, INVESTMENT_VISITS, ["customer_id"])
    return _at_least(accounts, INVESTMENT_INCOMING, ["customer_id", "account_id"]).join(visitors, "customer_id")


def non_members(customers: DataFrame, segments: Sequence[str]) -> DataFrame:
    """``segment, customer_id`` of the snapshot's customers who are not in a segment of :data:`LEAST_VISITS`."""

    def missing(segment: str):
        feature, least = LEAST_VISITS[segment]
        return F.when(~F.coalesce(F.col(feature) >= least, F.lit(False)), F.lit(segment))

    return customers.select(F.explode(F.array_compact(F.array(*map(missing, segments)))).alias("segment"), "customer_id")


# Where exports go and which entity attributes they carry.
DESTINATIONS = {
    "email_currency_csv_dbfs_export": Destination(
        "email_currency_csv_dbfs_export",
        "csv",
        (("customer", ("customer_email",)), ("account", ("currency",))),
        path="use_cases",
    ),
    "email_csv_dbfs_export": Destination(
        "email_csv_dbfs_export", "csv", (("customer", ("customer_email",)),), path="use_cases"
    ),
    "sfmc_export": Destination(
        "sfmc_export",
        "audience_payload",
        (("customer", ("customer_email",)), ("account", ("currency",))),
        mapping=(("subscriber_key", "customer_email"),),
    ),
    "fb_export": Destination(
        "fb_export", "audience_payload", (("customer", ("customer_email",)),), mapping=(("email", "customer_email"),)
    ),
}

# The use case's exports: destination and segments with display names.
EXPORTS = {
    "upsell_uc_investment_interest": ExportSpec(
        USE_CASE,
        "upsell_uc_investment_interest",
        "email_currency_csv_dbfs_export",
        (("customer_account_investment_interest", "Interested in investment"),),
    ),
    "upsell_uc_loan_interest": ExportSpec(
        USE_CASE,
        "upsell_uc_loan_interest",
        "email_csv_dbfs_export",
        (("customer_loan_interest", "Interested in loan"), ("customer_mortgage_interest", "Interested in mortgages")),
    ),
}


def evaluate_segments(
    spark: SparkSession, customer_latest: DataFrame, account_latest: DataFrame, keys=None
) -> dict[str, DataFrame]:
    """Members of the use case's segments, all or those of ``keys``, from the two snapshots."""

    def members(key: str) -> DataFrame:
        if key == INVESTMENT_SEGMENT:
            return investment_interest(customer_latest, account_latest)
        return _at_least(customer_latest, LEAST_VISITS[key], ["customer_id"])

    return {key: members(key) for key in keys or [*LEAST_VISITS, INVESTMENT_SEGMENT]}


def with_destination(spec: ExportSpec, destination: str) -> ExportSpec:
    return ExportSpec(spec.use_case, spec.name, destination, spec.segments)
