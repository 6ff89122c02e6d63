"""Segments, display names, enrichment, CSV round trips and payloads."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.segments import attach_display_names, enrich, segment_sizes, stack_segments
from tidemark.plans.exports import Destination, ExportSpec, audience_payload
from tidemark.plans.upsell import evaluate_segments
from tidemark.sources.csv_export import read_export, write_export


def test_investment_segment_threshold_and_no_dedup(spark):
    customers = spark.createDataFrame([(1, 2), (2, 0)], "customer_id bigint, investice_web_visits_count_in_last_30d bigint")
    accounts = spark.createDataFrame(
        [(10, 1, 149999.99), (11, 1, 150000.0), (12, 1, 200000.0), (13, 1, None), (14, 2, 900000.0)],
        "account_id bigint, customer_id bigint, incoming_transactions_sum_amount_in_last_90d double",
    )
    seg = evaluate_segments(spark, customers, accounts, ["customer_account_investment_interest"])
    assert sorted(r.account_id for r in seg["customer_account_investment_interest"].collect()) == [11, 12]


def test_display_names_keep_empty_and_unnamed_segments(spark):
    a = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    b = spark.createDataFrame([(1,)], "customer_id bigint")
    empty = a.limit(0)
    stacked = stack_segments({"s1": a, "s2": b, "s3": empty, "unnamed": b})
    out = attach_display_names(spark, stacked, {"s1": "One", "s2": "Two", "s3": "Three"})
    rows = [(r.name, r.segment, r.customer_id) for r in out.collect()]
    assert out.columns == ["name", "segment", "customer_id"]
    assert sorted(rows, key=str) == sorted(
        [("One", "s1", 1), ("One", "s1", 2), ("Two", "s2", 1), ("Three", "s3", None), (None, "unnamed", 1)], key=str
    )


def test_enrich_never_loses_members(spark):
    members = spark.createDataFrame([("s", 1, 10), ("s", 9, 90)], "segment string, customer_id bigint, account_id bigint")
    customers = spark.createDataFrame([(1, "x@y.cz")], "customer_id bigint, customer_email string")
    accounts = spark.createDataFrame([(10, "czk")], "account_id bigint, currency string")
    out = enrich(members, {"customer": (customers, "customer_id", ("customer_email",)), "account": (accounts, "account_id", ("currency",))})
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("s", 1, 10, "x@y.cz", "czk"), ("s", 9, 90, None, None)], key=str
    )
    with pytest.raises(ValueError):
        enrich(members.drop("account_id"), {"account": (accounts, "account_id", ("currency",))})


def test_csv_round_trip_is_exact(spark, workdir):
    # Made-up export rows with awkward values: commas, quotes, spaces, empty and NULL.
    rows = [
        ("Interested, really", "s", 1, ' "quoted" , a@b.cz '),
        ("n", "s", None, ""),
        ("n", "s", 3, None),
        ("n", "s", 9007199254740993, "tab\there"),
    ]
    schema = "name string, segment string, customer_id bigint, customer_email string"
    df = spark.createDataFrame(rows, schema)
    write_export(df, f"{workdir}/e.csv")
    back = read_export(spark, f"{workdir}/e.csv", schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    write_export(df.limit(1), f"{workdir}/e.csv")
    assert read_export(spark, f"{workdir}/e.csv", schema).count() == 1


def test_audience_payload_mapping_and_id(spark):
    members = spark.createDataFrame([("s", 1, "A@b.cz ")], "segment string, customer_id bigint, customer_email string")
    dest = Destination("fb", "audience_payload", (("customer", ("customer_email",)),), mapping=(("email", "customer_email"),))
    spec = ExportSpec("uc", "upsell_uc_loan_interest", "fb", (("s", "S"),))
    row = audience_payload(spec, members, dest).collect()[0]
    assert row.asDict() == {
        "email": "A@b.cz ",
        "segment": "s",
        "customer_id": 1,
        "export_title": "upsell_uc_loan_interest",
        "export_id": "3c966cedd024421d85e5b447fa42808a",
    }


def test_segment_sizes_exact_zero_and_close(spark):
    members = spark.range(5000).select(F.lit("big").alias("segment"), F.col("id").alias("customer_id"))
    sizes = {r.segment: r.estimated_customers for r in segment_sizes(members, ["big", "none"]).collect()}
    assert sizes["none"] == 0.0
    assert abs(sizes["big"] - 5000) / 5000 < 0.05
