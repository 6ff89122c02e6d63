"""Drift figures, membership changes and target conversion on rows made up for the tests."""

from pyspark.sql import functions as F

from tests.helpers import utc
from tidemark.models.scoring import SCORE_COLUMN, TrainedInterestScorer
from tidemark.models.training import fit_interest_model
from tidemark.operators.quality import drift_report
from tidemark.operators.segments import membership_changes, target_conversion
from tidemark.streaming.visits import mortgage_alerts, start_sink, visit_stream

DAY, NEXT = utc(2024, 1, 1), utc(2024, 1, 2)


def test_drift_counts_missing_values_and_ignores_them_in_means(spark):
    rows = [(1, DAY, 0, "", 2.0), (2, DAY, None, None, None), (1, NEXT, None, "x", None)]
    frame = spark.createDataFrame(rows, "customer_id bigint, timestamp timestamp, n bigint, mail string, s double")
    got = {(r.timestamp.day, r.feature): (r.missing_percent, r.mean) for r in drift_report(frame, ["n", "mail", "s"]).collect()}
    assert got == {
        (1, "n"): (50.0, 0.0),
        (1, "mail"): (50.0, None),
        (1, "s"): (50.0, 2.0),
        (2, "n"): (100.0, None),
        (2, "mail"): (0.0, None),
        (2, "s"): (100.0, None),
    }


def test_membership_changes_count_customers_once(spark):
    rows = [("r1", "a", 1), ("r1", "a", 2), ("r2", "a", 2), ("r2", "a", 3), ("r2", "a", 3), ("r2", "b", 1), ("r2", "b", None), ("r3", "a", 9)]
    stored = spark.createDataFrame([("uc", "x", *r) for r in rows], "use_case string, export_name string, run_id string, segment string, customer_id bigint")
    changes = lambda a, b: {(r.segment, r.customer_id, r.change) for r in membership_changes(stored, a, b).collect()}
    assert changes("r1", "r2") == {("a", 1, "left"), ("a", 3, "entered"), ("b", 1, "entered")}
    assert changes("r2", "r1") == {("a", 1, "entered"), ("a", 3, "left"), ("b", 1, "left")}


def test_conversion_counts_later_targets_within_reach(spark):
    history = spark.createDataFrame([(1, DAY, 5), (2, DAY, 0), (3, DAY, None), (1, NEXT, 0)], "customer_id bigint, timestamp timestamp, v bigint")
    targets = spark.createDataFrame(
        [(1, "loan", DAY), (2, "loan", utc(2024, 1, 15)), (2, "loan", NEXT), (3, "loan", utc(2024, 1, 15, 0, 0, 1)), (1, "Loan", NEXT), (1, "gone", None), (8, "loan", NEXT)],
        "customer_id bigint, target string, timestamp timestamp",
    )
    got = target_conversion(history, targets, {"seg": F.col("v") > 0}, [DAY, NEXT], within_days=14)
    assert {(r.timestamp.day, r.target): tuple(r[3:]) for r in got.collect()} == {
        (1, "loan"): (1, 0, 2, 1),
        (1, "Loan"): (1, 1, 2, 0),
        (1, "gone"): (1, 0, 2, 0),
        (2, "loan"): (0, 0, 1, 0),
        (2, "Loan"): (0, 0, 1, 0),
        (2, "gone"): (0, 0, 1, 0),
    }
    assert target_conversion(history, targets.limit(0), {"seg": F.col("v") > 0}, [DAY], 14).count() == 0


def test_saved_model_scores_alerts(spark, workdir):
    rows = spark.createDataFrame([(i, float(i % 2), float(i % 2)) for i in range(40)], "customer_id bigint, seen double, label double")
    fit_interest_model(rows, ["seen"]).write().save(f"{workdir}/model")
    scorer = TrainedInterestScorer.load(f"{workdir}/model")
    scored = scorer.transform(rows.drop("label"))
    assert scored.columns == ["customer_id", "seen", SCORE_COLUMN]
    visits = spark.createDataFrame([(i, DAY, "/hypoteky") for i in (4, 5)], "customer_id bigint, visit_timestamp timestamp, url string")
    visits.write.parquet(f"{workdir}/landing")
    alerts = mortgage_alerts(visit_stream(spark, f"{workdir}/landing"), rows.drop("label"), scorer)
    start_sink(alerts, f"{workdir}/sink", f"{workdir}/progress").awaitTermination()
    assert [r.customer_id for r in spark.read.parquet(f"{workdir}/sink").collect()] == [5]
