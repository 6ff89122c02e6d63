"""Quality checks: pattern counts, missing shares, averages, one-pass reports."""

from tidemark.functions.text import EMAIL_VALID_PATTERN
from tidemark.operators.quality import AverageFailsBelow, InvalidCount, MissingPercent, run_checks


def _report(df, checks):
    return {r.check: (r.value, r.passed) for r in run_checks(df, checks).collect()}


def test_invalid_email_count(spark):
    # Made-up addresses for the test, including invalid ones on purpose.
    values = ["a.b@x.cz", "a_b@x.cz", "a+b@x.cz", "invalid_email", None, " a@x.cz", "a@x-y.cz", "ab@x.cz\n"]
    df = spark.createDataFrame([(v,) for v in values], "customer_email string")
    value, passed = _report(df, [InvalidCount("customer_email", EMAIL_VALID_PATTERN)])["invalid_count(customer_email) = 0"]
    assert value == 5 and passed is False


def test_missing_percent_and_average(spark):
    rows = [(None,)] + [(5000.0,)] * 19
    df = spark.createDataFrame(rows, "v double")
    report = _report(df, [MissingPercent("v", 5), MissingPercent("v", 10), AverageFailsBelow("v", 5000)])
    assert report["missing_percent(v) < 5%"] == (5.0, False)
    assert report["missing_percent(v) < 10%"] == (5.0, True)
    assert report["avg(v)"] == (5000.0, True)


def test_empty_group_fails(spark):
    df = spark.createDataFrame([], "v double")
    report = _report(df, [MissingPercent("v", 5), AverageFailsBelow("v", 1)])
    assert report["missing_percent(v) < 5%"] == (None, False)
    assert report["avg(v)"] == (None, False)
