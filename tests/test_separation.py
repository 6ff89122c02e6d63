"""Target separation against all pairs, on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import utc
from tidemark.operators.separation import target_separation
from tidemark.operators.windowed import sum_windowed, windowed_agg


def pairs_won(pos, neg):
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg)) if pos and neg else None


@pytest.mark.parametrize("bins", [2, 64])
def test_auc_equals_all_pairs(spark, bins):
    draw = random.Random(bins)
    people = [(i, draw.choice([0, 0, 0, 1, 2]), round(draw.gauss(0, 50), 2), 7) for i in range(300)]
    targets = [(draw.randrange(300), draw.choice(["loan", "Loan", "loan "])) for _ in range(90)] + [(999, "loan"), (5, "undated")]
    targets += targets[:5]
    moments = [(t, draw.choice([0, 1, 5]), round(draw.gauss(20, 50), 2), 7) for _, t in targets if t != "undated"]
    got = target_separation(
        spark.createDataFrame(moments, "target string, a bigint, b double, same bigint"),
        spark.createDataFrame(people, "customer_id bigint, a bigint, b double, same bigint"),
        spark.createDataFrame(targets, "customer_id bigint, target string"),
        ["a", "b", "same"],
        bins,
    ).collect()
    assert len(got) == 4 * 3
    for row in got:
        column = ["a", "b", "same"].index(row.feature) + 1
        having = {c for c, t in targets if t == row.target}
        pos = [m[column] for m in moments if m[0] == row.target]
        neg = [p[column] for p in people if p[0] not in having]
        assert (row.positives, row.negatives) == (len(pos), len(neg))
        assert row.auc == pytest.approx(pairs_won(pos, neg)) and row.negative_mean == pytest.approx(sum(neg) / len(neg))
        assert row.positive_mean == (pytest.approx(sum(pos) / len(pos)) if pos else None)


def test_no_targets_give_no_rows(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    got = target_separation(empty("target string, a bigint"), empty("customer_id bigint, a bigint"), empty("customer_id bigint, target string"), ["a"])
    assert got.columns[-1] == "auc" and got.count() == 0


def test_a_time_range_reaches_the_scan_and_changes_nothing(spark, workdir, capsys):
    events = [(1, utc(2024, 1, d, 5), 1.0) for d in range(1, 29)] + [(1, utc(2023, 1, 1), 9.0), (2, None, 1.0)]
    spark.createDataFrame(events, "customer_id bigint, t timestamp, v double").write.parquet(f"{workdir}/events")
    spine = spark.createDataFrame([(1, utc(2024, 1, 10, 7)), (1, utc(2024, 1, 20)), (2, utc(2024, 1, 15)), (1, None)], "customer_id bigint, timestamp timestamp")
    run = lambda **more: windowed_agg(
        spark.read.parquet(f"{workdir}/events"), spine, time_col="t", columns=[("5d", sum_windowed("s", F.col("v")))], dense=True, **more
    )
    bounded = run(grain="exact", time_range=(utc(2024, 1, 10, 7), utc(2024, 1, 20)))
    bounded.explain("formatted")
    plan = capsys.readouterr().out
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(bounded) == rows(run())
    assert plan.count("PushedFilters") == 1 and "LessThanOrEqual(t,2024-01-20" in plan and "GreaterThanOrEqual(t,2024-01-05" in plan
