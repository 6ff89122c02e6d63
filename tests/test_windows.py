"""Window masks and windowed aggregation: bounds, NULLs, density, grains."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions.windows import in_time_window, register_window_functions
from tidemark.functions.text import contains_keyword
from tidemark.operators.spine import dated_spine
from tidemark.operators.windowed import count_windowed, distinct_windowed, max_windowed, median_windowed, sum_windowed, windowed_agg
from tests.helpers import utc

AS_OF = utc(2024, 3, 31)
EVENTS = [
    (1, utc(2024, 3, 31), 1.0),  # upper edge
    (1, utc(2024, 3, 30, 23, 59, 59), 2.0),  # inside
    (1, utc(2024, 3, 1), 4.0),  # lower edge
    (1, utc(2024, 3, 1, 0, 0, 1), 8.0),  # inside
    (1, utc(2024, 4, 1), 16.0),  # after the as-of time
    (1, utc(2024, 3, 15), None),  # inside, no amount
    (2, utc(2023, 1, 1), 32.0),  # too old
]


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, "customer_id bigint, t timestamp, amount double")


@pytest.fixture
def spine(spark):
    return spark.createDataFrame([(i, AS_OF) for i in (1, 2, 3)], "customer_id bigint, timestamp timestamp")


def _sums(events, spine, closed, dense=False, grain="auto", as_of=None):
    out = windowed_agg(
        events,
        spine,
        time_col="t",
        windows=["30d"],
        columns_fn=lambda w: [sum_windowed(f"s_{w}", F.col("amount"))],
        closed=closed,
        dense=dense,
        grain=grain,
        as_of=as_of,
    )
    return {r.customer_id: r.s_30d for r in out.collect()}


@pytest.mark.parametrize("closed,expected", [("neither", 10.0), ("right", 11.0), ("left", 14.0), ("both", 15.0)])
@pytest.mark.parametrize("grain", ["day", "exact", "auto"])
def test_window_bounds(events, spine, closed, expected, grain):
    assert _sums(events, spine, closed, grain=grain) == {1: expected, 2: None}


def test_dense_keeps_every_key(events, spine):
    assert _sums(events, spine, "neither", dense=True) == {1: 10.0, 2: None, 3: None}
    assert _sums(events, spine, "neither", dense=True, as_of=AS_OF) == {1: 10.0, 2: None, 3: None}


def test_repeated_spine_rows_do_not_double(events, spark):
    spine = spark.createDataFrame([(1, AS_OF), (1, AS_OF)], "customer_id bigint, timestamp timestamp")
    assert _sums(events, spine, "neither") == {1: 10.0}


def test_later_events_never_change_a_feature(events, spine, spark):
    later = spark.createDataFrame([(1, utc(2024, 5, 1), 100.0)], "customer_id bigint, t timestamp, amount double")
    assert _sums(events.unionByName(later), spine, "right") == _sums(events, spine, "right")


def test_keyword_counts_lower_case_and_overlap(spark):
    visits = spark.createDataFrame(
        [(1, utc(2024, 3, 30), u) for u in ("/LOAN", "/loan/mortgage", "/login", None)],
        "customer_id bigint, visit_timestamp timestamp, url string",
    )
    spine = spark.createDataFrame([(1, AS_OF)], "customer_id bigint, timestamp timestamp")
    out = windowed_agg(
        visits,
        spine,
        time_col="visit_timestamp",
        windows=["7d"],
        columns_fn=lambda w: [
            sum_windowed(f"{k}_{w}", contains_keyword("url", k).cast("int")) for k in ("loan", "mortgage")
        ],
    ).collect()[0]
    assert (out.loan_7d, out.mortgage_7d) == (2, 1)


def test_sql_functions_match_column_form(spark, events):
    register_window_functions(spark)
    events.createOrReplaceTempView("ev")
    got = spark.sql(
        "SELECT amount, is_time_window(timestamp'2024-03-31 00:00:00', t, '30 days') AS m, "
        "time_windowed_double(amount, timestamp'2024-03-31 00:00:00', t, '30 days') AS v FROM ev"
    )
    expected = events.select("amount", in_time_window(F.lit(AS_OF), "t", "30d", "neither").alias("m"))
    assert sorted(map(tuple, got.select("amount", "m").collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str
    )
    assert {r.v for r in got.collect() if r.m} == {2.0, 8.0, None}


def test_day_buckets_equal_exact_path_on_random_events(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        cust = rng.choice([1, 2, 3, 4])
        day = rng.randint(1, 120)
        moment = utc(2024, 1, 1).timestamp() + day * 86400 + rng.choice([0, 1, 3600 * 12, 86399])
        rows.append((cust, datetime.fromtimestamp(moment, tz=timezone.utc), rng.choice([1.0, -2.5, None])))
    events = spark.createDataFrame(rows, "customer_id bigint, t timestamp, amount double")
    spine = spark.createDataFrame(
        [(c, utc(2024, m, d)) for c in (1, 2, 3, 4, 5) for m, d in ((3, 1), (4, 15))],
        "customer_id bigint, timestamp timestamp",
    )

    def run(grain, closed):
        return sorted(
            map(
                tuple,
                windowed_agg(
                    events,
                    spine,
                    time_col="t",
                    windows=["7d", "30d"],
                    columns_fn=lambda w: [
                        sum_windowed(f"s_{w}", F.col("amount")),
                        count_windowed(f"c_{w}", F.col("amount")),
                        max_windowed(f"m_{w}", F.col("amount")),
                    ],
                    closed=closed,
                    grain=grain,
                ).collect(),
            ),
            key=str,
        )

    for closed in ("neither", "right", "left", "both"):
        assert run("day", closed) == run("exact", closed)


def test_known_times_equal_spine_join(spark):
    rng = random.Random(11)
    rows = [
        (
            rng.choice([1, 2, 3]),
            datetime.fromtimestamp(utc(2024, 1, 1).timestamp() + rng.randint(0, 90 * 86400), tz=timezone.utc),
            rng.choice([1.0, 2.0, None]),
        )
        for _ in range(300)
    ]
    events = spark.createDataFrame(rows, "customer_id bigint, t timestamp, amount double")
    times = [utc(2024, 2, 1), utc(2024, 2, 15), utc(2024, 3, 1, 12)]
    spine = spark.createDataFrame(
        [(c, t) for c in (1, 2, 3, 4) for t in times], "customer_id bigint, timestamp timestamp"
    )

    def run(dense, known):
        return sorted(
            map(
                tuple,
                windowed_agg(
                    events,
                    spine,
                    time_col="t",
                    windows=["7d", "30d"],
                    columns_fn=lambda w: [sum_windowed(f"s_{w}", F.col("amount")), count_windowed(f"c_{w}", F.col("amount"))],
                    closed="right",
                    dense=dense,
                    as_of_times=times if known else None,
                ).collect(),
            ),
            key=str,
        )

    for dense in (False, True):
        assert run(dense, True) == run(dense, False)


def test_distinct_counts_and_medians_per_window(spark):
    draw = random.Random(7)
    # One customer with many events, one with few, one without any in the windows.
    events = [(1, utc(2024, 3, 1) + timedelta(hours=i % 700), f"/p{draw.randrange(900)}", float(i * i % 5003)) for i in range(9000)]
    events += [(2, utc(2024, 3, 30), "/a", -5.0), (2, utc(2024, 3, 30, 1), "/a", 7.0), (2, utc(2024, 3, 30, 2), None, None), (3, utc(2023, 1, 1), "/a", 1.0)]
    frame = spark.createDataFrame(events, "customer_id bigint, at timestamp, url string, amount double")
    columns = [(w, make(f"{name}_{w}", F.col(of))) for w in ("7d", "30d") for make, name, of in ((distinct_windowed, "d", "url"), (median_windowed, "m", "amount"))]
    times = [utc(2024, 3, 20), utc(2024, 3, 31)]
    spine = spark.createDataFrame([(c, t) for c in (1, 2, 3) for t in times], "customer_id bigint, timestamp timestamp")
    plans = [{"as_of_times": times}, {"grain": "day"}, {"grain": "exact"}]
    for plan in plans:
        rows = windowed_agg(frame, spine, time_col="at", columns=columns, dense=True, **plan).collect()
        assert len(rows) == 6
        for r in rows:
            moment = r.timestamp.replace(tzinfo=timezone.utc)
            for w, days in (("7d", 7), ("30d", 30)):
                inside = [e for e in events if e[0] == r.customer_id and moment - timedelta(days=days) < e[1] <= moment]
                urls, amounts = {e[2] for e in inside} - {None}, [e[3] for e in inside if e[3] is not None]
                assert abs((r[f"d_{w}"] or 0) - len(urls)) <= 0.1 * len(urls)
                median = r[f"m_{w}"]
                assert (median is None) == (not amounts)
                if amounts:
                    assert min(sum(a <= median for a in amounts), sum(a >= median for a in amounts)) >= 0.47 * len(amounts)


def test_many_known_times_are_dealt_out_by_id_alone(spark):
    visits = spark.range(50).selectExpr("id % 5 AS customer_id", "timestamp'2024-03-01' + make_dt_interval(id) AS t")
    times = [utc(2024, 3, d) for d in range(1, 20)]
    spine = dated_spine(spark.range(7).withColumnRenamed("id", "customer_id"), times)
    out = windowed_agg(visits, spine, time_col="t", windows=["14d"], columns_fn=lambda w: [count_windowed("n", F.lit(1))], dense=True, as_of_times=times)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert out.count() == 7 * 19 and out.where("n IS NULL").count() >= 2 * 19
    assert "Join" not in plan and plan.count("Exchange") == 2
