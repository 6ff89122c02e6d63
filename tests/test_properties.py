"""Properties of windowed counts over generated events."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.windowed import count_windowed, windowed_agg

AS_OF = datetime(2024, 3, 31, tzinfo=timezone.utc)

events_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(-200 * 3600, 48 * 3600)), min_size=1, max_size=40
)


def _counts(spark, rows):
    df = spark.createDataFrame(
        [(c, AS_OF + timedelta(seconds=s), 1) for c, s in rows], "customer_id bigint, t timestamp, v int"
    )
    spine = spark.createDataFrame([(c, AS_OF) for c in (1, 2, 3)], "customer_id bigint, timestamp timestamp")
    out = windowed_agg(
        df,
        spine,
        time_col="t",
        windows=["1d", "3d", "7d"],
        columns_fn=lambda w: [count_windowed(f"n_{w}", F.col("v"))],
        dense=True,
        as_of=AS_OF,
    )
    return {r.customer_id: (r.n_1d or 0, r.n_3d or 0, r.n_7d or 0) for r in out.collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events_strategy)
def test_counts_grow_with_window_and_ignore_the_future(spark, rows):
    counts = _counts(spark, rows)
    for small, mid, large in counts.values():
        assert small <= mid <= large
    past_only = [(c, s) for c, s in rows if s <= 0]
    assert _counts(spark, past_only) == counts if past_only else all(v == (0, 0, 0) for v in counts.values())
