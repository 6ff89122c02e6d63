"""Visits that arrive after the run or snapshot that needed them, on made-up rows."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from tests.helpers import utc
from tidemark.jobs.history import run_and_merge
from tidemark.operators.history import read_history
from tidemark.plans.customer_features import CUSTOMER, WEB_VISITS_GROUP
from tidemark.plans.late_repair import repair_late_visits
from tidemark.sources.tables import TableStore
from tidemark.streaming.visits import ARRIVING_VISIT_SCHEMA

DAYS = [utc(2024, 3, d) for d in (2, 3, 4)]
HISTORY = CUSTOMER.history_table(WEB_VISITS_GROUP.name)


def test_repaired_history_equals_runs_that_know_all_visits(spark, workdir):
    draw = random.Random(4)
    visits = []
    for _ in range(80):
        at = utc(2024, 3, 1) + timedelta(hours=draw.randrange(-2500, 72))
        visits.append((draw.randrange(6), at, draw.choice(["/Hypoteky", "/pujcky", "/other", None]), at + timedelta(hours=draw.choice([0, 0, 30, 60]))))
    visits += visits[:10] + [(77, utc(2024, 3, 1), "/pujcky", utc(2024, 3, 9)), (1, None, "/pujcky", utc(2024, 3, 9)), (1, DAYS[1], "/pujcky", utc(2024, 3, 9))]
    arrived = spark.createDataFrame(visits, ARRIVING_VISIT_SCHEMA)
    customers = spark.createDataFrame([(i,) for i in range(5)], "customer_id bigint")
    late, clean = TableStore(spark, f"{workdir}/late"), TableStore(spark, f"{workdir}/clean")
    for day in DAYS:
        for store, known in ((late, arrived.where(F.col("arrived_at") <= F.lit(day))), (clean, arrived)):
            run_and_merge(store, {"bank_customers": customers, "web_visits": known}, day, (WEB_VISITS_GROUP,))
    rows = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    stored = {(r.customer_id, r.timestamp): r for r in read_history(late, HISTORY).collect()}
    wanted = {
        (r.customer_id, r.timestamp, f, stored[r.customer_id, r.timestamp][f], r[f])
        for r in read_history(clean, HISTORY).collect()
        for f in WEB_VISITS_GROUP.feature_names()
        if r[f] != stored[r.customer_id, r.timestamp][f]
    }
    changed = repair_late_visits(late, arrived, arrived, DAYS).collect()
    assert len(wanted) > 5 and set(map(tuple, changed)) == wanted and len(changed) == len(wanted)
    assert rows(read_history(late, HISTORY)) == rows(read_history(clean, HISTORY))
    assert rows(late.read(CUSTOMER.latest_table)) == rows(clean.read(CUSTOMER.latest_table))
    assert repair_late_visits(late, arrived, arrived, DAYS).count() == 0
