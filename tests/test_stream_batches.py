"""Late visits and alerts with fresh features, on made-up commits, across restarts."""

import random
from pathlib import Path

import pytest

from tests.helpers import utc
from tidemark.streaming.batches import LateVisits
from tidemark.streaming.visits import ARRIVING_VISIT_SCHEMA

LATE = "customer_id bigint, visit_timestamp timestamp, url string, arrived_at timestamp, newest_visit_timestamp timestamp"


def test_a_repeated_batch_adds_no_late_visit(spark, workdir):
    visits = LateVisits.under(spark, workdir)
    rows = lambda *r: spark.createDataFrame(r, ARRIVING_VISIT_SCHEMA)
    visits.split(rows((1, utc(2024, 1, 9), "/", utc(2024, 1, 9))), 0)
    for _ in range(2):
        visits.split(rows((2, utc(2024, 1, 1), "/", utc(2024, 1, 10))), 1)
    assert visits.late.read(LATE).count() == 1
