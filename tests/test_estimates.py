"""Test jobs that produce estimates against error bounds and holdout accuracy."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.support import land, landed, rows_of, run_sql
from tributary.jobs.web.reports import approx_active_users, sampled_users_report
from tributary.operators.audience import estimate_rolling_users


def test_active_users_are_close_to_exact_counts(spark, data_dir):
    visitors = defaultdict(set)
    for event in landed(data_dir, "web_events"):
        if event["event_time"] and event["visitor_id"] is not None:
            visitors[event["property_id"], event["event_time"].date()].add(
                event["visitor_id"]
            )
    estimates = rows_of(approx_active_users(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(visitors)
    for property_id, day, *counts in estimates:
        for window_days, estimate in zip((1, 7, 28), counts, strict=True):
            window_visitors = [
                visitor_ids
                for (visit_property_id, visit_day), visitor_ids in visitors.items()
                if visit_property_id == property_id
                and 0 <= (day - visit_day).days < window_days
            ]
            exact_count = len(set().union(*window_visitors))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_high_cardinality_sketches_are_accurate_and_order_independent(spark):
    day = date_add(lit("2025-03-01"), (col("id") % 3).cast("int")).alias("day")
    events = spark.range(300_000).select(day, col("id").cast("string").alias("user"))
    estimates = [
        sorted(rows_of(estimate_rolling_users(df, [], "day", "user", (1, 7))))
        for df in (events, events.repartition(5))
    ]
    assert estimates[0] == estimates[1]
    for elapsed_days, (_, daily, weekly) in enumerate(estimates[0], 1):
        assert daily == pytest.approx(100_000, rel=0.05)
        assert weekly == pytest.approx(100_000 * elapsed_days, rel=0.05)


def test_sampled_report_estimates_are_close_to_exact_counts(spark, tables):
    data_dir = tables / "sf0.1"
    exact_counts_sql = "SELECT property_id, country, count(DISTINCT visitor_id) FROM web_events GROUP BY ALL"
    sampled = {
        row[:2]: row[2:] for row in rows_of(sampled_users_report(spark, data_dir))
    }
    for property_id, country, exact_count in run_sql(exact_counts_sql, data_dir)[1]:
        sampled_users, estimate = sampled.get((property_id, country), (0, 0))
        assert estimate == 10 * sampled_users and (sampled_users or exact_count < 200)
        assert abs(estimate - exact_count) <= 30 + 15 * math.sqrt(exact_count)


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))
