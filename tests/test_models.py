"""Learned reports: held-out accuracy and well-formed outputs."""

from __future__ import annotations

import datetime
import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from lexicart.plans import model_jobs, sales_jobs


def forecast_errors(days, windows):
    """Mean absolute errors of the forecast, the overall mean and the weekday means over held-out windows of 28 days."""
    known = {r["day"]: r["ventes"] for r in days.where("ventes IS NOT NULL").collect()}
    errors = [0.0, 0.0, 0.0]
    for window in range(1, windows + 1):
        cutoff = max(known) - datetime.timedelta(days=28 * window)
        future = [cutoff + datetime.timedelta(days=i) for i in range(1, 29)]
        rows = model_jobs.forecast_days(days.where(F.col("day") <= F.lit(cutoff)), 28).collect()
        predicted = {r["day"]: r["ventes_forecast"] for r in rows}
        assert sorted(predicted) == future
        past = {d: v for d, v in known.items() if d <= cutoff}
        for day in filter(known.__contains__, future):
            same = [v for d, v in past.items() if d.weekday() == day.weekday()]
            for i, p in enumerate((predicted[day], statistics.mean(past.values()), statistics.mean(same))):
                errors[i] += abs(p - known[day])
    return errors


def test_forecast_follows_weekdays_and_growth(spark):
    start, noise = datetime.date(2020, 1, 1), random.Random(3)
    rows = []
    for i in range(500):
        day = start + datetime.timedelta(days=i)
        rows.append((day, 1000.0 + 2 * i + 400 * (day.weekday() >= 5) + noise.gauss(0, 50)))
    forecast, mean, weekday = forecast_errors(spark.createDataFrame(rows, "day date, ventes double"), 2)
    assert forecast < 0.5 * mean and forecast < 0.5 * weekday


def test_forecast_of_sales_without_a_pattern_is_no_worse_than_a_mean(spark, sf001):
    days = sales_jobs.daily_totals(sales_jobs.transactions(spark, sf001)).select(
        "day", F.col("ventes").cast("double").alias("ventes")
    )
    forecast, mean, weekday = forecast_errors(days, 4)
    assert forecast <= 1.02 * min(mean, weekday)


def test_every_client_gets_one_segment_of_some_size(spark, sf001):
    rows = model_jobs.client_segments(spark, sf001).collect()
    clients = sales_jobs.transactions(spark, sf001).select("client_id").distinct().count()
    assert len(rows) == len({r["client_id"] for r in rows}) == clients
    sizes = Counter(r["segment"] for r in rows)
    assert set(sizes) == set(range(5))
    assert min(sizes.values()) >= 0.02 * clients, sizes


def test_segments_differ_in_spending(spark, sf001):
    rows = model_jobs.client_segments(spark, sf001).collect()
    spread = []
    for share in [c for c in rows[0].asDict() if c.startswith("share_")]:
        means = [statistics.mean(r[share] for r in rows if r["segment"] == s) for s in range(5)]
        spread.append(max(means) - min(means))
    assert max(spread) > 0.2, spread
