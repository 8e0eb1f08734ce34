"""Learned models evaluated on held-out, later rows."""

from __future__ import annotations

import math
import statistics

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tablewright.operators import spread
from tablewright.plans import models
from tablewright.session import new_scratch_dir


def test_dispute_model_auc_on_later_payments(spark, sf001):
    scored = models.dispute_model(spark, sf001)
    assert scored.columns == ["payment_id", "score", "disputed"]
    rows = scored.collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="l").evaluate(
        scored.withColumn("l", F.col("disputed").cast("double"))
    )
    assert auc >= 0.70


def test_runtime_model_median_log_error(spark, sf001):
    rows = models.statement_runtime_model(spark, sf001).collect()
    assert rows and all(r.predicted_seconds > 0 for r in rows)
    err = statistics.median(abs(math.log10(r.predicted_seconds / r.actual_seconds)) for r in rows)
    assert err <= 0.2


def test_forecast_covers_two_weeks_per_currency(spark, sf001):
    f = models.payment_volume_forecast(spark, sf001)
    per = {r.currency: r.n for r in f.groupBy("currency").agg(F.count("*").alias("n")).collect()}
    assert per and set(per.values()) == {14}
    assert f.where(F.col("predicted_settled") < 0).count() == 0


def test_forecast_repeats_a_weekly_cycle(spark):
    # Made-up history: a currency with 10 settled payments on Mondays and 2 otherwise.
    import datetime as dt

    start = dt.date(2026, 1, 5)
    rows = [("XXX", start + dt.timedelta(days=i), 10 if i % 7 == 0 else 2) for i in range(56)]
    history = spark.createDataFrame(rows, "currency string, day date, n long")
    got = {r.forecast_date: r.predicted_settled for r in models.forecast_settled(history).collect()}
    for day, value in got.items():
        assert value == (10.0 if day.weekday() == 0 else 2.0)


def test_features_are_dealt_in_even_shares(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 250)
    path = new_scratch_dir(spark, "rows")
    spark.range(10_000).write.parquet(path)
    table = spark.read.parquet(path)
    shares = models._dealt(table.coalesce(1), "id", table).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 10_000
    assert len(shares) >= 40 and max(r["count"] for r in shares) < 500
