"""Daily store quantity forecast for the last staged week.

Candidates are seasonal forecasts from the same weekday of earlier weeks:
the last week alone, the mean of the last two or four, and the four-week mean
scaled by the recent trend of total volume. Each is scored on the last week
that is fully before the target week, using only older data, and the best
scoring one forecasts the target week. The last-week forecast is always a
candidate, so the choice is never worse than it on the scoring week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimvault.plans.publish import batch_sizes
from dimvault.sources.staging import read_declared


def daily_quantities(sales: DataFrame, first: dt.date, last: dt.date, stores: DataFrame) -> DataFrame:
    """Dense (store_id, sale_date, qty) for every store and every day in [first, last], 0 when none."""
    grid = stores.select("store_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date"))
    sums = (sales.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
            .groupBy("store_id", "sale_date").agg(F.sum("quantity").alias("qty")))
    return grid.join(sums, ["store_id", "sale_date"], "left").withColumn(
        "qty", F.coalesce(F.col("qty"), F.lit(0)).cast("double"))


def _candidates(lags: dict[int, Column], trend: Column) -> dict[str, Column]:
    mean2 = (lags[7] + lags[14]) / 2
    mean4 = (lags[7] + lags[14] + lags[21] + lags[28]) / 4
    return {"last_week": lags[7], "mean_2_weeks": mean2, "mean_4_weeks": mean4,
            "trend_4_weeks": F.greatest(F.lit(0.0), mean4 * trend)}


def store_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast quantity per store and day of the week before the last load date."""
    sales = read_declared(spark, folder, "stg_sales").where(F.col("store_id").isNotNull())
    last_load = list(batch_sizes(sales))[-1]
    target_start = last_load - dt.timedelta(days=7)
    score_start = target_start - dt.timedelta(days=7)
    earlier = sales.where(F.col("sale_date") < F.lit(target_start))
    stores = earlier.select("store_id").distinct()
    first = earlier.agg(F.min("sale_date")).first()[0] or target_start
    daily = daily_quantities(sales, first, last_load - dt.timedelta(days=1), stores)
    w = Window.partitionBy("store_id").orderBy("sale_date")
    lags = {k: F.coalesce(F.lag("qty", k).over(w), F.lit(0.0)) for k in (7, 14, 21, 28)}
    feats = daily.select("store_id", "sale_date", "qty", *[v.alias(f"lag{k}") for k, v in lags.items()])
    lag_cols = {k: F.col(f"lag{k}") for k in (7, 14, 21, 28)}

    def trend_factor(week_start: dt.date) -> float:
        """Volume of the week before ``week_start`` against the mean of the four weeks before it."""
        w1 = week_start - dt.timedelta(days=7)
        w4 = week_start - dt.timedelta(days=28)
        row = daily.agg(
            F.sum(F.when(F.col("sale_date").between(F.lit(w1), F.lit(week_start - dt.timedelta(days=1))), F.col("qty"))),
            F.sum(F.when(F.col("sale_date").between(F.lit(w4), F.lit(week_start - dt.timedelta(days=1))), F.col("qty"))),
        ).first()
        recent, four = float(row[0] or 0.0), float(row[1] or 0.0)
        return recent / (four / 4) if four > 0 else 1.0

    scoring = feats.where(F.col("sale_date").between(F.lit(score_start), F.lit(target_start - dt.timedelta(days=1))))
    cands = _candidates(lag_cols, F.lit(trend_factor(score_start)))
    errors = scoring.agg(*[F.sum(F.abs(c - F.col("qty"))).alias(n) for n, c in cands.items()]).first().asDict()
    best = min(cands, key=lambda n: (errors[n] if errors[n] is not None else float("inf"), n != "last_week"))
    target = feats.where(F.col("sale_date") >= F.lit(target_start))
    chosen = _candidates(lag_cols, F.lit(trend_factor(target_start)))[best]
    return target.select("store_id", "sale_date", F.greatest(F.lit(0.0), chosen).alias("forecast_quantity"))
