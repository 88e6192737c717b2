"""Daily demand forecast per product category, for stock planning.

Sold quantity per category and day (accepted lines, positive quantity, invoices that are
not cancellations) is modelled as a linear trend over the last ``FIT_DAYS`` days times a
weekday profile (the weekday's mean over the overall mean in the same window). Days
without sales count as zero. The model is fitted with Spark aggregates
(``regr_slope``/``regr_intercept``), so the work is one pass over the daily series: the
lines are reduced to one row per (category, day) before anything else.

The data ends on the last day with on-time lines (invoice date equal to the file date in
``src_file``): files after it carry only late lines, which would look like a collapse in
demand. Invoice dates after the end (misread dates) are left out. The same model fitted
on the data up to ``HORIZON_DAYS`` before the end and scored on the held-out days gives
each category's weighted absolute percentage error, reported next to its forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import file_date_from_path
from starloom.plans import sales as sal
from starloom.session import written
from starloom.sources import read_table

FIT_DAYS = 182
HORIZON_DAYS = 28


def daily_category_quantity(accepted: DataFrame, end_day: dt.date) -> DataFrame:
    """(category, day, end_day, quantity) up to ``end_day``, zero days filled."""
    sold = accepted.filter(
        F.col("category").isNotNull() & F.col("invoice_date").isNotNull()
        & (F.col("quantity") > 0) & (F.col("invoice_date") <= F.lit(end_day))
        & ~F.coalesce(F.upper(F.substring("invoice_no", 1, 1)) == "C", F.lit(False)))
    per_day = (sold.groupBy(F.lower("category").alias("category"),
                            F.col("invoice_date").alias("day"))
               .agg(F.sum("quantity").cast("double").alias("quantity")))
    spans = per_day.groupBy("category").agg(F.min("day").alias("first_day"))
    days = spans.select("category",
                        F.explode(F.sequence("first_day", F.lit(end_day))).alias("day"),
                        F.lit(end_day).alias("end_day"))
    filled = days.join(per_day, ["category", "day"], "left").select(
        "category", "day", "end_day", F.coalesce("quantity", F.lit(0.0)).alias("quantity"))
    return filled


def fit_trend_weekday(series: DataFrame, cutoff: F.Column) -> DataFrame:
    """Per category: trend intercept and slope at day offsets, and weekday factors."""
    window = series.filter((F.col("day") <= cutoff)
                           & (F.col("day") > F.date_sub(cutoff, FIT_DAYS - 1)))
    t = F.datediff("day", cutoff).cast("double")
    trend = window.groupBy("category").agg(
        F.regr_intercept("quantity", t).alias("intercept"),
        F.regr_slope("quantity", t).alias("slope"),
        F.avg("quantity").alias("mean"))
    weekday = window.groupBy("category", F.dayofweek("day").alias("weekday")).agg(
        F.avg("quantity").alias("weekday_mean"))
    return weekday.join(trend, "category").select(
        "category", "weekday", F.coalesce("intercept", F.col("mean")).alias("intercept"),
        F.coalesce("slope", F.lit(0.0)).alias("slope"),
        F.when(F.col("mean") > 0, F.col("weekday_mean") / F.col("mean")).otherwise(1.0)
        .alias("weekday_factor"))


def predict(model: DataFrame, starts: DataFrame, cutoff_col: str) -> DataFrame:
    """Forecast rows for days 1..HORIZON_DAYS after each category's cutoff."""
    ahead = starts.select("category", cutoff_col,
                          F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))).alias("horizon"))
    ahead = ahead.withColumn("day", F.date_add(cutoff_col, F.col("horizon")))
    scored = ahead.join(model, (ahead["category"] == model["category"])
                        & (F.dayofweek(ahead["day"]) == model["weekday"]), "left")
    level = model["intercept"] + model["slope"] * F.col("horizon")
    return scored.select(ahead["category"], "day", "horizon",
                         F.greatest(F.lit(0.0), F.coalesce(level * model["weekday_factor"],
                                                           F.lit(0.0))).alias("forecast"))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sold quantity per category for the ``HORIZON_DAYS`` days after the data.

    Columns: category, forecast_date, horizon, forecast_quantity, holdout_wape.
    """
    accepted = sal.accepted_lines(sal.clean_sales_lines(read_table(spark, data_dir,
                                                                   "online_sales_raw")))
    accepted = written(accepted.select("src_file", "invoice_no", "invoice_date", "category", "quantity"), "demand-lines")
    on_time = F.col("invoice_date") == file_date_from_path("src_file")
    end_day = accepted.agg(F.max(F.when(on_time, F.col("invoice_date")))).first()[0]
    series = daily_category_quantity(accepted, end_day).cache()
    categories = series.select("category", "end_day").distinct()

    model = fit_trend_weekday(series, F.col("end_day"))
    forecast = predict(model, categories, "end_day")

    holdout_cut = categories.withColumn("cut", F.date_sub("end_day", HORIZON_DAYS))
    back_model = fit_trend_weekday(series, F.date_sub(F.col("end_day"), HORIZON_DAYS))
    back = predict(back_model, holdout_cut, "cut")
    actual = series.select("category", "day", "quantity")
    wape = (back.join(actual, ["category", "day"], "left")
            .groupBy("category")
            .agg(F.try_divide(
                F.sum(F.abs(F.col("forecast") - F.coalesce("quantity", F.lit(0.0)))),
                F.sum(F.coalesce("quantity", F.lit(0.0)))).alias("holdout_wape")))
    return (forecast.join(wape, "category", "left")
            .select("category", F.col("day").alias("forecast_date"),
                    F.col("horizon").cast("int").alias("horizon"),
                    F.round("forecast", 2).alias("forecast_quantity"), "holdout_wape"))
