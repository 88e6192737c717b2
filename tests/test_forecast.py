import datetime as dt

from pyspark.sql import functions as F

from starloom.plans.forecast import HORIZON_DAYS, fit_trend_weekday, predict


def test_trend_and_weekday_profile_are_recovered(spark):
    start = dt.date(2024, 1, 1)
    end = start + dt.timedelta(days=363)
    profile = {1: 0.5, 2: 1.0, 3: 1.0, 4: 1.0, 5: 1.0, 6: 1.5, 7: 1.0}
    rows = []
    for i in range(364):
        day = start + dt.timedelta(days=i)
        weekday = (day.isoweekday() % 7) + 1  # Spark's dayofweek: Sunday is 1
        rows.append(("toys", day, end, 100.0 * profile[weekday]))
    series = spark.createDataFrame(rows, "category string, day date, end_day date, "
                                         "quantity double")
    model = fit_trend_weekday(series, F.col("end_day"))
    starts = series.select("category", "end_day").distinct()
    got = predict(model, starts, "end_day").orderBy("horizon").collect()
    assert len(got) == HORIZON_DAYS
    for r in got:
        weekday = (r["day"].isoweekday() % 7) + 1
        assert abs(r["forecast"] - 100.0 * profile[weekday]) < 1.0
