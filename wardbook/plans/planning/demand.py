"""Daily clinic demand forecasts based on each clinic's trend and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.period import Period

SERIES_KEY = ["trt_ou_id", "sub_specialty"]
DAYS_PER_WEEK = 7


def forecast_demand(visits: DataFrame, history: Period, horizon_days: int) -> DataFrame:
    """Forecast daily visits after ``history`` with a least-squares trend per clinic and weekday.

    Days without visits count as 0. They contribute nothing to the two sums the fit needs from the
    data, and the remaining terms depend only on the calendar. The fit is therefore a single
    aggregation that never builds the dense daily series.
    """
    history_days = (history.last_day - history.start).days + 1
    weekday = F.col("day") % DAYS_PER_WEEK
    week = F.floor(F.col("day") / DAYS_PER_WEEK)
    week_by_weekday = [F.when(weekday == day, week) for day in range(DAYS_PER_WEEK)]
    series_stats = (
        visits.filter(history.covers("visit_date"))
        .dropna(subset=SERIES_KEY)
        .withColumn("day", F.datediff("visit_date", F.lit(history.start)))
        .groupBy(*SERIES_KEY)
        .agg(
            F.array(*map(F.count, week_by_weekday)).alias("visits"),
            F.array(*map(F.sum, week_by_weekday)).alias("visit_weeks"),
        )
    )

    num_weeks = F.ceil((history_days - weekday) / DAYS_PER_WEEK)
    visit_count = F.get("visits", weekday)
    week_sum = F.zeroifnull(F.get("visit_weeks", weekday))
    mean_week = (num_weeks - 1) / 2
    mean_visits = F.try_divide(visit_count, num_weeks)
    sum_of_squares = num_weeks * (num_weeks * num_weeks - 1) / 12
    slope = F.zeroifnull(
        F.try_divide(week_sum - mean_week * visit_count, sum_of_squares)
    )
    forecast_days = F.sequence(
        F.lit(history_days), F.lit(history_days + horizon_days - 1)
    )
    return series_stats.withColumn("day", F.explode(forecast_days)).select(
        *SERIES_KEY,
        F.date_add(F.lit(history.start), "day").alias("forecast_date"),
        F.greatest(mean_visits + slope * (week - mean_week), F.lit(0.0)).alias(
            "expected_visits"
        ),
        mean_visits.alias("weekday_mean"),
    )
