"""Forecast daily order volume, with bounds based on trend and weekly seasonality instead of fixed thresholds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tiergate.functions.dates import utc_day
from tiergate.operators.reshape import with_placeholders

BOUND_DEVIATIONS = 3
# Relative noise shrinks as volume grows, but trend extrapolation error does not.
MIN_RELATIVE_MARGIN = 0.1
# The median absolute deviation of a normal distribution, in standard deviations.
MAD_PER_SIGMA = 0.6745


def forecast_volume(orders: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return actual and expected order counts for `days` days from `first_day`, fitted on earlier days.

    The model is a linear trend times a weekday factor. An initial fit on days near their weekday median
    identifies outliers (spikes and outages), which the final fit excludes. Errors are assumed to scale
    with the square root of the expected count. Orders are aggregated first, so the fit runs on one row per day.
    """
    horizon = [first_day + timedelta(offset) for offset in range(days)]
    order_dates = orders.select(
        utc_day("order_ts").alias("order_date"), F.lit(True).alias("is_order")
    )
    daily_counts = (
        with_placeholders(
            order_dates.where(F.col("order_date") <= horizon[-1]), "order_date", horizon
        )
        .groupBy("order_date")
        .agg(F.count("is_order").alias("orders"))
    )
    is_past = F.col("order_date") < first_day
    weekday_median = F.median(F.when(is_past, F.col("orders"))).over(_weekday_window())
    is_inlier = F.col("orders").between(weekday_median / 2, weekday_median * 2)
    initial_fit = _fit(daily_counts.withColumn("teaches", is_past & is_inlier))
    final_fit = _fit(initial_fit.withColumn("teaches", is_past & ~_is_outside_bounds()))
    return final_fit.where(~is_past).select(
        "order_date",
        "orders",
        "expected",
        "low_bound",
        "high_bound",
        _is_outside_bounds().alias("flagged"),
    )


def _fit(daily_counts: DataFrame) -> DataFrame:
    """Fit on the training days flagged by `teaches`, and set `expected` and its bounds for every day."""
    global_window = Window.partitionBy()
    day = F.unix_date("order_date")
    observed = F.when(F.col("teaches"), F.col("orders"))
    relative_mean = F.try_divide(
        F.avg(observed).over(_weekday_window()), F.avg(observed).over(global_window)
    )
    factor = F.coalesce(relative_mean, F.lit(1.0))
    deseasonalized = daily_counts.withColumn("factor", factor).withColumn(
        "level", F.try_divide(observed, "factor")
    )

    slope = F.coalesce(F.regr_slope("level", day).over(global_window), F.lit(0.0))
    mean_day = F.avg(F.when(F.col("teaches"), day)).over(global_window)
    trend = F.avg("level").over(global_window) + slope * (day - mean_day)
    forecast = deseasonalized.withColumn(
        "expected", F.greatest(trend * F.col("factor"), F.lit(0.0))
    )

    expected = F.col("expected")
    scale = F.sqrt(F.greatest(expected, F.lit(1.0)))
    residual_mad = F.median(F.abs(observed - expected) / scale).over(global_window)
    # Assume at least Poisson variance, even if the historical variance was lower.
    dispersion = F.greatest(residual_mad / MAD_PER_SIGMA, F.lit(1))
    margin = F.greatest(
        BOUND_DEVIATIONS * dispersion * scale, MIN_RELATIVE_MARGIN * expected
    )
    return forecast.withColumns(
        {
            "low_bound": F.greatest(expected - margin, F.lit(0.0)),
            "high_bound": expected + margin,
        }
    )


def _is_outside_bounds() -> Column:
    return ~F.col("orders").between(F.col("low_bound"), F.col("high_bound"))


def _weekday_window() -> WindowSpec:
    return Window.partitionBy(F.weekday("order_date"))
