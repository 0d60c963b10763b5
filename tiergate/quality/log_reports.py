"""Audit log reports: failure trends, run summaries, baselines and incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.dates import utc_day, week_start
from tiergate.operators.percentiles import nearest_rank_percentiles
from tiergate.quality.suite import FAILURE_STATUSES
from tiergate.sources.scratch import materialize

CHECK_KEY_COLUMNS = ["check_name", "table_name", "column_name"]
MEASURED_STATUSES = ("pass", "warn", "fail")


def not_clean(log: DataFrame) -> DataFrame:
    """Return all results that did not pass, newest first."""
    output_cols = [
        "logged_at",
        "source",
        "table_name",
        "column_name",
        "status",
        "failures",
    ]
    non_passing = log.where(F.col("status") != "pass").select(output_cols)
    # The second sort key lets Spark spread rows with the same timestamp, even exact duplicates, across tasks.
    return non_passing.orderBy(F.desc("logged_at"), F.spark_partition_id())


def daily_peak_failures(log: DataFrame, table_name: str, column_name: str) -> DataFrame:
    """Return the maximum failure count per day across all checks on a column."""
    return (
        log.where(
            (F.col("table_name") == table_name) & (F.col("column_name") == column_name)
        )
        .groupBy("run_date")
        .agg(F.max("failures").alias("failures"))
        .orderBy("run_date")
    )


def daily_trend(log: DataFrame) -> DataFrame:
    """Return each check's maximum failure count and worst status for each day it was attempted."""
    return (
        _filter_attempted_checks(log)
        .groupBy(*CHECK_KEY_COLUMNS, "run_date")
        .agg(F.max("failures").alias("max_failures"), _worst_status().alias("verdict"))
    )


def run_verdicts(log: DataFrame) -> DataFrame:
    """Summarize status counts, worst status and total execution time per source and invocation."""
    status = F.col("status")
    return (
        log.distinct()
        .groupBy("source", "invocation_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.count("*").alias("results"),
            F.count_if(status == "pass").alias("passed"),
            F.count_if(status == "warn").alias("warned"),
            F.count_if(status.isin(*FAILURE_STATUSES)).alias("failed"),
            _worst_status().alias("verdict"),
            F.sum("execution_time_s").alias("total_seconds"),
        )
    )


def weekly_drift(log: DataFrame) -> DataFrame:
    """Compute each check's weekly failure statistics and the week-over-week ratio of mean failures."""
    weekly_stats = (
        _filter_measured_checks(log)
        .groupBy(*CHECK_KEY_COLUMNS, week_start("run_date").alias("week_start"))
        .agg(
            F.count("*").alias("results"),
            F.avg("failures").alias("mean_failures"),
            F.max("failures").alias("max_failures"),
        )
    )
    previous_week_window = (
        Window.partitionBy(*CHECK_KEY_COLUMNS)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.withColumn(
        "previous_mean", F.max("mean_failures").over(previous_week_window)
    ).withColumn("drift_ratio", F.try_divide("mean_failures", "previous_mean"))


def threshold_baseline(log: DataFrame) -> DataFrame:
    """Compute each check's median, p95 and maximum failure counts, p95 execution time and failure rate."""
    results = materialize(
        _filter_measured_checks(log).select(
            *CHECK_KEY_COLUMNS, "status", "failures", "execution_time_s"
        ),
        "log",
    )
    totals = results.groupBy(*CHECK_KEY_COLUMNS).agg(
        F.count("*").alias("results"),
        F.avg((F.col("status") == "fail").cast("int")).alias("fail_share"),
    )
    failure_percentiles = {
        "median_failures": 50,
        "p95_failures": 95,
        "max_failures": 100,
    }
    failure_stats = nearest_rank_percentiles(
        results, CHECK_KEY_COLUMNS, "failures", failure_percentiles
    )
    runtime_stats = nearest_rank_percentiles(
        results, CHECK_KEY_COLUMNS, "execution_time_s", {"p95_seconds": 95}
    )
    joined = totals.join(failure_stats, CHECK_KEY_COLUMNS).join(
        runtime_stats, CHECK_KEY_COLUMNS
    )
    return joined.select(
        *CHECK_KEY_COLUMNS, "results", *failure_percentiles, "p95_seconds", "fail_share"
    )


def incidents(log: DataFrame) -> DataFrame:
    """Group each check's consecutive failed observations into incidents with start and recovery times.

    Failed observations are grouped by the next non-failing observation. That observation is looked
    up within the same day first, then in a summary with one row per day, so no single task has to
    sort a check's entire history.
    """
    observations = (
        _filter_attempted_checks(log)
        .groupBy(*CHECK_KEY_COLUMNS, "logged_at")
        .agg(
            F.bool_or(F.col("status").isin(*FAILURE_STATUSES)).alias("bad"),
            F.max("failures").alias("failures"),
        )
        .withColumns(
            {
                "day": utc_day("logged_at"),
                "good_at": F.when(~F.col("bad"), F.col("logged_at")),
            }
        )
    )
    later_days_window = (
        Window.partitionBy(*CHECK_KEY_COLUMNS)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_recovery_by_day = (
        observations.groupBy(*CHECK_KEY_COLUMNS, "day")
        .agg(F.min("good_at").alias("good_at"))
        .select(
            *CHECK_KEY_COLUMNS,
            "day",
            F.min("good_at").over(later_days_window).alias("good_on_later_day"),
        )
    )
    rest_of_day_window = Window.partitionBy(*CHECK_KEY_COLUMNS, "day").orderBy(
        F.desc("logged_at")
    )
    return (
        observations.join(next_recovery_by_day, [*CHECK_KEY_COLUMNS, "day"])
        .withColumn(
            "recovered_at",
            F.coalesce(F.min("good_at").over(rest_of_day_window), "good_on_later_day"),
        )
        .where("bad")
        .groupBy(*CHECK_KEY_COLUMNS, "recovered_at")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("last_bad_at"),
            F.count("*").alias("observations"),
            F.max("failures").alias("peak_failures"),
        )
        .select(
            *CHECK_KEY_COLUMNS,
            "started_at",
            "last_bad_at",
            "observations",
            "peak_failures",
            "recovered_at",
        )
    )


def _worst_status() -> Column:
    """Return an aggregate expression for the worst status in a group, treating errored checks as failed."""
    any_failed = F.bool_or(F.col("status").isin(*FAILURE_STATUSES))
    any_warned = F.bool_or(F.col("status") == "warn")
    return F.when(any_failed, "fail").when(any_warned, "warn").otherwise("pass")


def _filter_attempted_checks(log: DataFrame) -> DataFrame:
    """Return the results of attempted checks, including those that errored."""
    return log.where(F.col("status").isin(*MEASURED_STATUSES, *FAILURE_STATUSES))


def _filter_measured_checks(log: DataFrame) -> DataFrame:
    """Return the deduplicated results of checks that ran to completion."""
    return log.where(F.col("status").isin(*MEASURED_STATUSES)).distinct()
