"""Plans that report on user engagement, retention and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import audience, churn, sessions, sketches
from ebbwatch.operators.snapshots import get_latest_snapshot
from ebbwatch.plans.inputs import open_data_folder, resolve_output_path
from ebbwatch.sources.tables import write_table


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client session: time range, activity totals, and entry and exit pages."""
    data = open_data_folder(spark, data_dir)
    columns = [
        "user_id",
        "session_id",
        "ts",
        "item_in_session",
        "page",
        "status",
        "length",
    ]
    return sessions.summarize_client_sessions(data.events(*columns))


def plan_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each user's free and paid subscription periods."""
    data = open_data_folder(spark, data_dir)
    return sessions.compute_subscription_periods(data.events("user_id", "ts", "level"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day in the event log."""
    data = open_data_folder(spark, data_dir)
    return audience.count_rolling_active_users(data.events("user_id", "ts"))


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users per plan from stored daily sketches."""
    data = open_data_folder(spark, data_dir)
    daily_sketches = sketches.build_daily_audience_sketches(
        data.events("user_id", "ts", "level")
    )
    return sketches.estimate_rolling_active_users(
        write_table(daily_sketches, resolve_output_path(spark, output))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of new users."""
    data = open_data_folder(spark, data_dir)
    return audience.compute_cohort_retention(data.event_times())


def return_after_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reactivation rates after long periods of inactivity to validate the churn definition."""
    data = open_data_folder(spark, data_dir)
    event_times = data.event_times()
    return audience.compute_reactivation_rates(
        event_times, log_end=get_latest_snapshot(event_times)
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the churn rate by plan, gender, tenure and the last page before the snapshot."""
    data = open_data_folder(spark, data_dir)
    columns = ["user_id", "ts", "page", "level", "gender"]
    return churn.compute_churn_by_segment(*data.events_and_snapshot(*columns))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for free and paid users, treating retained users as right-censored."""
    data = open_data_folder(spark, data_dir)
    return churn.compute_survival_curve(
        *data.events_and_snapshot("user_id", "ts", "level")
    )


def artist_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listener count and churn rate for each artist."""
    data = open_data_folder(spark, data_dir)
    columns = ["user_id", "ts", "page", "artist", "length"]
    return churn.compute_artist_churn_rates(*data.events_and_snapshot(*columns))
