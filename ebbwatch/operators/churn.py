"""Churn analysis by user segment, tenure and artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.config import PageNames
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.functions.time import WEEK_MS, elapsed_days, count_full_periods
from ebbwatch.operators.features import IS_PAID, is_play_expr, listen_time
from ebbwatch.runtime import materialize


def _aggregate_user_history(
    events: DataFrame, snapshot_ts: int, **aggregates: str
) -> DataFrame:
    """Return each user's ``first_ts``, ``last_ts`` and ``has_churned``, plus aggregates up to the snapshot."""
    cutoff = literal(snapshot_ts)
    history_aggregates = {
        name: f"{expr} FILTER (WHERE ts <= {cutoff})"
        for name, expr in aggregates.items()
    }
    return (
        events.groupBy("user_id")
        .agg(
            *named_columns(first_ts="min(ts)", last_ts="max(ts)", **history_aggregates)
        )
        .filter(f"first_ts <= {cutoff}")
        .selectExpr("*", f"last_ts <= {cutoff} AS has_churned")
    )


def compute_churn_by_segment(events: DataFrame, snapshot_ts: int) -> DataFrame:
    """Compute churn rate and lift by page, plan, gender and tenure at the last event up to the snapshot."""
    users = _aggregate_user_history(
        events, snapshot_ts, latest="max(struct(ts, page, level, gender))"
    )
    segments = materialize(
        users.selectExpr(
            "has_churned",
            f"""stack(4,
                'last_page', latest.page,
                'level', latest.level,
                'gender', latest.gender,
                'tenure_weeks', string({count_full_periods("latest.ts - first_ts", WEEK_MS)})
            ) AS (dimension, segment)""",
        )
        .groupBy("dimension", "segment")
        .agg(*named_columns(users="count(*)", churners="count_if(has_churned)"))
        .selectExpr("*", "churners / users AS churn_rate")
    )
    overall_rate = segments.selectExpr("try_divide(sum(churners), sum(users))").scalar()
    return segments.withColumn("lift", F.try_divide("churn_rate", overall_rate))


def compute_survival_curve(events: DataFrame, snapshot_ts: int) -> DataFrame:
    """Compute Kaplan-Meier curves for free and paid users, censoring retained users at the snapshot."""
    duration_expr = elapsed_days("first_ts", f"least(last_ts, {literal(snapshot_ts)})")
    duration_window = "PARTITION BY is_paid ORDER BY duration_days"
    # Compute the cumulative product as exp(sum(ln(x))); only a group's last factor can be zero.
    survival_expr = f"if(churned = at_risk, 0D, exp(sum(ln(1 - churned / at_risk)) OVER ({duration_window})))"
    return (
        _aggregate_user_history(events, snapshot_ts, paid_events=f"count_if({IS_PAID})")
        .groupBy(
            *named_columns(is_paid="int(paid_events > 0)", duration_days=duration_expr)
        )
        .agg(
            *named_columns(
                churned="count_if(has_churned)", censored="count_if(NOT has_churned)"
            )
        )
        .selectExpr(
            "is_paid",
            "duration_days",
            f"sum(churned + censored) OVER ({duration_window} DESC) AS at_risk",
            "churned",
            "censored",
        )
        .selectExpr("*", f"{survival_expr} AS survival")
    )


def compute_artist_churn_rates(
    events: DataFrame, snapshot_ts: int, pages: PageNames = PageNames()
) -> DataFrame:
    """Return each artist's plays and listeners up to the snapshot, and the churn rate of those listeners."""
    churners = _aggregate_user_history(events, snapshot_ts).filter("has_churned")
    return (
        events.filter(
            f"ts <= {literal(snapshot_ts)} AND {is_play_expr(pages)} AND artist IS NOT NULL"
        )
        .groupBy("artist", "user_id")
        .agg(*named_columns(plays="count(*)", listen_time=listen_time(pages)))
        .join(churners.select("user_id", "has_churned"), "user_id", "left")
        .groupBy("artist")
        .agg(
            *named_columns(
                plays="sum(plays)",
                listen_time="sum(listen_time)",
                listeners="count(*)",
                churners="count(has_churned)",
            )
        )
        .selectExpr("*", "churners / listeners AS churn_rate")
    )
