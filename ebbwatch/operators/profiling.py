"""Data profiling for cleaned events: users per subscription level, top pages and most active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.operators.cleaning import input_order_expr


def get_first_event_per_user(
    events: DataFrame, sources: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each user's first event in input order, plus the user's ``event_count``."""
    first_event_expr = (
        f"min_by(struct({', '.join(columns)}), {input_order_expr(sources)})"
    )
    users = events.groupBy("user_id").agg(
        *named_columns(first=first_event_expr, event_count="count(*)")
    )
    return users.select("user_id", "first.*", "event_count")


def _rank_item_counts(
    df: DataFrame, summary_name: str, item_column: str, top_n: int | None = None
) -> DataFrame:
    """Count and rank items. The unpartitioned window only sees ``top_n`` rows, or one per subscription level."""
    counts = df.groupBy(F.col(item_column).alias("item")).agg(
        *named_columns(n="count(*)")
    )
    if top_n is not None:
        counts = counts.orderBy(F.desc("n"), "item").limit(top_n)
    return counts.selectExpr(
        f"{literal(summary_name)} AS summary",
        "item",
        "row_number() OVER (ORDER BY n DESC, item) AS place",
        "n",
        "double(NULL) AS share_pct",
    )


def users_by_level(events: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Count users per subscription level, based on each user's first logged event."""
    return _rank_item_counts(
        get_first_event_per_user(events, sources, ["level"]), "users_by_level", "level"
    )


def top_pages(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pages by event count, each with its percentage of those pages' total."""
    pages = _rank_item_counts(events, "top_pages", "page", top_n)
    return pages.withColumn("share_pct", F.expr("100D * n / sum(n) OVER ()"))


def top_users(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` users by event count."""
    return _rank_item_counts(events, "top_users", "user_id", top_n)


def profile_events(events: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Union the level, page and user summaries, each ranked by count and then by item."""
    return (
        users_by_level(events, sources)
        .union(top_pages(events))
        .union(top_users(events))
    )
