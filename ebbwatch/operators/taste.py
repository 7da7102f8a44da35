"""Additional behavioural features: artist diversity and advert reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbwatch.config import PageNames
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.functions.time import DAY_MS, MINUTE_MS, count_full_periods
from ebbwatch.operators.features import is_play_expr

NEW_ARTIST_WINDOW_MS = 30 * DAY_MS

# An event counts as a reaction if it occurs strictly after an advert and at most this long after it.
REACTION_WINDOW_MS = 30 * MINUTE_MS


def compute_taste_and_offer_features(
    events: DataFrame, snapshot: int, pages: PageNames = PageNames()
) -> DataFrame:
    """Return artist diversity features, advert reaction features and ``churn`` for each user with history.

    Only the label uses post-snapshot events. Numeric features default to 0 for users without plays or adverts.
    """
    cutoff = literal(snapshot)
    history = events.filter(f"ts <= {cutoff}")
    users = events.groupBy("user_id").agg(
        *named_columns(first_ts="min(ts)", churn=f"int(max(ts) <= {cutoff})")
    )
    diversity = compute_artist_diversity(history, snapshot, pages)
    reactions = compute_advert_reactions(history, pages)
    return (
        users.filter(f"first_ts <= {cutoff}")
        .join(diversity, "user_id", "left")
        .join(reactions, "user_id", "left")
        .select(*diversity.columns, *reactions.columns[1:], "churn")
        .fillna(0)
    )


def compute_artist_diversity(
    history: DataFrame, snapshot: int, pages: PageNames = PageNames()
) -> DataFrame:
    """Compute each user's top artist and its play share, effective number of artists, and new artist count.

    The effective number is the exponential of the entropy of the play shares. Top artist ties break by name, ascending.
    """
    return (
        history.filter(f"{is_play_expr(pages)} AND artist IS NOT NULL")
        .groupBy("user_id", "artist")
        .agg(*named_columns(plays="count(*)", first_ts="min(ts)"))
        .groupBy("user_id")
        .agg(
            *named_columns(
                top_artist="min(struct(-plays, artist)).artist",
                top_artist_share="max(plays) / sum(plays)",
                effective_artists="exp(ln(sum(plays)) - sum(plays * ln(plays)) / sum(plays))",
                new_artists_30d=f"count_if(first_ts >= {literal(snapshot - NEW_ARTIST_WINDOW_MS)})",
            )
        )
    )


def compute_advert_reactions(
    history: DataFrame, pages: PageNames = PageNames()
) -> DataFrame:
    """Compute each user's advert count and the shares of adverts followed by an upgrade or by no activity.

    Events are bucketed by ``REACTION_WINDOW_MS``. Detecting a reaction then needs only the last event in the
    advert's bucket and the first in the next, which avoids sorting or pairwise joining a user's events.
    """
    binned = history.select(
        "user_id",
        "ts",
        "page",
        *named_columns(slot=count_full_periods("ts", REACTION_WINDOW_MS)),
    )
    upgrade_filter = f"FILTER (WHERE page = {literal(pages.upgrade)})"
    boundary_events = (
        binned.selectExpr(
            "user_id",
            "ts",
            "page",
            "posexplode(array(slot, slot - 1)) AS (is_next, slot)",
        )
        .selectExpr(
            "*",
            "if(is_next = 0, ts, NULL) AS own_ts",
            "if(is_next = 1, ts, NULL) AS next_ts",
        )
        .groupBy("user_id", "slot")
        .agg(
            *named_columns(
                last_event="max(own_ts)",
                next_event="min(next_ts)",
                last_upgrade=f"max(own_ts) {upgrade_filter}",
                next_upgrade=f"min(next_ts) {upgrade_filter}",
            )
        )
    )

    def followed_by_expr(kind: str) -> str:
        return f"(last_{kind} > ts OR next_{kind} <= ts + {REACTION_WINDOW_MS})"

    return (
        binned.filter(f"page = {literal(pages.advert)}")
        .groupBy("user_id", "slot", "ts")
        .agg(*named_columns(n="count(*)"))
        .join(boundary_events, ["user_id", "slot"])
        .groupBy("user_id")
        .agg(
            *named_columns(
                adverts="sum(n)",
                advert_upgrade_share=f"sum(if({followed_by_expr('upgrade')}, n, 0)) / sum(n)",
                advert_exit_share=f"sum(if({followed_by_expr('event')}, 0, n)) / sum(n)",
            )
        )
    )
