"""Boundary tests for the artist and advert features."""

from __future__ import annotations

import pytest

from ebbwatch.operators.taste import (
    NEW_ARTIST_WINDOW_MS,
    REACTION_WINDOW_MS,
    compute_taste_and_offer_features,
)
from tests.support import event, create_log_df, rows

SNAPSHOT_MS = 2 * NEW_ARTIST_WINDOW_MS


def test_top_artist_tie_break_and_new_artist_window_boundary(spark):
    plays = [
        ("b", NEW_ARTIST_WINDOW_MS - 1),
        ("b", SNAPSHOT_MS),
        ("B", NEW_ARTIST_WINDOW_MS),
        ("B", SNAPSHOT_MS),
        (None, 0),
    ]
    events = [
        event("a", ts, page="NextSong", artist=artist)
        for artist, ts in [*plays, ("b", SNAPSHOT_MS + 1)]
    ]
    events += [event("quiet", 0, artist="b"), event("late", SNAPSHOT_MS + 1)]
    assert rows(
        compute_taste_and_offer_features(create_log_df(spark, events), SNAPSHOT_MS)
    ) == [
        ("a", "B", 0.5, pytest.approx(2), 1, 0, 0, 0, 0),
        ("quiet", None, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_advert_upgrade_and_exit_shares_at_reaction_window_boundaries(spark):
    advert_and_upgrade_ts = {
        "at once": (5, 5),
        "just after": (5, 6),
        "just in time": (5, 5 + REACTION_WINDOW_MS),
        "too late": (5, 6 + REACTION_WINDOW_MS),
        "unseen": (SNAPSHOT_MS, SNAPSHOT_MS + 1),
    }
    events = [
        event(user_id, ts, page=page)
        for user_id, timestamps in advert_and_upgrade_ts.items()
        for ts, page in zip(timestamps, ["Advert", "Upgrade"])
    ]
    events += [
        event("twice", 0, page="Advert"),
        event("twice", REACTION_WINDOW_MS, page="Advert"),
    ]
    features = compute_taste_and_offer_features(
        create_log_df(spark, events), SNAPSHOT_MS
    )
    assert rows(
        features, "user_id", "adverts", "advert_upgrade_share", "advert_exit_share"
    ) == [
        ("at once", 1, 0, 1),
        ("just after", 1, 1, 0),
        ("just in time", 1, 1, 0),
        ("too late", 1, 0, 1),
        ("twice", 2, 0, 0.5),
        ("unseen", 1, 0, 1),
    ]
