"""Tests for the anti join that finds incoming rows missing from a stored table."""

from __future__ import annotations

from ebbwatch.operators.novelty import anti_join_by_fingerprint
from tests.support import count_shuffled_rows


def test_stored_rows_are_not_shuffled_when_new_rows_exceed_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unmatched_df = anti_join_by_fingerprint(
        session.range(19_990, 20_010), session.range(20_000), ["id"], max_broadcast=0
    )
    assert sorted(row.id for row in unmatched_df.collect()) == list(
        range(20_000, 20_010)
    )
    assert count_shuffled_rows(unmatched_df) < 100
