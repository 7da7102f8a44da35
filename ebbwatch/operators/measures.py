"""Configurable per-user counts, shares and flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.functions.text import normalize_text

_AGGREGATE_TEMPLATES = {
    "count": "count_if({condition})",
    "share": "count_if({condition}) / count(*)",
    "any": "count_if({condition}) > 0",
}


@dataclass(frozen=True)
class Measure:
    """A named 'count', 'share' or 'any' aggregate over a user's events that match a SQL condition.

    The condition can reference the event columns and ``folded_page``, the page name lowercased and with
    whitespace removed so that it is consistent across clients. A null result is treated as false.
    """

    name: str
    kind: str
    condition: str

    def __post_init__(self) -> None:
        if self.kind not in _AGGREGATE_TEMPLATES:
            raise ValueError(
                f"measure {self.name!r}: the kind must be one of {list(_AGGREGATE_TEMPLATES)}"
            )


DEFAULT_MEASURES = (
    Measure("thumbs_up", "count", "folded_page = 'thumbsup'"),
    Measure("thumbs_down", "count", "folded_page = 'thumbsdown'"),
    Measure("playlist_adds", "count", "folded_page = 'addtoplaylist'"),
    Measure("friend_adds", "count", "folded_page = 'addfriend'"),
    Measure("advert_share", "share", "folded_page = 'advert'"),
    Measure("failure_share", "share", "status >= 400"),
    Measure("ever_downgraded", "any", "folded_page = 'downgrade'"),
)


def compute_user_measures(
    events: DataFrame, snapshot: int, measures: Sequence[Measure] = DEFAULT_MEASURES
) -> DataFrame:
    """Compute all measures per user in a single pass over the events at or before the snapshot."""
    agg_exprs = {
        m.name: _AGGREGATE_TEMPLATES[m.kind].format(condition=m.condition)
        for m in measures
    }
    if not measures or len(agg_exprs) < len(measures):
        raise ValueError("give at least one measure, and each under a name of its own")
    history = events.filter(f"ts <= {literal(snapshot)}")
    return (
        history.select("*", *named_columns(folded_page=normalize_text("page")))
        .groupBy("user_id")
        .agg(*named_columns(**agg_exprs))
    )
