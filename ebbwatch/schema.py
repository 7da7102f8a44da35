"""Column names, types and table schemas shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

EVENT_TYPES = {
    "user_id": "string",
    "ts": "bigint",
    "session_id": "bigint",
    "page": "string",
    "level": "string",
    "gender": "string",
    "last_auth": "string",
    "status": "int",
    "song": "string",
    "artist": "string",
    "length": "double",
    "item_in_session": "int",
    "user_agent": "string",
}

# Maps each event column to its field name in the JSON logs.
JSON_FIELDS = {column: column for column in EVENT_TYPES} | {
    "user_id": "userId",
    "session_id": "sessionId",
    "item_in_session": "itemInSession",
    "user_agent": "userAgent",
}

# Default values used to fill nulls during cleaning.
EVENT_DEFAULTS = {
    "level": "free",
    "gender": "unknown",
    "last_auth": "Logged Out",
    "page": "unknown",
}

# Row lineage columns. These are never part of the deduplication key.
ORIGIN_COLUMNS = ("source", "line_no")

# For JSON logs, the raw text of a malformed line. Only the quarantine table retains it.
UNREADABLE_LINE = "unreadable_line"

# For JSON logs, the fields outside the event schema, as a single object sorted by key.
OTHER_FIELDS = "other_fields"

# Per-user features, in model input order.
FEATURE_TYPES = {
    "total_events": "bigint",
    "total_sessions": "bigint",
    "active_days": "bigint",
    "tenure_days": "bigint",
    "days_since_last_activity": "bigint",
    "avg_events_per_session": "double",
    "total_songs": "bigint",
    "total_listen_time": "double",
    "avg_song_length": "double",
    "unique_artists": "bigint",
    "unique_songs": "bigint",
    "thumbs_up_count": "bigint",
    "thumbs_down_count": "bigint",
    "add_to_playlist_count": "bigint",
    "add_friend_count": "bigint",
    "logout_count": "bigint",
    "help_page_views": "bigint",
    "error_rate": "double",
    "is_paid": "int",
    "paid_ratio": "double",
    "events_last_7d": "bigint",
    "events_last_30d": "bigint",
    "songs_last_30d": "bigint",
}
FEATURES = tuple(FEATURE_TYPES)

# Training and monitoring treat any feature table column not listed here as a feature.
NON_FEATURE_COLUMNS = (
    "user_id",
    "churn",
    "churn_score",
    "last_auth_status",
    "batch_id",
    "snapshot_ts",
)

METRICS = ("accuracy", "roc_auc", "f1_score", "precision", "recall")

RUN_PARAMETER_TYPES = {
    "model_type": "string",
    "n_estimators": "int",
    "max_depth": "int",
    "min_samples_leaf": "int",
    "cv_folds": "int",
    "threshold": "double",
}

# The batch ID assigned to the training table when it is unioned with new batches.
BASELINE_BATCH_ID = 0


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def get_feature_names(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the validated feature names in ``columns``, which may differ from the standard ``FEATURES``."""
    features = tuple(name for name in columns if name not in NON_FEATURE_COLUMNS)
    if invalid_names := [
        name for name in features if not (name.isascii() and name.isidentifier())
    ]:
        raise ValueError(
            f"feature names may hold only letters, digits and underscores: {invalid_names}"
        )
    return features


FEATURE_TABLE_SCHEMA = f"user_id string, {to_ddl(FEATURE_TYPES)}, churn int"

TABLE_SCHEMAS = {
    "inbox_lines": "line_id bigint, file_name string, delivered_at timestamp_ntz, line string",
    "baseline_features": FEATURE_TABLE_SCHEMA,
    "fresh_features": f"batch_id bigint, {FEATURE_TABLE_SCHEMA}, last_auth_status string",
    "feature_files": "file_id bigint, file_name string, csv_text string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "training_runs": f"run_id bigint, started_at timestamp_ntz, {to_ddl(RUN_PARAMETER_TYPES)}",
    "holdout_scores": "run_id bigint, user_id string, fold int, churn_prob double, churn int",
    "model_inputs": "run_id bigint, input_no int, feature string, mean double, scale double",
    "forest_nodes": (
        "run_id bigint, tree_no int, node_no int, is_leaf boolean, input_no int, cut double, "
        "weight_stay double, weight_churn double"
    ),
}
