"""Job configuration and defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Fraction of events at or before the snapshot; the remaining events determine the labels.
SNAPSHOT_QUANTILE = 0.8

# Evaluation favours recall and flags users early; serving returns the more probable class.
EVALUATION_THRESHOLD = 0.3
SERVING_THRESHOLD = 0.5

SEED = 42


@dataclass(frozen=True)
class PageNames:
    """Page names of the event types counted by features. They must match the log values exactly."""

    play: str = "NextSong"
    thumbs_up: str = "ThumbsUp"
    thumbs_down: str = "ThumbsDown"
    add_to_playlist: str = "AddToPlaylist"
    add_friend: str = "AddFriend"
    logout: str = "Logout"
    help: str = "Help"
    advert: str = "Advert"
    upgrade: str = "Upgrade"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and cross-validation settings.

    Training is reproducible on any cluster given the same records and settings. Bootstrap samples are
    drawn per partition, so ``min_partitions`` affects the fitted model just as ``seed`` does.
    """

    n_estimators: int = 100
    max_depth: int = 5
    min_samples_leaf: int = 5
    cv_folds: int = 3
    threshold: float = EVALUATION_THRESHOLD
    seed: int = SEED
    min_partitions: int = 4

    model_type = "RandomForest"

    def __post_init__(self) -> None:
        if (
            min(
                self.n_estimators,
                self.max_depth,
                self.min_samples_leaf,
                self.min_partitions,
            )
            < 1
        ):
            raise ValueError(
                "trees, depth, leaf size and partitions must be at least 1"
            )
        if self.cv_folds < 2:
            raise ValueError("cross-validation needs at least 2 folds")
        if not 0 <= self.threshold <= 1:
            raise ValueError("the threshold is a probability between 0 and 1")


@dataclass(frozen=True)
class BoostingSettings(ForestSettings):
    """Gradient boosting hyperparameters. Uses few, shallow trees because each level scans the data."""

    n_estimators: int = 15
    max_depth: int = 3
    min_samples_leaf: int = 20
    learning_rate: float = 0.15

    model_type = "GradientBoostedTrees"


@dataclass(frozen=True)
class DriftSettings:
    """Drift thresholds: ``feature_limit`` features with a p-value below ``alpha`` trigger retraining."""

    alpha: float = 0.05
    feature_limit: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError("the significance level lies strictly between 0 and 1")
