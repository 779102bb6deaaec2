"""Constants and default thresholds shared by all jobs."""

from dataclasses import dataclass

# Event types ingested into silver. CreateEvent is not counted; it only marks a repository as active that day.
INGESTED_EVENT_TYPES = (
    "WatchEvent",
    "ForkEvent",
    "PushEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "CreateEvent",
)

# Maps each daily count column to the event type it counts.
COUNTED_TYPES = {
    "stars": "WatchEvent",
    "forks": "ForkEvent",
    "pushes": "PushEvent",
    "prs": "PullRequestEvent",
    "issues": "IssuesEvent",
}
COUNT_COLUMNS = tuple(COUNTED_TYPES)

# Maps each rolling-average column to the daily count column it averages.
BASELINES = {
    "avg_stars_7d": "stars",
    "avg_forks_7d": "forks",
    "avg_pushes_7d": "pushes",
}

# Model input features. Saved weights depend on this order.
FEATURES = (*COUNT_COLUMNS, *BASELINES, "star_velocity", "fork_ratio")

LABELS = ("viral", "trending")
ROW_KEY = ("repo_id", "archive_date")

# Window lengths in calendar days.
LOOKBACK_DAYS = 7
HORIZON_DAYS = 2
RETENTION_DAYS = 8
RETRAIN_DAYS = 30

# Sampling and weighting parameters for training.
NEGATIVE_SAMPLE_FRACTION = 0.02
TEST_FRACTION = 0.2
POSITIVE_WEIGHT = 10.0
SEED = 42

# Decision thresholds: a published probability at or above the threshold is a positive prediction.
FLAG_THRESHOLD = 0.7
TRENDING_NETWORK_THRESHOLD = 0.85
TRENDING_BOOSTED_THRESHOLD = 0.99

TOP_LIST_SIZE = 50
REPO_URL_PREFIX = "https://github.com/"


@dataclass(frozen=True)
class LabelRule:
    """Thresholds for labelling a day viral or trending, based on stars gained over the next ``horizon_days``."""

    horizon_days: int = HORIZON_DAYS
    viral_minimum: int = 20
    trending_minimum: int = 5
    trending_factor: float = 3.0
