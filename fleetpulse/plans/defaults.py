"""Default parameters for the built-in queries. Fixed timestamps keep results reproducible."""

from datetime import UTC, datetime

# Reference time for reports and retention.
NOW = datetime(2025, 6, 30, 12, 30, tzinfo=UTC)

# Reference time for the collection cycle, later than the raw polls.
COLLECT_TIME = datetime(2025, 7, 8, tzinfo=UTC)

# Timestamp of the previous run for incremental jobs.
LAST_RUN = datetime(2025, 6, 30, 6, tzinfo=UTC)

# One-week interval for range reads.
RANGE_START = datetime(2025, 6, 23, 6, tzinfo=UTC)
RANGE_END = datetime(2025, 6, 30, 6, tzinfo=UTC)

# Replayed history is shifted past this timestamp.
REPLAY_TIME = datetime(2025, 9, 1, 12, tzinfo=UTC)

# Train/test cutoff for the load forecast: train on earlier hours and test on the rest.
TRAIN_UNTIL = datetime(2025, 6, 30, tzinfo=UTC)

ZOOM_CHART = "statements"
