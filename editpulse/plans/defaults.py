"""Default query parameters, chosen for a capture covering 1 to 6 March 2024.

Each default can be overridden with a keyword argument on the queries that use it.
"""

from datetime import UTC, datetime, timedelta

# As-of timestamps for reports on the stored history and on the raw feed.
HISTORY_AS_OF = datetime(2024, 3, 4, 23, 50, 30, tzinfo=UTC)
FEED_AS_OF = datetime(2024, 3, 6, 5, 50, 30, tzinfo=UTC)

# Initial start and restart times of the processor during a replay.
FIRST_START_AT = datetime(2024, 3, 5, 6, tzinfo=UTC)
RESTART_AT = datetime(2024, 3, 5, 12, tzinfo=UTC)

# Time range that a repair rebuilds.
REPAIR_START = datetime(2024, 3, 5, 6, tzinfo=UTC)
REPAIR_END = datetime(2024, 3, 5, 12, tzinfo=UTC)

# Arrival-time interval covered by each replay micro-batch.
REPLAY_BATCH_SPAN = timedelta(hours=6)

# Training cutoffs: models are trained on earlier rows and applied to the rest.
HISTORY_TRAINING_END = datetime(2024, 3, 4, tzinfo=UTC)
EDITS_TRAINING_END = datetime(2024, 3, 6, tzinfo=UTC)

# Default domain for the leaderboard.
FEATURED_DOMAIN = "avo.lorepedia.example"
