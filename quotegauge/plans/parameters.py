"""The symbol and timestamps used by the plans. The library takes them all as arguments."""

from datetime import datetime, timezone

SYMBOL = "ZQVX"

# Reference time for retention cutoffs.
AS_OF = datetime(2024, 2, 7, 17, 45, tzinfo=timezone.utc)
# Time of the previous retention purge.
FIRST_MAINTENANCE_TIME = datetime(2024, 2, 1, 17, 45, tzinfo=timezone.utc)
# Start of the recorded feed. Earlier stored points are treated as historical data.
RECORDING_START = datetime(2024, 1, 29, tzinfo=timezone.utc)
# Time of the incident under investigation: the end time for charts and start time for replays.
INCIDENT_TIME = datetime(2024, 1, 31, 17, 45, tzinfo=timezone.utc)
# Train/test split: models train on data before this time and are evaluated on the rest.
TEST_START = datetime(2024, 2, 2, tzinfo=timezone.utc)

# Number of batches to replay a recording in, for jobs where batch boundaries matter.
NUM_REPLAY_BATCHES = 3
