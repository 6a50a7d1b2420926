"""Default deployment settings."""

from datetime import timedelta

# Quote topic, output measurement, and the window, lateness, smoothing and retention durations.
TOPIC = "raw-data"
MEASUREMENT = "testmeasurement"
WINDOW_SECONDS = 1
LATENESS_SECONDS = 1
SMOOTHING_SECONDS = 15
RETENTION = timedelta(days=30)
