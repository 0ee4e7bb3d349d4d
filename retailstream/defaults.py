"""Default business parameters for the entry points."""

REPORT_DAY = "2025-03-18"
"""The dashboard's reporting date."""

CHART_START = "2025-03-10 00:00:00"
CHART_END = "2025-03-18 20:00:00"
"""The time range of the trademark chart, inclusive at both ends."""

AS_OF = "2025-03-31"
"""The reference date for age and recency. It is a parameter so that reruns are reproducible."""

MODEL_CUTOFF = "2025-03-24 00:00:00"
"""The train/test split timestamp: models train on earlier data and are evaluated on later data."""

STATS_WINDOW_SECONDS = 3
"""The arrival-time window for aggregating trademark amounts and identifying first orders."""

JOIN_WINDOW_SECONDS = 24
"""The maximum arrival-time gap between an order header and its line in the live order stream."""

LONG_WAIT_SECONDS = 600
"""How long jobs with an extended join timeout buffer an unmatched row."""

DEDUP_WINDOW_SECONDS = 60
"""How long line deduplication state is retained for an inactive order."""
