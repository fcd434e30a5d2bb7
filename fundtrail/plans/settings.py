"""Shared settings for the named queries."""

from datetime import UTC, datetime

# Awards that ended before this timestamp are considered expired.
AS_OF = datetime(2025, 12, 31, 12)

# The program tracked by the dashboard, and the substring used to match its agency's program codes.
PROGRAMS = ("10.868",)
AGENCY_CODE_SUBSTRING = "10."

# In a resumed ingest, the first of the two runs only loads files received before this timestamp.
FIRST_RUN_CUTOFF = datetime(2025, 10, 11, tzinfo=UTC)

# Later cohorts are too recent for their deobligation outcomes to be known.
LAST_TRAINING_COHORT = 2022
