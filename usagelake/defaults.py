"""Default date parameters for jobs."""

from datetime import date

# Reference date for recency metrics. Fixed rather than the current date so that reruns are deterministic.
AS_OF = date(2024, 4, 1)

# Cutoff dates that split the delivery history into monthly loads.
LOAD_CUTOFFS = (date(2024, 2, 1), date(2024, 3, 1))
