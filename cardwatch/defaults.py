"""Default dates and secret for jobs called from Python. The CLI requires explicit values."""

from datetime import date

RUN_DATE = date(2024, 4, 1)
LAST_LOAD_DATE = date(2024, 3, 28)
RECENT_LOAD_DATES = (date(2024, 3, 26), date(2024, 3, 27), date(2024, 3, 28))
RERUN_LOAD_DATES = (date(2024, 3, 27),)
TRAINING_CUTOFF = date(2024, 3, 22)

# This placeholder is public and provides no security.
EXAMPLE_SECRET = "example-secret"
