"""Default dates for the predefined queries."""

from datetime import date

# Case reports cover the week containing this date.
REPORT_DAY = date(2020, 7, 31)

# Date of the initial load, when the downloads landed.
FIRST_LOAD_DATE = date(2020, 9, 7)

# Date of the most recent load into the stored tables.
LAST_LOAD_DATE = date(2023, 10, 20)

# Cutoff date for vaccination records.
AS_OF = date(2023, 10, 25)

# Baseline date for measuring vaccination rollout durations.
ROLLOUT_START = date(2020, 12, 1)

# Train/test split: models are trained on earlier weeks and evaluated from this week onward.
FIRST_TEST_WEEK = "2022-27"
