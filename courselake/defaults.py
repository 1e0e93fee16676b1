"""Default values for job options.

Jobs never read the system clock: the current date is always passed as ``as_of``, so reruns are reproducible. The CLI
defaults the options in ``CLOCK_OPTIONS`` to the current date or time.
"""

from datetime import UTC, date, datetime

AS_OF = date(2024, 8, 31)
FEED_END_DATE = date(2024, 9, 30)
LOAD_TIME = datetime(2024, 10, 1, tzinfo=UTC)
SEED = 42
STARTER_COURSE_ID = 1
TITLE_SEARCH = "ATELIÊ"
NAME_SEARCH = "Brelina Tavorin"

CLOCK_OPTIONS = {"as_of": "today", "report_date": "today", "now": "now"}
