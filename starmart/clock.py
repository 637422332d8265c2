"""Injectable clock shared by all loads, freshness checks and reports, so that any run is reproducible.

All times are naive UTC datetimes, matching the ``timestamp_ntz`` columns they are compared with.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

Clock = Callable[[], datetime]

# Default ``as_of`` timestamp for jobs that run on an extract.
DEFAULT_AS_OF = datetime(2024, 7, 1, 3, 30)

# Default start of the date dimension; can be overridden per warehouse.
CALENDAR_START = date(2023, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def fixed_clock(timestamp: datetime) -> Clock:
    """Create a clock that always returns ``timestamp``."""
    return lambda: timestamp
