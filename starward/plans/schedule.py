"""The warehouse's load schedule and calendar range.

The warehouse loads on the dates its operational snapshots are taken; each load reads the
snapshot dated that day and the versioned operational rows recorded before it. The calendar
dimension covers a fixed range of days.
"""

from __future__ import annotations

import datetime as dt

#: Load dates of the warehouse, in the order they run.
LOAD_DATES: tuple[dt.date, ...] = (
    dt.date(2024, 1, 1),
    dt.date(2024, 3, 1),
    dt.date(2024, 5, 1),
    dt.date(2024, 7, 1),
)

#: First and last day of the calendar dimension (7,670 days).
CALENDAR_START = dt.date(2005, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

#: Date the drop files are run for when a report needs a fixed run date.
LAST_LOAD = LOAD_DATES[-1]

#: Nights of the nightly refresh, which continues from the loads before them.
NIGHTS: tuple[dt.date, ...] = tuple(dt.date(2024, 6, 28) + dt.timedelta(days=i) for i in range(7))
