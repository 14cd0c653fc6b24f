"""The job clock.

Cleansing, stamping and checks all depend on "now". A job reads the clock
once and passes it down, so one run sees one time and a rerun with the same
clock reproduces its tables exactly.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Clock:
    as_of: str  # business date, yyyy-MM-dd
    run_ts: str  # load stamp, yyyy-MM-dd HH:mm:ss

    @staticmethod
    def now() -> "Clock":
        t = _dt.datetime.now().replace(microsecond=0)
        return Clock(t.date().isoformat(), t.isoformat(sep=" "))


# The clock of the reproducible runs: the business day the extracts were cut.
EXTRACT_CLOCK = Clock(as_of="2025-01-01", run_ts="2025-01-01 00:00:00")
