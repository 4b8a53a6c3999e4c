"""Run context: the business date and run stamp that transforms use instead of the clock."""

from __future__ import annotations

import datetime as dt
import getpass
import uuid
from dataclasses import dataclass, field

DEFAULT_AS_OF = dt.date(2024, 12, 31)
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
OPEN_END = dt.date(9999, 12, 31)


def _user() -> str:
    try:
        return getpass.getuser()
    except Exception:
        return "unknown"


@dataclass(frozen=True)
class RunContext:
    """Parameters shared by one pipeline run.

    ``as_of`` is the business date reports are computed for; ``run_ts`` the UTC
    time stamped on audit and error rows. Transforms never read the clock, so a
    run can be repeated with the same result.
    """

    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = DEFAULT_RUN_TS
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    user: str = field(default_factory=_user)
    source_system: str = "OPERATIONAL"
