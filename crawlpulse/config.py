"""Report settings shared by every query."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Zone of the crawler's wall-clock times; it has no daylight saving.
LOCAL_ZONE = "Asia/Taipei"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one dashboard report.

    ``as_of`` is the report date. Report dates run from ``first_report_date``
    (default ``as_of - window_days``) to ``as_of`` inclusive. A post or comment
    is open for interaction on date D when it was created on one of the
    ``window_days`` dates before D. Posts are aged by their date in
    ``post_age_zone`` (UTC by default, which is how the dashboard has always
    counted them) and comments by their local date. Hourly and drill-down
    views look at crawls from ``as_of - recent_days`` on.
    """

    as_of: dt.date
    window_days: int = 30
    recent_days: int = 7
    first_report: dt.date | None = None
    local_zone: str = LOCAL_ZONE
    post_age_zone: str = "UTC"
    post_weight: int = 3
    comment_weight: int = 2

    @property
    def first_report_date(self) -> dt.date:
        if self.first_report is not None:
            return self.first_report
        return self.as_of - dt.timedelta(days=self.window_days)

    @property
    def recent_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.recent_days)

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)
