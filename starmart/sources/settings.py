"""Settings persisted in the warehouse so that every scheduled run applies them automatically."""

import json
from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, replace
from datetime import date

from starmart.clock import CALENDAR_START
from starmart.operators.frames import create_small_dataframe
from starmart.sources.feeds import FEEDS
from starmart.sources.tables import Table

SETTINGS_SCHEMA = "calendar_start date, freshness_limits string"


@dataclass(frozen=True)
class FreshnessLimits:
    """Source freshness thresholds. By default, one missed nightly load triggers a warning and two block the build."""

    warn_after_hours: float = 26
    error_after_hours: float = 50


@dataclass(frozen=True)
class Settings:
    """The ``dim_date`` start date and landing table freshness overrides, keyed by feed name."""

    calendar_start: date = CALENDAR_START
    freshness_limits: Mapping[str, FreshnessLimits] = field(default_factory=dict)

    @classmethod
    def read(cls, table: Table) -> "Settings":
        if not table.exists():
            return cls()
        calendar_start, limits_json = table.read().first()
        return cls(
            calendar_start,
            {
                name: FreshnessLimits(*hours)
                for name, hours in json.loads(limits_json).items()
            },
        )

    def write(self, table: Table) -> None:
        row = (self.calendar_start, json.dumps(self.freshness_limits, default=astuple))
        table.replace(create_small_dataframe(table.spark, [row], SETTINGS_SCHEMA))

    def changed(
        self,
        calendar_start: date | None,
        freshness_limits: Mapping[str, FreshnessLimits],
    ) -> "Settings":
        """Return a copy of these settings with the given overrides applied."""
        if unknown_feeds := sorted(
            set(freshness_limits).difference(feed.name for feed in FEEDS)
        ):
            raise ValueError(f"There are no feeds {unknown_feeds}")
        merged_limits = {**self.freshness_limits, **freshness_limits}
        return replace(
            self,
            calendar_start=calendar_start or self.calendar_start,
            freshness_limits=merged_limits,
        )

    def hours_of(self, feed_name: str) -> tuple[float, float]:
        """Return the feed's warning and error freshness thresholds, in hours."""
        return astuple(self.freshness_limits.get(feed_name, FreshnessLimits()))
