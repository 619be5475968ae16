"""Study configuration: date range, complaint filters and search radius."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

# Agencies that handle street disruption, and their complaint types that filming cannot cause.
AGENCIES = ("NYPD", "DOT", "DSNY")
EXCLUDED_TYPES = (
    "Encampment",
    "Panhandling",
    "Bike/Roller/Skate Chronic",
    "Snow or Ice",
    "Drug Activity",
)


def parse_date(value: date | str) -> date:
    """Convert a date, datetime or year-month-day string (zero-padding optional) to a date."""
    if isinstance(value, str):
        value = datetime.strptime(value, "%Y-%m-%d")
    return value.date() if isinstance(value, datetime) else value


@dataclass(frozen=True)
class Study:
    """Parameters that select the complaints and permits included in a study.

    Attributes:
        start, end: Inclusive date range. Strings such as ``"2023-9-1"`` are accepted.
        radius: Maximum distance, in feet, at which an event is attributed to a block.
        agencies: Only complaints handled by these agencies are included.
        excluded_types: Complaint types to exclude.
        min_segments: Permits that list fewer street segments are excluded.
    """

    start: date = date(2023, 8, 1)
    end: date = date(2023, 10, 31)
    radius: float = 200.0
    agencies: tuple[str, ...] = AGENCIES
    excluded_types: tuple[str, ...] = EXCLUDED_TYPES
    min_segments: int = 2

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", parse_date(self.start))
        object.__setattr__(self, "end", parse_date(self.end))
        object.__setattr__(self, "agencies", tuple(self.agencies))
        object.__setattr__(self, "excluded_types", tuple(self.excluded_types))
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before its start on {self.start}"
            )
        if not 0 <= self.radius < math.inf:
            raise ValueError(f"the radius must be a finite distance, not {self.radius}")

    def as_note(self) -> dict:
        """Return the study as a dict, round-tripped through JSON to match store metadata."""
        return json.loads(json.dumps(asdict(self), default=str))

    @property
    def day_after(self) -> date:
        """The exclusive end date of the window."""
        return self.end + timedelta(days=1)

    @property
    def days(self) -> int:
        """The number of days in the window."""
        return (self.day_after - self.start).days
