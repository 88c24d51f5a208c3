"""Feature and label windows for rolling-origin snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

FIRST_DAY = 1
FEATURE_ROLE = "feature"
LABEL_ROLE = "label"

# Key columns of the feature, label and score tables.
SNAPSHOT_USER = ("snapshot_id", "user_id")


@dataclass(frozen=True)
class Slice:
    """A snapshot's feature or label window, as an inclusive range of days."""

    snapshot_id: int
    role: str
    first_day: int
    last_day: int

    def holds(self, day_column: str = "day") -> str:
        """Return a SQL predicate testing whether ``day_column`` is within this window."""
        return f"{day_column} BETWEEN {self.first_day} AND {self.last_day}"


@dataclass(frozen=True)
class Timeline:
    """Expanding-window snapshots that start on day 1 and end on ``end_days``, numbered from 1.

    Each snapshot's label window covers the following ``label_days`` days. The last snapshot has
    no labels yet and is used for scoring.
    """

    end_days: tuple[int, ...] = (9, 16, 23, 30)
    label_days: int = 7

    def __post_init__(self) -> None:
        if not self.end_days or any(
            a >= b for a, b in pairwise((FIRST_DAY - 1, *self.end_days))
        ):
            raise ValueError(
                f"end_days must rise strictly from day {FIRST_DAY}: {self.end_days}"
            )
        if self.label_days < 1:
            raise ValueError(f"label_days must be at least 1: {self.label_days}")
        if any(window.last_day > self.last_day for window in self.label_slices):
            raise ValueError(
                f"a label window reaches beyond the last day, {self.last_day}"
            )

    @property
    def last_day(self) -> int:
        return self.end_days[-1]

    @property
    def feature_slices(self) -> list[Slice]:
        return [
            Slice(snapshot_id, FEATURE_ROLE, FIRST_DAY, end_day)
            for snapshot_id, end_day in enumerate(self.end_days, start=1)
        ]

    @property
    def label_slices(self) -> list[Slice]:
        return [
            Slice(snapshot_id, LABEL_ROLE, end_day + 1, end_day + self.label_days)
            for snapshot_id, end_day in enumerate(self.end_days[:-1], start=1)
        ]

    @property
    def slices(self) -> list[Slice]:
        return self.feature_slices + self.label_slices

    def holds(self, day_column: str = "day") -> str:
        """Return a SQL predicate testing whether ``day_column`` is within any snapshot."""
        return self.feature_slices[-1].holds(day_column)


DEFAULT_TIMELINE = Timeline()
