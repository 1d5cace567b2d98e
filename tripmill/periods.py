"""Date and month types used as job parameters."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

Day = date | str


def as_date(day: Day) -> date:
    """Parse a ``yyyy-MM-dd`` or ``yyyyMMdd`` string, or return a date unchanged."""
    if isinstance(day, date):
        return day
    if not re.fullmatch(r"\d{4}-\d\d-\d\d|\d{8}", day):
        raise ValueError(f"expected a date as yyyy-MM-dd or yyyyMMdd, got {day!r}")
    return date.fromisoformat(day)


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, the granularity at which trip files are published."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be between 1 and 12, got {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month in ``yyyy-MM`` format."""
        match = re.fullmatch(r"(\d{4})-(\d\d)", text)
        if not match:
            raise ValueError(f"expected a month as yyyy-MM, got {text!r}")
        return cls(int(match[1]), int(match[2]))

    @property
    def start(self) -> date:
        """The first day of the month."""
        return date(self.year, self.month, 1)

    @property
    def end(self) -> date:
        """The first day of the next month (exclusive upper bound)."""
        return self.plus(1).start

    def plus(self, months: int) -> Month:
        """Return this month offset by ``months``."""
        year, month_index = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month_index + 1)

    def through(self, end_month: Month) -> list[Month]:
        """Return all months from this one to ``end_month``, inclusive."""
        if end_month < self:
            raise ValueError(
                f"the last month {end_month} lies before the first, {self}"
            )
        months_between = (
            (end_month.year - self.year) * 12 + end_month.month - self.month
        )
        return [self.plus(offset) for offset in range(months_between + 1)]
