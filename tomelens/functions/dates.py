"""UTC calendar arithmetic and inclusive date ranges."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def utc_date(moment: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(moment: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(moment), "month")


def utc_midnight(day: date) -> Column:
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp_ltz")


def parse_iso_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DDThh:mm:ssZ``; return null otherwise."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"date range ends before it starts: {self.first} to {self.last}"
            )

    @classmethod
    def trailing(cls, as_of: date, days: int) -> "DateRange":
        return cls(as_of - timedelta(days=days), as_of)

    @classmethod
    def month_of(cls, day: date) -> "DateRange":
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @property
    def label(self) -> str:
        """The range in the page-view API's ``YYYYMMDD/YYYYMMDD`` format."""
        return f"{self.first:%Y%m%d}/{self.last:%Y%m%d}"

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the range."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.first, self.last))
        return [
            date(month_index // 12, month_index % 12 + 1, 1)
            for month_index in range(first, last + 1)
        ]

    def covers(self, moment: Column) -> Column:
        """Return whether the timestamp is in the range, comparing it directly to allow predicate pushdown."""
        return (moment >= utc_midnight(self.first)) & (
            moment < utc_midnight(self.last + timedelta(days=1))
        )
