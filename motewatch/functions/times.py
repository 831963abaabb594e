"""Clock arithmetic in UTC. It works on epoch seconds, so the session's time zone never matters."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(text: str) -> datetime:
    """Read an ISO date or time; one without a zone means UTC."""
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_seconds(duration: timedelta) -> int:
    return int(duration.total_seconds())


def to_interval_string(duration: timedelta) -> str:
    """A duration as windows, watermarks and triggers expect it."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def time_bucket_index(time: Column | str, length: timedelta) -> Column:
    """The number of the clock-aligned slot that holds ``time``, counted from 1970."""
    return floor(unix_seconds(time) / to_seconds(length))


def time_bucket_start(number: Column, length: timedelta) -> Column:
    """When the slot with that number starts."""
    return timestamp_seconds(number * to_seconds(length))


def slot_start(time: Column | str, length: timedelta) -> Column:
    """The start of the clock-aligned slot that holds ``time``."""
    return time_bucket_start(time_bucket_index(time, length), length)


def utc_day(time: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def hour_of_day(time: Column | str) -> Column:
    return pmod(time_bucket_index(time, HOUR), lit(24)).cast("int")


def hours_bitmask(time: Column | str) -> Column:
    """Aggregate times of one day into 24 bits, one per hour: a distinct count in fixed space."""
    return bit_or(call_function("shiftleft", lit(1), hour_of_day(time)))


@dataclass(frozen=True)
class Period:
    """A time range that includes both of its ends."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the ends of a period need a time zone")
        if self.start > self.end:
            raise ValueError(
                f"the period starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def ending(cls, end: datetime, length: timedelta) -> "Period":
        return cls(end - length, end)

    @classmethod
    def spanned_by(cls, rows: DataFrame, time: str) -> "Period | None":
        """From the least to the greatest value of a column, if it has any."""
        ends = rows.agg(F.min(unix_micros(time)), F.max(unix_micros(time))).first()
        return (
            None
            if ends[0] is None
            else cls(*(EPOCH + end * MICROSECOND for end in ends))
        )

    @property
    def length(self) -> timedelta:
        return self.end - self.start

    def covers(self, time: str) -> Column:
        return col(time).between(self.start, self.end)

    def first_and_last_day(self) -> tuple[date, date]:
        return self.start.astimezone(UTC).date(), self.end.astimezone(UTC).date()

    def days(self) -> list[date]:
        """The UTC days that the period touches."""
        first, last = self.first_and_last_day()
        return [first + DAY * step for step in range((last - first).days + 1)]
