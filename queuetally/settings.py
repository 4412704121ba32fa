"""Settings shared by all loads. The as-of time is an explicit setting, so every run is reproducible."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from enum import StrEnum
from zoneinfo import ZoneInfo

DEFAULT_ZONE = "America/Lima"
DEFAULT_START = datetime(2025, 8, 1)
DEFAULT_LOOKBACK_HOURS = 2


class BackfillScope(StrEnum):
    """Which queues to backfill from the start date when an unknown agent appears in multiple queues."""

    FIRST_QUEUE = "first_queue"
    ALL_QUEUES = "all_queues"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class LoadSettings:
    """The as-of time and read window of a load. Both datetimes are timezone-naive.

    Attributes:
        as_of_utc: The logical run time. Intervals that start after it are not read.
        start_local: The start of history, used for a queue's initial load and for backfills.
        lookback_hours: Hours to re-read before a queue's latest stored hour, to pick up late-arriving keys.
        zone: The time zone of the stored hours and load timestamps.
        backfill_scope: See ``BackfillScope``.
        settle_minutes: If set, only hours that ended at least this long before ``as_of_utc`` are read.
            Stored hours are never updated, so use this to keep incomplete hours out of the table.
    """

    as_of_utc: datetime
    start_local: datetime = DEFAULT_START
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS
    zone: str = DEFAULT_ZONE
    backfill_scope: BackfillScope = BackfillScope.FIRST_QUEUE
    settle_minutes: int | None = None

    def __post_init__(self) -> None:
        if self.as_of_utc.tzinfo or self.start_local.tzinfo:
            raise ValueError("as_of_utc and start_local must be zone-less datetimes")
        if self.lookback_hours < 0 or (self.settle_minutes or 0) < 0:
            raise ValueError("lookback_hours and settle_minutes must not be negative")
        if self.backfill_scope not in list(BackfillScope):
            raise ValueError(
                f"backfill_scope must be one of: {', '.join(BackfillScope)}"
            )

    @property
    def start_utc(self) -> datetime:
        """``start_local`` converted to UTC, the time zone of the source."""
        return self.to_utc(self.start_local)

    @property
    def end_utc(self) -> datetime:
        """The latest interval start to read: ``as_of_utc``, or the last microsecond of the last settled hour."""
        if self.settle_minutes is None:
            return self.as_of_utc
        cutoff = self.as_of_utc - timedelta(minutes=self.settle_minutes)
        return cutoff.replace(minute=0, second=0, microsecond=0) - timedelta.resolution

    @property
    def loaded_at(self) -> datetime:
        """``as_of_utc`` in local time, used as the load timestamp of stored rows."""
        return (
            self.as_of_utc.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(self.zone))
            .replace(tzinfo=None)
        )

    def to_utc(self, local_time: datetime) -> datetime:
        """Convert a local wall-clock time to a naive UTC datetime."""
        return (
            local_time.replace(tzinfo=ZoneInfo(self.zone))
            .astimezone(UTC)
            .replace(tzinfo=None)
        )

    def at(self, as_of_utc: datetime) -> "LoadSettings":
        """Return a copy of these settings with a different as-of time."""
        return replace(self, as_of_utc=as_of_utc)


# Default settings, with a fixed as-of time, for the built-in queries that run against a data directory.
SNAPSHOT_SETTINGS = LoadSettings(as_of_utc=datetime(2025, 9, 1, 20))
