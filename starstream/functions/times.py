"""Arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ)."""

from datetime import datetime, timezone

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Epoch milliseconds at the start of year 1 and at the end of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def as_utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` (default: now) to a naive UTC datetime; naive input is treated as UTC."""
    moment = moment or datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def literal(moment: datetime) -> str:
    """Format ``moment`` as a TIMESTAMP_NTZ literal in UTC."""
    return f"TIMESTAMP_NTZ'{as_utc(moment).isoformat(sep=' ')}'"


def from_epoch_millis(millis: str) -> str:
    """Convert integer epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    in_range = f"{millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}"
    return f"IF({in_range}, timestampadd(MILLISECOND, {millis}, {EPOCH}), NULL)"


def from_epoch_seconds(seconds: str) -> str:
    """Convert integer epoch seconds to a timestamp."""
    return f"timestampadd(SECOND, {seconds}, {EPOCH})"


def epoch_micros(moment: str) -> str:
    """Convert a timestamp to epoch microseconds."""
    return f"(({moment} - {EPOCH}) DIV INTERVAL '0.000001' SECOND)"


def floor_divide(dividend: str, divisor: int) -> str:
    """Divide, rounding toward negative infinity so pre-epoch timestamps also bucket evenly."""
    return f"(({dividend} - pmod({dividend}, {divisor})) DIV {divisor})"


def epoch_millis(moment: str) -> str:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_divide(epoch_micros(moment), 1_000)


def period_index(moment: str, period_seconds: int) -> str:
    """Return the index of the tumbling window that contains ``moment``, counted from the epoch."""
    return floor_divide(epoch_micros(moment), period_seconds * 1_000_000)


def whole_seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start``, truncated to whole seconds."""
    return f"CAST({end} - {start} AS BIGINT)"
