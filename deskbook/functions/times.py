"""Date and time expressions that do not depend on the session time zone."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def month_start(date: str) -> str:
    return f"trunc({date}, 'month')"


def utc_hour_start(timestamp: str) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {MICROS_PER_HOUR}))"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def micros_to_seconds(micros: str) -> str:
    """Convert microseconds to seconds using floor division, so that negative values also round down."""
    return f"(({micros}) - pmod({micros}, {MICROS_PER_SECOND})) div {MICROS_PER_SECOND}"
