"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values. Results are independent of the session time zone."""


def to_date(timestamp: str) -> str:
    return f"CAST({timestamp} AS DATE)"


def days_between(start: str, end: str) -> str:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day; may be negative."""
    return f"datediff({to_date(end)}, {to_date(start)})"


def month_start(timestamp: str) -> str:
    return f"trunc({to_date(timestamp)}, 'month')"


def minute_start(timestamp: str) -> str:
    return (
        f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp})))"
    )


def to_ordinal_minutes(timestamp: str) -> str:
    """Convert ``timestamp`` to whole minutes since 0001-01-01 00:00:00."""
    return (
        f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL 1 MINUTE)"
    )


def add_milliseconds(timestamp: str, milliseconds: str | int) -> str:
    return f"({timestamp} + INTERVAL 1 MILLISECOND * {milliseconds})"


def latest(*timestamps: str) -> str:
    """Return the latest of ``timestamps``, ignoring nulls."""
    return (
        timestamps[0] if len(timestamps) == 1 else f"greatest({', '.join(timestamps)})"
    )
