"""Date and time expressions for local timestamps. All are independent of the session time zone."""

from airstrata.functions.sql import text

# Winter (December-February), spring, summer and autumn.
SEASONS = (1, 2, 3, 4)

# Y-M-DTh:m:s with optional fractional seconds, which are not captured. Zero-padding is optional.
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])"
    r"(?:\.[0-9]++)?\z"
)


def parse_timestamp(field: str) -> str:
    """Parse a timestamp to whole seconds. The result is null if it is malformed, invalid or has a time zone."""
    return f"try_cast(regexp_extract({field}, {text(_LOCAL_TIMESTAMP_PATTERN)}, 1) AS timestamp_ntz)"


def truncate_to_seconds(ts: str) -> str:
    """Drop the fractional seconds from a timestamp."""
    seconds = f"hour({ts}) * 3600 + minute({ts}) * 60 + second({ts})"
    return f"(CAST(date({ts}) AS timestamp_ntz) + ({seconds}) * INTERVAL 1 SECOND)"


def season(ts: str) -> str:
    """Return the season number, as defined in ``SEASONS``."""
    return f"int(month({ts}) % 12 DIV 3 + 1)"


def month_start(ts: str) -> str:
    """Return the first day of the calendar month."""
    return f"trunc(date({ts}), 'MONTH')"


def calendar_fields(ts: str) -> list[str]:
    """Return expressions for the date, time_of_day (HH:mm:ss), day_of_year and season columns."""
    return [
        f"date({ts}) AS date",
        f"left(substring_index(string({ts}), ' ', -1), 8) AS time_of_day",
        f"dayofyear({ts}) AS day_of_year",
        f"{season(ts)} AS season",
    ]
