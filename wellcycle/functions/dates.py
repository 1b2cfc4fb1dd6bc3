"""SQL expressions for dates and TIMESTAMP_NTZ values, independent of the session time zone."""

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86400
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Day counts are relative to the epoch. Two-digit years below the pivot are parsed as 20xx.
EPOCH_DATE = "1900-01-01"
CENTURY_PIVOT = 50
MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
SHORT_DATE_PATTERN = r"^ *([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2}) *\z"


def truncate_to_seconds(timestamp: str) -> str:
    """Truncate ``timestamp`` to whole seconds."""
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"


def start_of_day(date: str) -> str:
    """Return the timestamp at 00:00 on ``date``."""
    return f"CAST({date} AS timestamp_ntz)"


def seconds_between(start: str, end: str) -> str:
    """Return fractional seconds from ``start`` to ``end``. Avoids ``timestampdiff``, which treats both as local times."""
    return f"double(CAST({end} - {start} AS decimal(18, 6)))"


def days_since_1900(timestamp: str) -> str:
    """Return fractional days from 1900-01-01 00:00 to ``timestamp``."""
    return f"({seconds_between(start_of_day(repr(EPOCH_DATE)), timestamp)} / {SECONDS_PER_DAY})"


def parse_short_date(text: str) -> str:
    """Parse a string like ``07-SEP-94`` as a date between 1950 and 2049. Invalid input returns null."""
    day, month, year = (
        f"regexp_extract({text}, r'{SHORT_DATE_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    full_year = (
        f"{1900 + CENTURY_PIVOT} + pmod(try_cast({year} AS int) - {CENTURY_PIVOT}, 100)"
    )
    return f"try_cast(concat({full_year}, '-', find_in_set(upper({month}), '{MONTHS}'), '-', {day}) AS date)"


def parse_date_prefix(text: str) -> str:
    """Parse the ``yyyy-MM-dd`` date at the start of ``text``, or return null if it is missing or invalid."""
    return f"try_cast(regexp_extract({text}, '^{ISO_DATE_PATTERN}', 0) AS date)"
