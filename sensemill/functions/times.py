"""Timestamp, local time and date expressions, all independent of the session and system time zones."""

from __future__ import annotations

from sensemill.functions.expressions import case_when, literal, matches
from sensemill.functions.values import is_numeral, is_short_integer

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epochs outside this range, in seconds, come from an unset clock or are in the wrong unit.
MIN_EPOCH_SECONDS = 1
MAX_EPOCH_SECONDS = 2147483647

# Decimal places needed for microsecond precision in each epoch unit.
_MICROSECOND_PLACES = {"s": 6, "ms": 3}

# AM/PM markers written by phones with a Swiss German locale.
_AM_PM_MARKERS = {"am Vormittag": "AM", "am Namittag": "PM"}

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch(epoch: str, unit: str = "s") -> str:
    """Convert a numeric epoch to a timestamp, rounded to the nearest microsecond. Return null if it is invalid."""
    micros = f"floor(double({epoch}) * {_micros_per(unit)} + 0.5D)"
    return f"if({_is_valid_epoch(epoch, unit)}, timestamp_micros({micros}), NULL)"


def from_epoch_text(text: str, unit: str = "s", earliest: int = 0) -> str:
    """Like :func:`from_epoch`, for a numeric string. Epochs below ``earliest`` (in the same unit) also return null."""
    int_epoch = f"try_cast({text} AS BIGINT)"
    micros_per_unit = _micros_per(unit)
    exact_micros = f"try_cast(try_cast({text} AS DECIMAL(16, {_MICROSECOND_PLACES[unit]})) * {micros_per_unit} AS BIGINT)"
    branches = {
        is_short_integer(
            text
        ): f"if({_is_valid_epoch(int_epoch, unit, earliest)}, {int_epoch} * {micros_per_unit}, NULL)",
        is_numeral(
            text
        ): f"if({_is_valid_epoch(f'try_cast({text} AS DOUBLE)', unit, earliest)}, {exact_micros}, NULL)",
    }
    return f"timestamp_micros({case_when(branches)})"


def from_health_date(text: str) -> str:
    """Parse an iOS health sample's timestamp, in 24-hour or 12-hour format with a UTC offset."""
    datetime_pattern = rf"\A{_DATE} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}"
    offset_pattern = r"[+-][0-9]{4}\z"
    normalized = text
    for local_marker, am_pm in _AM_PM_MARKERS.items():
        normalized = f"replace({normalized}, '{local_marker}', '{am_pm}')"
    return case_when(
        {
            matches(
                text, f"{datetime_pattern} {offset_pattern}"
            ): f"try_to_timestamp({text}, 'yyyy-MM-dd H:mm:ss Z')",
            matches(
                normalized, f"{datetime_pattern} [AP]M {offset_pattern}"
            ): f"try_to_timestamp({normalized}, 'yyyy-MM-dd h:mm:ss a Z')",
        }
    )


def parse_timestamp(text: str, zone: str) -> str:
    """The instant of epoch seconds or of an ISO time. A time without an offset is a wall clock in the zone."""
    zone_suffix = case_when(
        {
            matches(text, r":[0-9.]++ ?[A-Za-z+-]"): "''",
            f"contains({text}, ':')": literal(f" {zone}"),
        },
        otherwise=literal(f" 00:00:00 {zone}"),
    )
    # Require a date, since Spark would default a time-only string to the current day.
    has_date = matches(text, r"\A *[+-]?[0-9]{4,}-")
    return case_when(
        {has_date: f"try_cast(concat({text}, {zone_suffix}) AS TIMESTAMP_LTZ)"},
        otherwise=from_epoch_text(text),
    )


def parse_datestamp(text: str) -> str:
    """Parse a survey's ``yyyy-MM-dd HH:mm:ss`` datestamp as ``TIMESTAMP_NTZ``. Return null if it is invalid."""
    well_formed = matches(text, rf"\A{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z")
    return f"if({well_formed}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_dotted_date(text: str) -> str:
    """Parse a day.month.year date with a four-digit year. Return null if it is invalid."""
    pattern = r"\A([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z"
    return f"if({matches(text, pattern)}, try_cast(regexp_replace({text}, {literal(pattern)}, '$3-$2-$1') AS DATE), NULL)"


def local_micros(timestamp: str, zone: str) -> str:
    """Return a timestamp's local time in ``zone`` as microseconds since 1970-01-01 00:00 local time."""
    return f"unix_micros({_to_local_time(timestamp, zone)})"


def wall_clock_micros(timestamp_ntz: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds on the same scale as :func:`local_micros`."""
    return f"bigint(cast({timestamp_ntz} - {_WALL_CLOCK_EPOCH} AS DECIMAL(18, 6)) * {MICROS_PER_SECOND})"


def local_time(timestamp: str, zone: str) -> str:
    """Convert a timestamp to local time in ``zone``. Two timestamps can map to the same local time when DST ends."""
    return f"timestampadd(MICROSECOND, {local_micros(timestamp, zone)}, {_WALL_CLOCK_EPOCH})"


def local_day(timestamp: str, zone: str) -> str:
    """Return a timestamp's calendar date in ``zone``."""
    return f"date_from_unix_date(int({time_bucket(_to_local_time(timestamp, zone), SECONDS_PER_DAY)}))"


def local_hour(timestamp: str, zone: str) -> str:
    """Return a timestamp's hour of the day (0 to 23) in ``zone``."""
    return f"int(pmod({time_bucket(_to_local_time(timestamp, zone), SECONDS_PER_HOUR)}, 24))"


def year_month(day: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"substring_index(string({day}), '-', 2)"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND})"


def _to_local_time(timestamp: str, zone: str) -> str:
    return f"from_utc_timestamp({timestamp}, {literal(zone)})"


def _micros_per(unit: str) -> int:
    if unit not in _MICROSECOND_PLACES:
        raise ValueError(
            f"Unknown epoch unit {unit!r}; choose from {list(_MICROSECOND_PLACES)}"
        )
    return 10 ** _MICROSECOND_PLACES[unit]


def _is_valid_epoch(epoch: str, unit: str, earliest: int = 0) -> str:
    units_per_second = MICROS_PER_SECOND // _micros_per(unit)
    return f"({epoch} >= {max(MIN_EPOCH_SECONDS * units_per_second, earliest)} AND {epoch} <= {MAX_EPOCH_SECONDS * units_per_second})"
