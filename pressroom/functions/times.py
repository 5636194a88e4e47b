"""Time expressions that do not depend on the session time zone.

Every computation here works on instants (epoch seconds or microseconds), so
a job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Catalogue and log times are written as "YYYY-MM-DD HH:MM:SS", optionally
# followed by "+00:00" or "Z"; they are always UTC.
TEXT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00|Z)?\z"


def utc(year: int, month: int = 1, day: int = 1, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def utc_literal(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime (naive ones are taken as UTC)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment)


def parse_text_timestamp(col: Column) -> Column:
    """UTC timestamp from text in the catalogue's form; anything else is NULL.

    Impossible calendar values such as 31/02 or hour 25 are NULL too.
    """
    as_utc = F.concat(F.substring(col, 1, 19), F.lit("Z"))
    parsed = F.try_to_timestamp(as_utc, F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(col.rlike(TEXT_TIMESTAMP_PATTERN), parsed)


def year_start(year: int) -> datetime:
    return utc(year)


def within_years(ts: Column, min_year: int, max_year: int) -> Column:
    """True when the UTC year of ``ts`` lies in [min_year, max_year]."""
    return (ts >= utc_literal(year_start(min_year))) & (ts < utc_literal(year_start(max_year + 1)))


def epoch_millis_bounds(min_year: int, max_year: int) -> tuple[int, int]:
    """Half-open range of epoch milliseconds whose UTC year lies in [min_year, max_year]."""
    lo = int(year_start(min_year).timestamp() * 1000)
    hi = int(year_start(max_year + 1).timestamp() * 1000)
    return lo, hi


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
